"""Streaming jobs: final tables equal the batch answers, also across stops and restarts."""

import os
import shutil
import tempfile

import pytest

from crowd_analytics.operators import sessions as batch_sessions
from crowd_analytics.plans import landing as landing_plans
from crowd_analytics.plans import purchases as shop_plans
from crowd_analytics.plans import streams
from crowd_analytics.sources.tables import load
from crowd_analytics.streaming import shop, tracing, visits
from crowd_analytics.streaming.tables import in_partitions_of, run_available, stream_folder, upsert
from tests.conftest import sf_dir
from tests.oracle import check, duck, rows_of, same_multiset

CASES = [
    (streams.hourly_visits_stream, streams.HOURLY_VISITS_SQL),
    (streams.access_dedup_stream, landing_plans.ACCESS_LOG_DEDUP_SQL),
    (streams.landing_ingest_stream, landing_plans.ACCESS_LOG_UPSERT_SQL),
    (streams.exposure_alerts_stream, streams.EXPOSURE_ALERTS_SQL),
    (streams.table_status_stream, streams.TABLE_STATUS_SQL),
    (streams.overspender_alerts_stream, shop_plans.OVERSPENDERS_SQL),
    (streams.purchases_upsert_stream, shop_plans.PURCHASES_DEDUP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, job, sql, scale):
    folder = sf_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    check(job(spark, folder), folder, sql)


class Stop(Exception):
    """Raised after a micro-batch has written its output but before it commits."""


def _stage(spark, df, parts, order):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/incoming"
    df.repartitionByRange(parts, order).write.parquet(path)
    return path


def _run_with_stops(start, stop_every=2):
    """Start the query repeatedly, stopping it after every ``stop_every`` batches, until it finishes."""
    stops = 0
    for _ in range(50):
        count = {"n": 0}

        def on_batch(_batch_id):
            count["n"] += 1
            if count["n"] >= stop_every:
                raise Stop()

        q = start(on_batch)
        try:
            run_available(q)
            return stops
        except Exception:
            stops += 1
    raise AssertionError("stream never finished")


@pytest.fixture(scope="module")
def folder():
    return sf_dir("sf0.01")


def test_access_dedup_survives_restarts(spark, folder):
    src = _stage(spark, load(spark, folder, "access_logs"), 4, "access_id")
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stops = _run_with_stops(lambda cb: visits.start_access_dedup(
        stream_folder(spark, src, "access_logs", 1), f"{run}/t", f"{run}/ck", on_batch=cb))
    assert stops >= 1
    got = visits.read_dedup_table(spark.read.parquet(f"{run}/t"))
    check(got, folder, landing_plans.ACCESS_LOG_DEDUP_SQL)


def test_hourly_visits_survive_restarts(spark, folder):
    src = _stage(spark, load(spark, folder, "access_logs"), 4, "access_id")
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stops = _run_with_stops(lambda cb: visits.start_hourly_visits(
        stream_folder(spark, src, "access_logs", 1), f"{run}/clean", f"{run}/out", f"{run}/ck", on_batch=cb))
    assert stops >= 1
    check(visits.read_hourly(spark.read.parquet(f"{run}/out")), folder, streams.HOURLY_VISITS_SQL)


def test_purchases_upsert_survives_restarts(spark, folder):
    src = _stage(spark, load(spark, folder, "purchases"), 4, "trans_id")
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _run_with_stops(lambda cb: shop.start_purchases_upsert(
        stream_folder(spark, src, "purchases", 1), f"{run}/t", f"{run}/ck", f"{run}/st", on_batch=cb))
    check(shop.read_purchases(spark.read.parquet(f"{run}/t")), folder, shop_plans.PURCHASES_DEDUP_SQL)
    # every batch removed its own staging copy after the swap
    staging = f"{run}/st"
    assert not os.path.exists(staging) or os.listdir(staging) == []


def test_overspender_alerts_survive_restarts(spark, folder):
    src = _stage(spark, load(spark, folder, "purchases"), 4, "trans_id")
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    customers = load(spark, folder, "customers")
    _run_with_stops(lambda cb: shop.start_overspender_alerts(
        stream_folder(spark, src, "purchases", 1), customers, f"{run}/a", f"{run}/ck", on_batch=cb))
    check(shop.read_alerts(spark, f"{run}/a"), folder, shop_plans.OVERSPENDERS_SQL)
    alerts = [r.cust_id for r in spark.read.parquet(f"{run}/a/alerts").collect()]
    assert len(alerts) == len(set(alerts))  # whatever the later totals, one alert each


def test_merges_read_only_touched_partitions(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(100).selectExpr("id", "id % 10 AS part").write.partitionBy("part").parquet(f"{run}/t")
    rows = spark.createDataFrame([(1, 3), (2, 7), (3, None)], "id long, part int")
    kept = in_partitions_of(rows, spark.read.parquet(f"{run}/t"), "part")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [part#" in plan and "IN (3,7)" in plan
    assert {r.part for r in kept.collect()} == {3, 7}
    assert kept.count() == in_partitions_of(rows, spark.read.parquet(f"{run}/t"), "part", most=1).count() == 20


def test_tracing_streams_survive_restarts(spark, folder):
    src = _stage(spark, load(spark, folder, "illness_reports"), 4, "reported_at")
    attendees = load(spark, folder, "attendees")
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _run_with_stops(lambda cb: tracing.start_exposure_alerts(
        stream_folder(spark, src, "illness_reports", 1), attendees, f"{run}/a", f"{run}/s", f"{run}/ck",
        on_batch=cb))
    check(tracing.read_alerts(spark.read.parquet(f"{run}/a")), folder, streams.EXPOSURE_ALERTS_SQL)
    run2 = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _run_with_stops(lambda cb: tracing.start_table_status(
        stream_folder(spark, src, "illness_reports", 1), attendees, f"{run2}/t", f"{run2}/s", f"{run2}/ck",
        on_batch=cb))
    check(tracing.read_status(spark.read.parquet(f"{run2}/t")), folder, streams.TABLE_STATUS_SQL)


def test_landing_ingest_whole_files_and_restarts(spark, folder):
    lines = load(spark, folder, "landing_lines")
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/incoming"
    # partitioning by file name puts every export file whole into one Parquet part file
    lines.repartition(5, "file_name").write.parquet(src)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base = load(spark, folder, "access_logs")
    stops = _run_with_stops(lambda cb: visits.start_landing_ingest(
        stream_folder(spark, src, "landing_lines", 1), base, f"{run}/v", f"{run}/q", f"{run}/ck", f"{run}/st",
        on_batch=cb))
    assert stops >= 1
    check(visits.read_visit_table(spark.read.parquet(f"{run}/v")), folder, landing_plans.ACCESS_LOG_UPSERT_SQL)
    q = visits.read_quarantine(spark.read.parquet(f"{run}/q"))
    _, expected = duck(folder, landing_plans.LANDING_QUARANTINE_SQL)
    expected = [r for r in expected if r[0].startswith("access_logs/")]
    assert same_multiset(rows_of(q), expected)


def test_session_stream_matches_batch_on_in_order_visits(spark, folder):
    # visits delivered in time order, none late: closed stream sessions equal batch sessions
    ordered = load(spark, folder, "access_logs").filter("access_time < TIMESTAMP_NTZ'2024-12-31 00:00:00'")
    src = _stage(spark, ordered, 4, "access_time")
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run_available(visits.start_visitor_sessions(stream_folder(spark, src, "access_logs", 1), f"{run}/s",
                                                f"{run}/ck", streams.LOG_END, lateness="400 days"))
    got = {(r.by_who, r.session_start, r.session_end, r.visits)
           for r in spark.read.parquet(f"{run}/s").collect()}
    expected = {(r.by_who, r.session_start, r.session_end, r.visits)
                for r in batch_sessions.visitor_sessions(ordered).collect()}
    assert got and got <= expected


def test_session_over_several_batches_has_exact_pages(spark):
    # made-up visits: a page a minute for ten hours in three files, one visit delivered again, then one that closes the session
    # and one that is too late
    src, run = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    start = "TIMESTAMP_NTZ'2024-03-01 00:00:00'"
    made = spark.range(600).selectExpr("id", "1L by_who", "id minute")
    last = [spark.sql(f"SELECT {k}L id, {who}L by_who, {minute}L minute") for k, who, minute in ((900, 2, 5000), (901, 1, 30), (902, 3, 5001))]
    for rows in [made.filter("id < 150"), made.filter("id between 150 and 299"), made.filter("id = 299"), made.filter("id >= 300"), *last]:
        rows.selectExpr("id access_id", "by_who", "id what_page", "'Reacted' access_type",
                        f"{start} + make_dt_interval(0, 0, minute) access_time").coalesce(1).write.mode("append").parquet(src)
    stops = _run_with_stops(lambda on_batch: visits.start_visitor_sessions(
        stream_folder(spark, src, "access_logs", 1), f"{run}/s", f"{run}/ck", streams.LOG_END, on_batch=on_batch))
    assert stops > 1
    assert [(r.by_who, r.visits, r.pages) for r in visits.read_sessions(spark.read.parquet(f"{run}/s")).collect()] == [(1, 600, 600)]


def test_future_visit_does_not_close_the_session_stream(spark):
    # made-up visits: the first file also holds one dated years ahead, the last one lets all sessions close
    src, run = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for k in range(5):
        at = f"2024-03-0{k + 1} 10:00:00"
        rows = [(10 * k, k, 7, at), (10 * k + 1, k, 8, at.replace(":00:", ":10:"))] + [(99, 50, 7, "2031-01-01 00:00:00")] * (k == 0)
        visits_of_day = spark.createDataFrame(rows, "access_id long, by_who long, what_page long, at string").selectExpr(
            "access_id", "by_who", "what_page", "'Reacted' access_type", "cast(at as timestamp_ntz) access_time")
        visits_of_day.coalesce(1).write.mode("append").parquet(src)
    source = stream_folder(spark, src, "access_logs", 1)
    run_available(visits.start_visitor_sessions(source, f"{run}/s", f"{run}/ck", streams.LOG_END))
    run_available(visits.start_future_visits(source, f"{run}/f", f"{run}/ck2", streams.LOG_END))
    assert sorted((r.by_who, r.visits) for r in spark.read.parquet(f"{run}/s").collect()) == [(k, 2) for k in range(4)]
    assert [r.access_id for r in spark.read.parquet(f"{run}/f").collect()] == [99]


def test_visits_up_to_now_get_sessions(spark):
    # made-up visits of the last days, and one dated years ahead
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(4).selectExpr(
        "id access_id", "id by_who", "7L what_page", "'Reacted' access_type",
        "cast(current_timestamp() + make_dt_interval(if(id = 3, 2000, id - 3)) as timestamp_ntz) access_time").coalesce(1).write.parquet(
        f"{run}/access_logs.parquet")
    found = streams.visitor_sessions_stream(spark, run, f"{run}/out")
    assert {r.by_who for r in found.collect()} == {0, 1}  # the last session is still open
    assert [r.access_id for r in spark.read.parquet(f"{run}/out/future_visits").collect()] == [3]
    assert streams.visitor_sessions_stream(spark, run, f"{run}/early", until="2020-01-01 00:00:00").count() == 0


def test_merge_stopped_between_delete_and_replace(spark, monkeypatch):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table, staging = f"{run}/t", f"{run}/st"

    def merge(batch_id, ids):
        rows = spark.createDataFrame([(i, batch_id, i % 2) for i in ids], "id long, batch int, part long")
        upsert(rows, table, "id", "part", ["batch"], staging, batch_id)

    def stop_after_delete(df, path, part):
        shutil.rmtree(f"{table}/part=0")
        raise Stop()

    merge(0, range(10))
    with monkeypatch.context() as m:
        m.setattr("crowd_analytics.streaming.tables.replace_partitions", stop_after_delete)
        with pytest.raises(Stop):
            merge(1, [4, 20])
    merge(1, [4, 20])
    merge(2, [6])
    found = {r.id: r.batch for r in spark.read.parquet(table).collect()}
    assert found == {**{i: 0 for i in range(10)}, 4: 1, 20: 1, 6: 2}
