import csv
import io
import os

import pytest

from crowd_analytics.operators import upsert
from crowd_analytics.plans import landing as plans
from crowd_analytics.sources import landing
from crowd_analytics.sources.tables import load
from tests.conftest import sf_dir
from tests.oracle import check, rows_of, same_multiset

CASES = [
    (plans.read_access_exports, plans.READ_ACCESS_EXPORTS_SQL),
    (plans.read_profile_exports, plans.READ_PROFILE_EXPORTS_SQL),
    (plans.read_friend_exports, plans.READ_FRIEND_EXPORTS_SQL),
    (plans.landing_quarantine, plans.LANDING_QUARANTINE_SQL),
    (plans.access_log_upsert, plans.ACCESS_LOG_UPSERT_SQL),
    (plans.profile_upsert, plans.PROFILE_UPSERT_SQL),
    (plans.access_log_dedup, plans.ACCESS_LOG_DEDUP_SQL),
    (plans.delimited_round_trip, plans.DELIMITED_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    folder = sf_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    check(job(spark, folder), folder, sql)


def _python_customer_records(lines_rows):
    """Brute force: join each customer file's lines and parse with the csv module."""
    files = {}
    for r in lines_rows:
        if r.file_name.startswith("customers/"):
            files.setdefault(r.file_name, []).append((r.line_no, r.line))
    out = []
    for name, rows in files.items():
        text = "\n".join(line[:-1] if line.endswith("\r") else line for _, line in sorted(rows))
        recs = list(csv.reader(io.StringIO(text, newline=""), strict=False))
        for rec in recs[1:]:
            if not rec or all(not f.strip() for f in rec):
                continue
            out.append(rec)
    return out


def _num(v, kind):
    v = v.strip() if v is not None else None
    try:
        return int(v) if kind == "int" else float(v)
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customer_csv_matches_python_csv(spark, scale):
    folder = sf_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    lines = load(spark, folder, "landing_lines")
    got = rows_of(landing.read_customer_csv(lines))
    expected = []
    for rec in _python_customer_records(lines.collect()):
        rec = (rec + [None] * 5)[:5]
        expected.append((_num(rec[0], "int"), rec[1], _num(rec[2], "int"), rec[3], _num(rec[4], "float")))
    assert len(got) == len(expected)
    assert same_multiset(got, expected)
    assert any("\n" in (r[3] or "") for r in got)


def test_customer_upsert_rules(spark):
    folder = sf_dir("sf0.01")
    merged = plans.customer_upsert(spark, folder)
    customers = load(spark, folder, "customers")
    assert merged.count() == merged.select("cust_id").distinct().count()
    records = landing.read_customer_csv(load(spark, folder, "landing_lines"), with_source=True)
    ids = {r.CustID for r in records.collect() if r.CustID is not None}
    base = {r.cust_id for r in customers.collect()}
    assert {r.cust_id for r in merged.collect()} == ids | base
    again = upsert.customer_upsert(merged, records)
    assert same_multiset(rows_of(again), rows_of(merged))


def test_upserts_are_idempotent(spark):
    folder = sf_dir("sf0.01")
    lines = load(spark, folder, "landing_lines")
    once = upsert.access_log_upsert(load(spark, folder, "access_logs"), landing.read_access_exports(lines))
    twice = upsert.access_log_upsert(once, landing.read_access_exports(lines))
    assert same_multiset(rows_of(once), rows_of(twice))
    p1 = upsert.profile_upsert(load(spark, folder, "profiles"), landing.read_profile_exports(lines))
    p2 = upsert.profile_upsert(p1, landing.read_profile_exports(lines))
    assert same_multiset(rows_of(p1), rows_of(p2))


def test_reader_rules_on_hand_made_lines(spark):
    # Made-up export lines covering CRLF, padding, repeated headers, short/long rows and bad values.
    rows = [
        ("access_logs/a.csv", 1, "AccessID,ByWho,WhatPage,TypeOfAccess,AccessTime\r"),
        ("access_logs/a.csv", 2, " 1 , 2 , 3 , Reacted , 2024-01-01 10:00:00 \r"),
        ("access_logs/a.csv", 3, "AccessID,ByWho,WhatPage,TypeOfAccess,AccessTime"),
        ("access_logs/a.csv", 4, "   "),
        ("access_logs/a.csv", 5, "2,3,4,Tagged"),
        ("access_logs/a.csv", 6, "3,x,4,,2024-13-01 00:00:00"),
        ("access_logs/a.csv", 7, "4,5,6,Tagged,2024-01-01 10:00:00,extra"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = sorted(tuple(r) for r in landing.read_access_exports(lines).drop("file_name").collect())
    assert [g[:4] for g in got] == [(2, 1, 2, 3), (6, 3, None, 4)]
    assert got[1][4] == "" and got[1][5] is None
    q = {(r.line_no, r.reason) for r in landing.quarantine(lines).collect()}
    assert q == {(5, "field_count"), (6, "bad_value"), (7, "field_count")}
    # selecting fewer columns keeps the same rows
    assert landing.read_access_exports(lines).select("line_no").count() == 2
