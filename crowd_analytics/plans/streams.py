"""Streaming jobs run to completion over the stored tables.

Each job streams its input table from the folder (``availableNow``: every
row present when it starts, in as many micro-batches as the source options
give), keeps its checkpoint and output tables in ``run_dir``, and returns the
output table as finally stored. Called again with the same ``run_dir``, a job
goes on where it stopped; without one it starts anew in a fresh folder under
the shared work folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from crowd_analytics.session import new_run_dir
from crowd_analytics.sources.tables import load
from crowd_analytics.streaming import shop, tracing, visits
from crowd_analytics.streaming.tables import run_available, stream_table

# When the sample visits were collected; later ones come from wrong clocks.
LOG_END = "2025-01-01 00:00:00"


def hourly_visits_stream(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "hourly_visits_stream")
    q = visits.start_hourly_visits(stream_table(spark, folder, "access_logs"), f"{run}/clean",
                                   f"{run}/hourly", f"{run}/_checkpoint")
    run_available(q)
    return visits.read_hourly(spark.read.parquet(f"{run}/hourly"))


def access_dedup_stream(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "access_dedup_stream")
    q = visits.start_access_dedup(stream_table(spark, folder, "access_logs"), f"{run}/visits",
                                  f"{run}/_checkpoint")
    run_available(q)
    return visits.read_dedup_table(spark.read.parquet(f"{run}/visits"))


def visitor_sessions_stream(spark: SparkSession, folder: str, run_dir: str | None = None, until: str | None = None) -> DataFrame:
    """Visits dated after ``until`` (UTC; by default the time at which each stream starts) come from wrong clocks.

    They get no session and go to the table ``future_visits`` in the run folder. That stream runs first: its
    bound is then the earlier one, so that no visit falls between the two.
    """
    run = run_dir or new_run_dir(spark, "visitor_sessions_stream")
    source = stream_table(spark, folder, "access_logs")
    run_available(visits.start_future_visits(source, f"{run}/future_visits", f"{run}/_checkpoint_future", until or now()))
    run_available(visits.start_visitor_sessions(source, f"{run}/sessions", f"{run}/_checkpoint", until or now()))
    return visits.read_sessions(spark.read.parquet(f"{run}/sessions"))


def now() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def landing_ingest_stream(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "landing_ingest_stream")
    q = visits.start_landing_ingest(stream_table(spark, folder, "landing_lines"),
                                    load(spark, folder, "access_logs"), f"{run}/visits",
                                    f"{run}/quarantine", f"{run}/_checkpoint", f"{run}/_staging")
    run_available(q)
    return visits.read_visit_table(spark.read.parquet(f"{run}/visits"))


def exposure_alerts_stream(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "exposure_alerts_stream")
    q = tracing.start_exposure_alerts(stream_table(spark, folder, "illness_reports"),
                                      load(spark, folder, "attendees"), f"{run}/alerts", f"{run}/state",
                                      f"{run}/_checkpoint")
    run_available(q)
    return tracing.read_alerts(spark.read.parquet(f"{run}/alerts"))


def table_status_stream(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "table_status_stream")
    q = tracing.start_table_status(stream_table(spark, folder, "illness_reports"),
                                   load(spark, folder, "attendees"), f"{run}/status", f"{run}/state",
                                   f"{run}/_checkpoint")
    run_available(q)
    return tracing.read_status(spark.read.parquet(f"{run}/status"))


def overspender_alerts_stream(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "overspender_alerts_stream")
    q = shop.start_overspender_alerts(stream_table(spark, folder, "purchases"),
                                      load(spark, folder, "customers"), f"{run}/overspenders", f"{run}/_checkpoint")
    run_available(q)
    return shop.read_alerts(spark, f"{run}/overspenders")


def purchases_upsert_stream(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "purchases_upsert_stream")
    q = shop.start_purchases_upsert(stream_table(spark, folder, "purchases"), f"{run}/purchases",
                                    f"{run}/_checkpoint", f"{run}/_staging")
    run_available(q)
    return shop.read_purchases(spark.read.parquet(f"{run}/purchases"))


HOURLY_VISITS_SQL = """
WITH v AS (SELECT DISTINCT * FROM access_logs)
SELECT date_trunc('hour', access_time) AS window_start,
       date_trunc('hour', access_time) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT by_who) AS BIGINT) AS visitors
FROM v GROUP BY 1, 2
"""

EXPOSURE_ALERTS_SQL = """
WITH s AS (SELECT DISTINCT id, name, table_id FROM attendees),
f AS (SELECT s.table_id, min(r.reported_at) AS first_exposed_at
      FROM illness_reports r JOIN s ON s.id = r.id WHERE s.table_id IS NOT NULL GROUP BY 1)
SELECT DISTINCT s.id, s.name, f.first_exposed_at FROM s JOIN f ON f.table_id = s.table_id
WHERE s.id NOT IN (SELECT id FROM illness_reports)
"""

TABLE_STATUS_SQL = """
WITH s AS (SELECT DISTINCT id, table_id FROM attendees),
j AS (SELECT s.table_id, r.id, r.reported_at FROM illness_reports r JOIN s ON s.id = r.id
      WHERE s.table_id IS NOT NULL)
SELECT table_id, CAST(count(*) AS BIGINT) AS reports, CAST(count(DISTINCT id) AS BIGINT) AS reporters,
       min(reported_at) AS first_report_at
FROM j GROUP BY 1
"""
