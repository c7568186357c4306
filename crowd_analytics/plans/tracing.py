"""Event-tracing jobs over the attendee list and the illness reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowd_analytics.operators import tracing
from crowd_analytics.sources.tables import load


def _roster(spark, folder):
    return tracing.split_disclosure(load(spark, folder, "attendees"))[0]


def sick_attendees(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.sick_attendees(load(spark, folder, "attendees"))


def reported_attendees(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.reported_attendees(_roster(spark, folder), load(spark, folder, "illness_reports"))


def attendees_at_sick_tables(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.attendees_at_sick_tables(load(spark, folder, "attendees"))


def others_at_sick_tables(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.others_at_sick_tables(load(spark, folder, "attendees"))


def table_health(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.table_health(load(spark, folder, "attendees"))


def exposed_attendees(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.exposed_attendees(_roster(spark, folder), load(spark, folder, "illness_reports"))


def disclosure_roster(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.split_disclosure(load(spark, folder, "attendees"))[0]


def disclosure_reports(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.split_disclosure(load(spark, folder, "attendees"))[1]


def table_sick_rate(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.table_sick_rate(load(spark, folder, "attendees"))


def latest_reports(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.latest_reports(load(spark, folder, "illness_reports"))


SICK_ATTENDEES_SQL = """
SELECT id, name, table_id, test FROM attendees WHERE test = 'sick'
"""

REPORTED_ATTENDEES_SQL = """
SELECT a.id, a.name, a.table_id, r.test FROM attendees a JOIN illness_reports r ON a.id = r.id
"""

ATTENDEES_AT_SICK_TABLES_SQL = """
SELECT DISTINCT id, name FROM attendees
WHERE table_id IN (SELECT table_id FROM attendees WHERE test = 'sick' AND table_id IS NOT NULL)
"""

OTHERS_AT_SICK_TABLES_SQL = """
SELECT DISTINCT id, name FROM attendees
WHERE table_id IN (SELECT table_id FROM attendees WHERE test = 'sick' AND table_id IS NOT NULL)
  AND test IS DISTINCT FROM 'sick'
"""

TABLE_HEALTH_SQL = """
SELECT table_id, CAST(count(*) AS BIGINT) AS people,
       CASE WHEN bool_or(test = 'sick') THEN 'concern' ELSE 'healthy' END AS status
FROM attendees GROUP BY 1
"""

EXPOSED_ATTENDEES_SQL = """
SELECT DISTINCT a.id, a.name FROM attendees a
WHERE a.id NOT IN (SELECT id FROM illness_reports)
  AND a.table_id IN (SELECT b.table_id FROM attendees b
                     WHERE b.id IN (SELECT id FROM illness_reports) AND b.table_id IS NOT NULL)
"""

DISCLOSURE_ROSTER_SQL = """
SELECT id, name, table_id FROM attendees
"""

DISCLOSURE_REPORTS_SQL = """
SELECT id, test FROM attendees WHERE test = 'sick'
"""

TABLE_SICK_RATE_SQL = """
WITH a AS (SELECT DISTINCT * FROM attendees),
n AS (SELECT table_id, lower(regexp_replace(test, '^\\s+|\\s+$', '', 'g')) AS t FROM a
      WHERE table_id IS NOT NULL)
SELECT table_id, CAST(count(*) AS BIGINT) AS people,
       CAST(count(*) FILTER (WHERE t = 'sick') AS BIGINT) AS sick,
       CAST(count(*) FILTER (WHERE t IS NOT NULL AND t <> 'pending') AS BIGINT) AS tested,
       CASE WHEN count(*) FILTER (WHERE t IS NOT NULL AND t <> 'pending') = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE t = 'sick') AS DOUBLE)
                 / count(*) FILTER (WHERE t IS NOT NULL AND t <> 'pending') END AS sick_share
FROM n GROUP BY 1
"""

LATEST_REPORTS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY reported_at DESC,
                                        test DESC NULLS LAST) AS rn FROM illness_reports),
g AS (SELECT id, min(reported_at) AS first_reported_at, count(*) AS reports
      FROM illness_reports GROUP BY 1)
SELECT r.id, r.test, r.reported_at, g.first_reported_at, CAST(g.reports AS BIGINT) AS reports
FROM r JOIN g ON r.id = g.id WHERE r.rn = 1
"""
