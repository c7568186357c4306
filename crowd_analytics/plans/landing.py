"""Landing jobs: parse export lines, quarantine bad ones, merge into the keyed tables,
and round-trip tables through delimited text.

Jobs that must write return the rows read back from what they wrote, so the
returned DataFrame is the table as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowd_analytics import schemas
from crowd_analytics.operators import upsert
from crowd_analytics.operators.social import dedup_visits
from crowd_analytics.session import new_run_dir
from crowd_analytics.sources import landing
from crowd_analytics.sources.delimited import read_csv, write_delimited
from crowd_analytics.sources.tables import load


def read_access_exports(spark: SparkSession, folder: str) -> DataFrame:
    return landing.read_access_exports(load(spark, folder, "landing_lines"))


def read_profile_exports(spark: SparkSession, folder: str) -> DataFrame:
    return landing.read_profile_exports(load(spark, folder, "landing_lines"))


def read_friend_exports(spark: SparkSession, folder: str) -> DataFrame:
    return landing.read_friend_exports(load(spark, folder, "landing_lines"))


def read_customer_csv(spark: SparkSession, folder: str) -> DataFrame:
    return landing.read_customer_csv(load(spark, folder, "landing_lines"))


def landing_quarantine(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the rejected lines of the five-field exports to a quarantine table and return it."""
    out = out_dir or new_run_dir(spark, "landing_quarantine")
    landing.quarantine(load(spark, folder, "landing_lines")).write.mode("error").parquet(out)
    return spark.read.parquet(out)


def _write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def access_log_upsert(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge valid visit exports into the visit table; quarantine rejected visit lines.

    The merged table is written to ``<out>/access_logs`` and the quarantine to
    ``<out>/quarantine``; both are replaced when run again.
    """
    out = out_dir or new_run_dir(spark, "access_log_upsert")
    lines = load(spark, folder, "landing_lines")
    merged = upsert.access_log_upsert(load(spark, folder, "access_logs"), landing.read_access_exports(lines))
    _write_table(merged, f"{out}/access_logs")
    _write_table(landing.quarantine(lines, [landing.ACCESS]), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/access_logs")


def profile_upsert(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "profile_upsert")
    lines = load(spark, folder, "landing_lines")
    merged = upsert.profile_upsert(load(spark, folder, "profiles"), landing.read_profile_exports(lines))
    _write_table(merged, f"{out}/profiles")
    return spark.read.parquet(f"{out}/profiles")


def customer_upsert(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "customer_upsert")
    lines = load(spark, folder, "landing_lines")
    records = landing.read_customer_csv(lines, with_source=True)
    merged = upsert.customer_upsert(load(spark, folder, "customers"), records)
    _write_table(merged, f"{out}/customers")
    return spark.read.parquet(f"{out}/customers")


def access_log_dedup(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the visit table with each access id once, and return it."""
    out = out_dir or new_run_dir(spark, "access_log_dedup")
    _write_table(dedup_visits(load(spark, folder, "access_logs")), out)
    return spark.read.parquet(out)


def delimited_round_trip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write profiles as CSV with a header (refusing an existing folder) and read them back."""
    out = out_dir or new_run_dir(spark, "profiles_csv")
    write_delimited(load(spark, folder, "profiles"), out, sep=",", header=True, mode="error")
    return read_csv(spark, out, schema=schemas.PROFILES, header=True, multiline=True)


# --- reference SQL (DuckDB) ---------------------------------------------------------------

_CONTENT = """
WITH l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS t FROM landing_lines
  WHERE starts_with(file_name, '{prefix}')),
h AS (SELECT file_name, arg_min(regexp_replace(t, '^\\s+|\\s+$', '', 'g'), line_no) AS hdr
      FROM l GROUP BY 1),
b AS (
  SELECT l.file_name, l.line_no, l.line,
         list_transform(string_split(l.t, ','), lambda f: regexp_replace(f, '^\\s+|\\s+$', '', 'g')) AS f
  FROM l JOIN h USING (file_name)
  WHERE regexp_replace(l.t, '^\\s+|\\s+$', '', 'g') <> ''
    AND regexp_replace(l.t, '^\\s+|\\s+$', '', 'g') <> h.hdr)
"""


def _whole(e: str) -> str:
    return f"CASE WHEN regexp_full_match({e}, '[+-]?[0-9]+') THEN TRY_CAST({e} AS BIGINT) END"


def _ts(e: str) -> str:
    return (f"CASE WHEN regexp_full_match({e}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
            f" THEN TRY_CAST({e} AS TIMESTAMP) END")


def _date(e: str) -> str:
    return f"CASE WHEN regexp_full_match({e}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({e} AS DATE) END"


READ_ACCESS_EXPORTS_SQL = _CONTENT.format(prefix="access_logs/") + f"""
SELECT file_name, line_no, {_whole('f[1]')} AS access_id, {_whole('f[2]')} AS by_who,
       {_whole('f[3]')} AS what_page, f[4] AS access_type, {_ts('f[5]')} AS access_time
FROM b WHERE len(f) = 5
"""

READ_PROFILE_EXPORTS_SQL = _CONTENT.format(prefix="profiles/") + f"""
SELECT file_name, line_no, {_whole('f[1]')} AS person_id, f[2] AS name, f[3] AS nationality,
       TRY_CAST({_whole('f[4]')} AS INTEGER) AS country_code, f[5] AS hobby
FROM b WHERE len(f) = 5
"""

READ_FRIEND_EXPORTS_SQL = _CONTENT.format(prefix="friends/") + f"""
SELECT file_name, line_no, {_whole('f[1]')} AS friend_rel, {_whole('f[2]')} AS person_id,
       {_whole('f[3]')} AS my_friend, {_date('f[4]')} AS friendship_date, f[5] AS description
FROM b WHERE len(f) = 5
"""


def _quarantine_part(prefix: str, checks: str) -> str:
    return _CONTENT.format(prefix=prefix).replace("WITH l AS", "SELECT * FROM (WITH l AS", 1) + f"""
SELECT file_name, line_no, line,
       CASE WHEN len(f) <> 5 THEN 'field_count' WHEN {checks} THEN 'bad_value' END AS reason
FROM b) WHERE reason IS NOT NULL
"""


LANDING_QUARANTINE_SQL = "\nUNION ALL\n".join([
    _quarantine_part("access_logs/", " OR ".join(
        [f"({_whole(f'f[{i}]')}) IS NULL" for i in (1, 2, 3)] + [f"({_ts('f[5]')}) IS NULL"])),
    _quarantine_part("profiles/", " OR ".join(
        [f"({_whole('f[1]')}) IS NULL", f"(TRY_CAST({_whole('f[4]')} AS INTEGER)) IS NULL"])),
    _quarantine_part("friends/", " OR ".join(
        [f"({_whole(f'f[{i}]')}) IS NULL" for i in (1, 2, 3)] + [f"({_date('f[4]')}) IS NULL"])),
])

ACCESS_LOG_UPSERT_SQL = "WITH e AS (" + READ_ACCESS_EXPORTS_SQL + """),
v AS (SELECT * FROM e WHERE access_id IS NOT NULL AND by_who IS NOT NULL
      AND what_page IS NOT NULL AND access_time IS NOT NULL),
w AS (SELECT access_id, by_who, what_page, access_type, access_time FROM (
        SELECT *, row_number() OVER (PARTITION BY access_id ORDER BY file_name DESC, line_no DESC) AS rn
        FROM v) WHERE rn = 1)
SELECT * FROM w
UNION ALL
SELECT DISTINCT * FROM access_logs a WHERE a.access_id NOT IN (SELECT access_id FROM w)
"""

PROFILE_UPSERT_SQL = "WITH e AS (" + READ_PROFILE_EXPORTS_SQL + """),
w AS (SELECT person_id, name, nationality, country_code, hobby FROM (
        SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY file_name DESC, line_no DESC) AS rn
        FROM e WHERE person_id IS NOT NULL) WHERE rn = 1)
SELECT * FROM w
UNION ALL
SELECT * FROM profiles p WHERE p.person_id NOT IN (SELECT person_id FROM w)
"""

ACCESS_LOG_DEDUP_SQL = """
SELECT DISTINCT access_id, by_who, what_page, access_type, access_time FROM access_logs
"""

DELIMITED_ROUND_TRIP_SQL = """
SELECT person_id, name, nationality, country_code, hobby FROM profiles
"""
