"""Streaming jobs over page visits and visit export files.

* ``start_access_dedup``   – a clean visit table with each access id exactly once.
* ``start_hourly_visits``  – per-hour visits and visitors, late rows counted,
  maintained in an output table whose touched days are recomputed per batch.
* ``start_visitor_sessions`` – sessions that end after 30 idle minutes: visits
  that arrive too late are dropped, and each session is written once when it
  closes.
* ``start_landing_ingest`` – export files parsed as they land, rejected lines
  quarantined, valid visits merged into the visit table.

Every job keeps its progress in a checkpoint folder and can be stopped and
started again with the same folders without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowd_analytics.functions.columns import ntz
from crowd_analytics.operators.sessions import visitor_sessions
from crowd_analytics.sources import landing
from crowd_analytics.streaming.tables import (in_partitions_of, insert_new, is_complete, replace_rows, upsert, write_batch_part,
                                              write_first_copy)

VISIT_COLUMNS = ["access_id", "by_who", "what_page", "access_type", "access_time"]
ID_BUCKET = 1_000_000


def _with_month(df: DataFrame) -> DataFrame:
    """Adds ``month`` (first day of the visit's month): the clean table's partition."""
    return df.withColumn("month", F.trunc(F.to_date("access_time"), "month"))


def start_access_dedup(visits: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                       on_batch=None) -> StreamingQuery:
    """Append each new access id once to ``table``.

    The table is partitioned by month of access_time (copies share it), so a
    batch looks up only the months it touches; rows are written sorted by
    time, so day-level reads skip most row groups.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        insert_new(_with_month(df.select(*VISIT_COLUMNS)), table, ["access_id"], "month", ["access_time"])
        if on_batch:
            on_batch(batch_id)

    return (visits.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_dedup_table(df: DataFrame) -> DataFrame:
    return df.select(*VISIT_COLUMNS)


def start_hourly_visits(visits: DataFrame, clean: str, output: str, checkpoint: str,
                        trigger: dict | None = None, on_batch=None) -> StreamingQuery:
    """Keep per-hour counts of distinct visits and visitors in ``output``.

    Each batch first adds its new access ids to the clean visit table
    ``clean`` (see ``start_access_dedup``), then recomputes every hour of the
    days the batch touched from the clean rows of those days only, and
    replaces those days' rows in ``output`` (partitioned by year: it holds 24
    rows a day, so few files are rewritten). Late and
    future-dated rows are counted like any other. A replayed batch recomputes
    the same days from the same clean rows.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        rows = _with_month(df.select(*VISIT_COLUMNS))
        insert_new(rows, clean, ["access_id"], "month", ["access_time"])
        days = rows.select("month", F.to_date("access_time").alias("day")).distinct()
        stored = (in_partitions_of(rows, spark.read.parquet(clean), "month")
                  .withColumn("day", F.to_date("access_time"))
                  .join(days.select("day"), "day", "left_semi"))
        hourly = (stored.groupBy(F.window("access_time", "1 hour").alias("w"))
                  .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("by_who").alias("visitors"))
                  .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "visits", "visitors", F.to_date(F.col("w.start")).alias("day"))
                  .withColumn("year", F.year("day")))
        replace_rows(hourly, output, "year", "day", f"{output}/_staging", batch_id)
        if on_batch:
            on_batch(batch_id)

    return (visits.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_hourly(df: DataFrame) -> DataFrame:
    return df.select("window_start", "window_end", "visits", "visitors")


def start_visitor_sessions(visits: DataFrame, table: str, checkpoint: str, until: str, gap_minutes: int = 30,
                           lateness: str = "2 hours", trigger: dict | None = None, on_batch=None) -> StreamingQuery:
    """Append each closed session to the Parquet table ``table``, exactly once.

    A session closes when the latest visit seen is ``lateness`` past the end of its idle gap. Later batches
    drop visits that are ``lateness`` or more behind the latest visit before them. Visits dated after ``until`` have
    no session: their clocks are wrong, and one of them would make all later visits too late.

    Only the visits of open sessions are carried from batch to batch, in ``table``/_open. The latest visit is
    always among them, and a copy of any other visit comes too late, so nothing else has to be remembered. Two
    folders take turns, so a replayed batch finds what the batch before it left.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        rows = df.filter(F.col("access_time") <= ntz(until)).select("access_id", "by_who", "what_page", "access_time")
        delay = F.expr(f"INTERVAL {lateness}")
        if batch_id:
            left = spark.read.parquet(f"{table}/_open/{(batch_id - 1) % 2}")
            latest = left.agg(F.max("access_time")).first()[0]
            rows = (rows.filter(F.col("access_time") > ntz(latest) - delay) if latest else rows).unionByName(left)
        latest = rows.agg(F.max("access_time")).first()[0]
        closed_until = ntz(latest or until) - delay - F.make_dt_interval(mins=F.lit(gap_minutes))
        write_batch_part(visitor_sessions(rows, gap_minutes).filter(F.col("session_end") <= closed_until), table, batch_id)
        active = rows.join(rows.filter(F.col("access_time") > closed_until).select("by_who").distinct(), "by_who", "left_semi")
        still_open = (visitor_sessions(active, gap_minutes).filter(F.col("session_end") > closed_until)
                      .groupBy("by_who").agg(F.min("session_start").alias("since")))
        (active.join(still_open, "by_who").filter(F.col("access_time") >= F.col("since")).drop("since")
         .dropDuplicates(["access_id"]).write.mode("overwrite").parquet(f"{table}/_open/{batch_id % 2}"))
        if on_batch:
            on_batch(batch_id)

    return (visits.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_sessions(df: DataFrame) -> DataFrame:
    return df.select("by_who", "session_start", "session_end", "visits", "pages")


def start_future_visits(visits: DataFrame, table: str, checkpoint: str, until: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append visits dated after ``until``, which the session stream leaves out, to the Parquet table ``table``."""
    return (visits.filter(F.col("access_time") > F.lit(until).cast("timestamp_ntz")).writeStream.outputMode("append")
            .format("parquet").option("path", table).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def seed_visit_table(table: DataFrame) -> DataFrame:
    """Stored visits in the shape of the merged visit table (no export source)."""
    return (table.select(*VISIT_COLUMNS)
            .withColumn("src_file", F.lit(None).cast("string"))
            .withColumn("src_line", F.lit(None).cast("bigint"))
            .withColumn("is_export", F.lit(0))
            .withColumn("bucket", F.floor(F.col("access_id") / ID_BUCKET)))


def start_landing_ingest(lines: DataFrame, base_visits: DataFrame, visit_table: str, quarantine_table: str,
                         checkpoint: str, staging: str, trigger: dict | None = None,
                         on_batch=None) -> StreamingQuery:
    """Parse visit export files as they land and merge them into ``visit_table``.

    ``lines`` must deliver whole files per micro-batch (one Parquet file of
    landing lines per export file, or any grouping that never splits a file).
    The visit table starts as ``base_visits`` with one row per access id; an
    export row replaces a stored row when it comes from a greater
    (file_name, line_no), so the result does not depend on arrival order.
    Rejected lines go to ``quarantine_table`` once each.
    """
    spark = base_visits.sparkSession
    if not is_complete(spark, visit_table):
        write_first_copy(seed_visit_table(base_visits.dropDuplicates(["access_id"])), visit_table, "bucket")

    def batch(df: DataFrame, batch_id: int) -> None:
        exports = landing.read_access_exports(df)
        valid = exports.filter(F.col("access_id").isNotNull() & F.col("by_who").isNotNull()
                               & F.col("what_page").isNotNull() & F.col("access_time").isNotNull())
        rows = (valid.select(*VISIT_COLUMNS, F.col("file_name").alias("src_file"),
                             F.col("line_no").alias("src_line"))
                .withColumn("is_export", F.lit(1))
                .withColumn("bucket", F.floor(F.col("access_id") / ID_BUCKET)))
        upsert(rows, visit_table, "access_id", "bucket", ["is_export", "src_file", "src_line"],
               staging, batch_id)
        rejected = (landing.quarantine(df, [landing.ACCESS])
                    .withColumn("part", F.pmod(F.xxhash64("file_name"), F.lit(16))))
        insert_new(rejected, quarantine_table, ["file_name", "line_no"], "part")
        if on_batch:
            on_batch(batch_id)

    return (lines.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_visit_table(df: DataFrame) -> DataFrame:
    return df.select(*VISIT_COLUMNS)


def read_quarantine(df: DataFrame) -> DataFrame:
    return df.select("file_name", "line_no", "line", "reason")
