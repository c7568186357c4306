"""Streaming jobs over illness reports, joined to the static attendee list.

State lives in small append-only logs written per micro-batch under
``batch=<id>`` (replaced if the batch is replayed), and the maintained output
tables are recomputed only for the tables (seat groups) a batch touched:

* ``start_exposure_alerts`` – alerts for unreported attendees who sat at a
  reporter's table, with the first exposure time; an attendee who reports
  later loses the alert.
* ``start_table_status`` – per table, reports, distinct reporters and the
  first report time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowd_analytics.streaming.tables import in_partitions_of, is_complete, read_if_exists, replace_partitions, write_batch_part, write_first_copy

BUCKETS = 64


def _bucket(col: str = "table_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS))


def seats(attendees: DataFrame) -> DataFrame:
    """One (id, name, table_id) per attendee id; repeated check-ins are copies."""
    return attendees.select("id", "name", "table_id").dropDuplicates(["id"])


def stored_seats(attendees: DataFrame, state: str) -> DataFrame:
    """The seat table, deduplicated once per stream and kept under ``state/seats``.

    Partitioned by table bucket, so rebuilding a touched bucket reads only
    that bucket's seats; micro-batches never re-shuffle the attendee list.
    """
    spark = attendees.sparkSession
    path = f"{state}/seats"
    if not is_complete(spark, path):
        write_first_copy(seats(attendees).withColumn("bucket", _bucket()).repartition("bucket"), path, "bucket")
    return spark.read.parquet(path)


def start_exposure_alerts(reports: DataFrame, attendees: DataFrame, alerts: str, state: str,
                          checkpoint: str, trigger: dict | None = None, on_batch=None) -> StreamingQuery:
    """Maintain ``alerts`` (id, name, first_exposed_at), partitioned by table bucket.

    Per batch: the reporting ids are logged, and each reporter's table logs the
    batch's earliest report time. Then every table bucket the batch touched is
    rebuilt from the static seats and the two logs: seated people at a table
    with a report, minus everyone who ever reported. A marker row per touched
    bucket makes an emptied bucket replace its old alerts too.
    """
    seated = stored_seats(attendees, state)

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        reps = df.select("id", "reported_at")
        write_batch_part(reps.select("id").distinct(), f"{state}/reported", batch_id)
        firsts = (reps.join(seated.select("id", "table_id"), "id", "inner")
                  .filter(F.col("table_id").isNotNull())
                  .groupBy("table_id").agg(F.min("reported_at").alias("first_at")))
        write_batch_part(firsts, f"{state}/table_first", batch_id)
        touched = spark.read.parquet(f"{state}/table_first/batch={batch_id:010d}") \
            .select(_bucket().alias("bucket")).distinct()
        reported = spark.read.parquet(f"{state}/reported").select("id")
        first_at = (spark.read.parquet(f"{state}/table_first").groupBy("table_id")
                    .agg(F.min("first_at").alias("first_exposed_at")))
        rebuilt = (in_partitions_of(touched, seated, "bucket")
                   .join(first_at, "table_id", "inner")
                   .join(reported, "id", "left_anti")
                   .select("id", "name", "first_exposed_at", "bucket"))
        markers = touched.select(F.lit(None).cast("string").alias("id"), F.lit(None).cast("string").alias("name"),
                                 F.lit(None).cast("timestamp_ntz").alias("first_exposed_at"), "bucket")
        replace_partitions(rebuilt.unionByName(markers), alerts, "bucket")
        if on_batch:
            on_batch(batch_id)

    return (reports.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_alerts(df: DataFrame) -> DataFrame:
    return df.filter(F.col("id").isNotNull()).select("id", "name", "first_exposed_at")


def start_table_status(reports: DataFrame, attendees: DataFrame, status: str, state: str,
                       checkpoint: str, trigger: dict | None = None, on_batch=None) -> StreamingQuery:
    """Maintain ``status`` (table_id, reports, reporters, first_report_at), partitioned by bucket.

    Per batch: (table, reporter) pairs are appended to a pair log, and a delta
    row per touched table records the batch's report count, its reporters not
    seen in earlier batches, and its earliest report. The touched buckets of
    ``status`` are then recomputed from the delta log.
    """
    seated = stored_seats(attendees, state).select("id", "table_id")

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        joined = (df.select("id", "reported_at").join(seated, "id", "inner")
                  .filter(F.col("table_id").isNotNull()))
        pairs = (joined.select("table_id", "id").distinct()
                 .withColumn("batch", F.lit(batch_id)).withColumn("bucket", _bucket()))
        earlier = read_if_exists(spark, f"{state}/pairs")
        fresh = pairs
        if earlier is not None:
            seen = (in_partitions_of(pairs, earlier, "bucket")
                    .filter(F.col("batch") < batch_id).select("table_id", "id"))
            fresh = pairs.join(seen, ["table_id", "id"], "left_anti")
        new_reporters = fresh.groupBy("table_id").agg(F.count(F.lit(1)).alias("new_reporters"))
        delta = (joined.groupBy("table_id")
                 .agg(F.count(F.lit(1)).alias("reports"), F.min("reported_at").alias("first_at"))
                 .join(new_reporters, "table_id", "left")
                 .select("table_id", "reports", F.coalesce("new_reporters", F.lit(0)).alias("new_reporters"),
                         "first_at"))
        write_batch_part(delta, f"{state}/deltas", batch_id)
        pairs.write.mode("append").partitionBy("bucket").parquet(f"{state}/pairs")
        touched = (spark.read.parquet(f"{state}/deltas/batch={batch_id:010d}")
                   .select(_bucket().alias("bucket")).distinct())
        rebuilt = (spark.read.parquet(f"{state}/deltas").withColumn("bucket", _bucket())
                   .join(touched, "bucket", "left_semi")
                   .groupBy("bucket", "table_id")
                   .agg(F.sum("reports").cast("bigint").alias("reports"),
                        F.sum("new_reporters").cast("bigint").alias("reporters"),
                        F.min("first_at").alias("first_report_at")))
        replace_partitions(rebuilt, status, "bucket")
        if on_batch:
            on_batch(batch_id)

    return (reports.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_status(df: DataFrame) -> DataFrame:
    return df.select("table_id", "reports", "reporters", "first_report_at")
