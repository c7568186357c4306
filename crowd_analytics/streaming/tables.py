"""Stream sources and idempotent Parquet table writes for ``foreachBatch`` sinks.

A micro-batch may be replayed after a failure (its offsets were logged but
its commit was not), so every write below gives the same table whether a
batch runs once or several times:

* ``insert_new``  appends only rows whose key is not yet stored (keys never
  move between partitions, so only the partitions the batch touches are read);
* ``upsert``      recomputes the touched partitions from the stored rows plus
  the batch, keeps one winner per key, and replaces those partitions;
* ``write_batch_part`` stores a per-batch result under ``batch=<id>``,
  replacing whatever an earlier attempt of the same batch left there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from crowd_analytics import schemas


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the table ``name`` stored as ``<folder>/<name>.parquet`` (file or folder of files)."""
    # a stream takes a single file only from a pattern, and this one matches just the table
    return stream_folder(spark, f"{folder}/{name}.parque[t]", name, max_files)


def stream_folder(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream Parquet files landing in ``path`` with the declared schema of table ``name``."""
    reader = spark.readStream.schema(schemas.BY_TABLE[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with ``availableNow`` has processed everything."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def in_partitions_of(rows: DataFrame, stored: DataFrame, part: str, most: int = 10_000) -> DataFrame:
    """The rows of ``stored`` in the partitions that ``rows`` names, so that only those are read.

    Beyond ``most`` partitions their names are joined instead of put into the plan.
    """
    named = rows.select(part).distinct()
    values = [r[0] for r in named.limit(most + 1).collect()]
    if len(values) > most:
        return stored.join(named, part, "left_semi")
    return stored.filter(F.col(part).isin([v for v in values if v is not None]))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written to ``path`` to the end."""
    return bool(finished_copies(spark, path))


def write_first_copy(df: DataFrame, path: str, part: str) -> None:
    """Write a whole partitioned table and mark it as finished.

    Spark leaves no mark when it replaces partitions one by one. After a stop, the same rows replace what is there.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)
    context = df.sparkSession.sparkContext
    mark = context._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    mark.getFileSystem(context._jsc.hadoopConfiguration()).create(mark, True).close()


def finished_copies(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose write has finished."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def swap_in(merged: Callable[[], DataFrame], path: str, part: str, staging: str, batch_id: int, spark: SparkSession) -> None:
    """Replace partitions of ``path`` by way of a staged copy named after the batch.

    If an earlier attempt of the batch stopped after its copy was complete, some partitions may be gone
    from the table already, so the swap is finished from that copy, which stays where it is.
    """
    root = f"{staging.rstrip('/')}/batch-{batch_id}"
    earlier = finished_copies(spark, f"{root}-*")
    if earlier:
        replace_partitions(spark.read.parquet(earlier[0]), path, part)
        return
    scratch = f"{root}-{uuid.uuid4().hex}"
    merged().write.mode("error").parquet(scratch)
    replace_partitions(spark.read.parquet(scratch), path, part)
    _remove_own_folder(spark, scratch)


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder created by the calling function in this run."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def insert_new(batch: DataFrame, path: str, keys: list[str], part: str,
               cluster: list[str] | None = None) -> None:
    """Append the batch rows whose ``keys`` are not stored yet (one row per key).

    ``part`` must be a function of the keys, so a stored key is always found
    in the partition its new copy names. ``cluster`` columns range-partition
    and sort the rows before writing, so each task writes few, ordered files
    and later reads can skip row groups by their statistics.
    """
    spark = batch.sparkSession
    new = batch.dropDuplicates(keys)
    stored = read_if_exists(spark, path)
    if stored is not None:
        new = new.join(in_partitions_of(batch, stored, part).select(part, *keys), [part, *keys], "left_anti")
    order = [part, *(cluster or [])]
    new = new.repartitionByRange(*order).sortWithinPartitions(*order)
    new.write.mode("append").partitionBy(part).parquet(path)


def upsert(batch: DataFrame, path: str, key: str, part: str, rank: list[str], staging: str,
           batch_id: int) -> None:
    """Merge the batch into the table at ``path``: per key, the row with the greatest ``rank`` wins.

    Only the partitions named by the batch are rewritten; they go through a new
    folder under ``staging`` (see ``swap_in``), so the table is never read and
    replaced by the same job.
    """
    spark = batch.sparkSession
    stored = read_if_exists(spark, path)
    others = [c for c in batch.columns if c not in (key, *rank)]

    def merged(rows: DataFrame) -> DataFrame:
        best = rows.groupBy(key).agg(F.max(F.struct(*rank, *others)).alias("_best"))
        return best.select(key, *[F.col("_best")[c].alias(c) for c in (*rank, *others)])

    def with_stored() -> DataFrame:
        kept = in_partitions_of(batch, stored, part)
        return merged(kept.select(*batch.columns).unionByName(batch))

    if stored is None:
        replace_partitions(merged(batch), path, part)
    else:
        swap_in(with_stored, path, part, staging, batch_id, spark)


def replace_partitions(df: DataFrame, path: str, part: str) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for, keeping the others.

    Rows are grouped by partition first, so each partition is written as few
    files; a large one is split over several tasks.
    """
    df.hint("rebalance", part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)


def replace_rows(new_rows: DataFrame, path: str, part: str, scope: str, staging: str, batch_id: int) -> None:
    """Replace, inside the partitions ``new_rows`` touch, every row whose ``scope``
    value occurs in ``new_rows`` (for example all hours of the days recomputed).

    Rows of other scopes in those partitions are kept; the result goes through
    a new folder under ``staging`` (see ``swap_in``).
    """
    spark = new_rows.sparkSession
    stored = read_if_exists(spark, path)
    if stored is None:
        replace_partitions(new_rows, path, part)
        return
    kept = (in_partitions_of(new_rows, stored, part)
            .join(new_rows.select(scope).distinct(), scope, "left_anti")
            .select(*new_rows.columns))
    swap_in(lambda: kept.unionByName(new_rows), path, part, staging, batch_id, spark)


def write_batch_part(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's rows under ``path/batch=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id:010d}")
