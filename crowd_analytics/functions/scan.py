"""Running aggregates per key that stay parallel when one key is very hot.

A window ``PARTITION BY key ORDER BY o`` sends every row of a key to one
task. When one visitor, file or group holds a third of all rows, that task
becomes the whole job. ``running_agg`` splits each key into chunks of a
monotone whole-number function of the order (an id range, a day), computes
the running value inside each (key, chunk) window, and adds the carry from
earlier chunks, which comes from a much smaller window over one row per
(key, chunk). Results equal the plain window's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task holds in memory when rows are dealt out by ``in_even_tasks``.
TASK_ROWS = 1_000_000

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, carry: Column, inner: Column) -> Column:
    if kind == "sum":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(inner, F.lit(0))
    pick = F.greatest if kind == "max" else F.least
    return pick(carry, inner)  # null-skipping: either side may be absent


def running_agg(df: DataFrame, keys: list[str], order: list[str], chunk: Column, value: Column | str,
                out: str, kind: str = "max", inclusive: bool = True) -> DataFrame:
    """Add column ``out``: the running ``kind`` of ``value`` per ``keys`` in ``order``.

    ``chunk`` must not decrease along ``order`` within a key. With
    ``inclusive=False`` a row's own value is left out (the value over rows
    strictly before it). Rows tied in ``order`` are taken in an arbitrary but
    fixed order, as a ROWS frame does.
    """
    agg = _AGGS[kind]
    val = F.col(value) if isinstance(value, str) else value
    staged = df.withColumn("_chunk", chunk).withColumn("_val", val)
    upper = 0 if inclusive else -1
    inner_w = (Window.partitionBy(*keys, "_chunk").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, upper))
    staged = staged.withColumn("_inner", agg("_val").over(inner_w))
    per_chunk = staged.groupBy(*keys, "_chunk").agg(agg("_val").alias("_tot"))
    carry_w = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carries = per_chunk.select(*keys, "_chunk", agg("_tot").over(carry_w).alias("_carry"))
    return (staged.join(carries, [*keys, "_chunk"], "inner")
            .withColumn(out, _combine(kind, F.col("_carry"), F.col("_inner")))
            .drop("_chunk", "_val", "_inner", "_carry"))


def in_even_tasks(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """``df`` dealt out by ``keys`` to tasks of about ``TASK_ROWS`` rows, so a task's memory doesn't grow with the table.

    Left alone, Spark sizes tasks by compressed bytes, and narrow rows take many times that in memory.
    ``rows`` is the number of rows to expect, counted if it isn't given.
    """
    rows = df.count() if rows is None else rows
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS)), *keys)


def numbered(df: DataFrame, order: list[str], out: str, path: str) -> DataFrame:
    """Add column ``out``: 0, 1, 2 ... in ``order``, without bringing all rows into one task.

    Rows are sorted in ranges and stored under ``path``. A range then starts at the number of rows in the
    ranges before it.
    """
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("_range", F.spark_partition_id()).withColumn("_row", row).write.parquet(path))
    stored = df.sparkSession.read.parquet(path)
    starts, total = [], 0
    for r in stored.groupBy("_range").count().orderBy("_range").collect():
        starts.append((r["_range"], total))
        total += r["count"]
    starts = df.sparkSession.createDataFrame(starts, "_range int, _start bigint")
    return stored.join(F.broadcast(starts), "_range").withColumn(out, F.col("_start") + F.col("_row")).drop("_range", "_row", "_start")
