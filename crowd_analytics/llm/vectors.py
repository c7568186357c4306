"""Embeddings as whole numbers, and sums over all of them, for exact work on vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Components beyond this count as this, so that products and sums of them fit into 64 bits.
LARGEST = 1 << 15


def whole_vectors(vectors: DataFrame, scale: int, multiple: int = 1) -> tuple[DataFrame, int]:
    """The rows whose ``embedding`` is finite, with a column ``vector``, and the number of its components.

    ``vector`` holds floor(scale * x) for every component x. Null vectors and those with a null, NaN or
    infinite component are left out. Shorter vectors get zeros behind their last component, up to the
    longest vector and then to a ``multiple``.
    """
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    def whole(x: Column) -> Column:
        return F.floor(F.greatest(F.least(x.cast("double"), F.lit(float(LARGEST))), F.lit(float(-LARGEST))) * scale).cast("int")

    kept = vectors.filter(F.forall("embedding", finite))
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = -(-max(longest, 1) // multiple) * multiple
    vector = F.transform("embedding", whole)
    padded = F.concat(vector, F.array_repeat(F.lit(0), F.lit(width) - F.size("embedding")))
    return kept.withColumn("vector", F.when(F.size("embedding") < width, padded).otherwise(vector)), width


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a column as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def blocks(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, ``rows`` at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while held and sum(map(len, held)) + len(batch) >= rows:
            need = rows - sum(map(len, held))
            yield pa.concat_batches([*held, batch.slice(0, need)])
            held, batch = [], batch.slice(need)
        while len(batch) >= rows:
            yield batch.slice(0, rows)
            batch = batch.slice(rows)
        if len(batch):
            held.append(batch)
    if held:
        yield pa.concat_batches(held)


def summed(table: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], size: int, kind: type) -> np.ndarray:
    """The sum of ``measure`` over all batches of a table; it gives ``size`` numbers of type ``kind`` each time.

    Tasks add up their own batches, and Spark adds up the tasks place by place, so the session only
    receives ``size`` rows.
    """
    def add(batches):
        total = np.zeros(size, kind)
        for batch in batches:
            total += measure(batch)
        yield pa.record_batch([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)], ["place", "value"])

    spark_kind = {np.int64: "long", np.float64: "double"}[kind]
    rows = table.mapInArrow(add, f"place int, value {spark_kind}").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.zeros(size, kind)
    for place, value in rows.collect():
        total[place] = value
    return total
