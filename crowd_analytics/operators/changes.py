"""What differs between two versions of a table, value by value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE = 64  # keys that share a digest


def changed_values(before: DataFrame, after: DataFrame, key: str, name: str) -> DataFrame:
    """One row per value that ``after`` adds to or changes in ``before``; ``key`` is a whole number, unique in both.

    Keys are grouped into ranges, and each version has a digest of every range: the number of its rows and
    two sums of row hashes. Only rows of ranges whose digests differ are compared. Returns table_name, row_id,
    column_name, change ('added' for a row that was missing, else 'changed'), old_value and new_value as text.
    """
    columns = before.columns
    after = after.select(*columns)

    def ranged(table: DataFrame) -> DataFrame:
        return table.withColumn("_range", F.floor(F.col(key) / RANGE))

    def digests(table: DataFrame) -> DataFrame:
        # the column's number and whether it is null keep values apart that would hash alike
        values = [F.struct(F.lit(k), F.col(c).isNull(), F.col(c)) for k, c in enumerate(columns)]
        first, second = F.xxhash64(*values), F.xxhash64(F.lit("second"), *values)
        return ranged(table).groupBy("_range").agg(
            F.count(F.lit(1)).alias("rows"), F.sum(first.cast("decimal(20,0)")).alias("a"), F.sum(second.cast("decimal(20,0)")).alias("b"))

    differing = digests(after).join(digests(before), ["_range", "rows", "a", "b"], "left_anti").select("_range")
    old = ranged(before).join(differing, "_range", "left_semi").select(
        F.col(key).alias("row_id"), F.struct(*columns).alias("old"))
    new = ranged(after).join(differing, "_range", "left_semi").select(
        F.col(key).alias("row_id"), F.struct(*columns).alias("new"))
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("old")[c].cast("string").alias("old_value"),
                                F.col("new")[c].cast("string").alias("new_value")) for c in columns])
    return (new.join(old, "row_id", "left")
            .select("row_id", F.when(F.col("old").isNull(), "added").otherwise("changed").alias("change"), F.inline(values))
            .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select(F.lit(name).alias("table_name"), "row_id", "column_name", "change", "old_value", "new_value"))
