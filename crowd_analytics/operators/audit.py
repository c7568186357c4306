"""Checks of new data: links that point to nothing, and what every column holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dangling_links(rows: DataFrame, column: str, target: DataFrame, key: str, name: str) -> DataFrame:
    """One row: link (``name``), total_rows, null_rows, dangling_rows and missing_keys.

    Rows are counted per value before the join, so a value that most rows share costs no more than others.
    """
    per_value = rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    known = target.select(F.col(key).alias("value")).distinct().withColumn("known", F.lit(True))
    null, missing = F.col("value").isNull(), F.col("value").isNotNull() & F.col("known").isNull()

    def rows_where(condition) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return per_value.join(known, "value", "left").agg(
        rows_where(F.lit(True)).alias("total_rows"), rows_where(null).alias("null_rows"),
        rows_where(missing).alias("dangling_rows"), F.count(F.when(missing, 1)).alias("missing_keys"),
    ).select(F.lit(name).alias("link"), "*")


def values_of(rows: DataFrame, name: str) -> DataFrame:
    """table_name, column_name, value (as text), is_text and n: every value of every column, and one null that counts 0.

    The null makes sure that each column of an empty table is seen. 0 and -0 are one value.
    """
    def as_text(column: str, kind: str) -> Column:
        value = F.col(f"`{column}`")
        if kind in ("float", "double"):
            value = F.when(value == 0, F.lit(0.0).cast(kind)).otherwise(value)
        return F.hex(value) if kind == "binary" else value.cast("string")

    def cell(column: str, kind: str, value: Column, n: int) -> Column:
        return F.struct(F.lit(column).alias("column_name"), value.alias("value"), F.lit(kind == "string").alias("is_text"),
                        F.lit(n).cast("long").alias("n"))

    cells = rows.select(F.explode(F.array(*[cell(c, kind, as_text(c, kind), 1) for c, kind in rows.dtypes])).alias("cell"))
    none = F.array(*[cell(c, kind, F.lit(None).cast("string"), 0) for c, kind in rows.dtypes])
    seen = rows.sparkSession.range(1).select(F.explode(none).alias("cell"))
    return cells.union(seen).select(F.lit(name).alias("table_name"), "cell.*")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of the given tables: its rows and how many are null, blank, distinct or the most frequent value.

    Each table is read once. Rows are counted per value before they are brought together, so a value that
    most rows share costs no more than others. Blank rows are counted for text columns only.
    """
    counts = (reduce(DataFrame.union, [values_of(rows, name) for name, rows in tables.items()])
              .groupBy("table_name", "column_name", "is_text", "value").agg(F.sum("n").alias("n")))
    null, blank = F.col("value").isNull(), F.col("value").rlike(r"\A[ \t\r\n]*\z")

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return counts.groupBy("table_name", "column_name", "is_text").agg(
        F.sum("n").alias("total_rows"), rows_where(null).alias("null_rows"), F.count("value").alias("distinct_values"),
        F.coalesce(F.max(F.when(~null, F.col("n"))), F.lit(0)).alias("top_rows"),
        F.when(F.col("is_text"), rows_where(blank)).alias("blank_rows")).drop("is_text")
