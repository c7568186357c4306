"""Table generators that run on Spark.

Each starts from ``spark.range`` and derives every value from a hash of
(seed, column, row id), so a table of any size is produced in parallel and
the same parameters give the same rows under any partitioning. Names, streets
and descriptions are made from the invented syllables below; none contains a
comma or a line break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowd_analytics.functions.draws import pick, uniform01, uniform_int

# Invented syllables for names, streets, towns and purchase descriptions.
SYLLABLES = ["ba", "co", "dor", "fen", "gri", "ju", "ka", "lan", "mar", "ne", "pe", "qui",
             "ren", "sil", "sten", "tel", "tru", "vi", "wen", "ya", "zo", "lo", "mi", "ru"]
STREET_KINDS = ["St", "Ave", "Blvd", "Ct", "Ln", "Pl", "Rd", "Way"]


def _word(seed: int, name: str, row, parts: int, *extra) -> "F.Column":
    sy = [pick(seed, f"{name}{i}", row, SYLLABLES, *extra) for i in range(parts)]
    return F.initcap(F.concat(*sy))


def generate_points(spark: SparkSession, n: int = 3000, lo: int = 0, hi: int = 5000, seed: int = 42) -> DataFrame:
    """``n`` points with ids 0..n-1 and whole-number coordinates uniform in ``lo..hi``."""
    row = F.col("id")
    return spark.range(n).select(
        row.alias("point_id"),
        uniform_int(seed, "x", row, lo, hi).cast("double").alias("x"),
        uniform_int(seed, "y", row, lo, hi).cast("double").alias("y"))


def generate_seeds(spark: SparkSession, seed: int = 42, lo: int = 0, hi: int = 10000,
                   min_k: int = 2, max_k: int = 20) -> DataFrame:
    """A random number k in ``min_k..max_k`` of starting centroids with ids 0..k-1."""
    row = F.col("id")
    k = uniform_int(seed, "k", F.lit(0), min_k, max_k)
    return (spark.range(max_k).filter(row < k).select(
        row.cast("int").alias("cluster_id"),
        uniform_int(seed, "x", row, lo, hi).cast("double").alias("x"),
        uniform_int(seed, "y", row, lo, hi).cast("double").alias("y")))


def generate_attendees(spark: SparkSession, n: int = 1_500_000, tables: int = 100, sick_rate: float = 0.05,
                       seed: int = 42) -> DataFrame:
    """Attendees 'p1'..'pn' named 'Person_<i>', seated uniformly at tables 1..tables."""
    row = F.col("id")
    return spark.range(1, n + 1).select(
        F.concat(F.lit("p"), row.cast("string")).alias("id"),
        F.concat(F.lit("Person_"), row.cast("string")).alias("name"),
        uniform_int(seed, "table", row, 1, tables).alias("table_id"),
        F.when(uniform01(seed, "test", row) < F.lit(sick_rate), F.lit("sick"))
         .otherwise(F.lit("not-sick")).alias("test"))


def generate_customers(spark: SparkSession, n: int = 500, seed: int = 42) -> DataFrame:
    """Customers 1..n, age 18..100, salary 1,000.00..10,000.00, invented one-line name and address."""
    row = F.col("id")
    address = F.concat_ws(" ", uniform_int(seed, "house", row, 1, 9999).cast("string"),
                          _word(seed, "street", row, 3), pick(seed, "kind", row, STREET_KINDS),
                          _word(seed, "town", row, 3))
    return spark.range(1, n + 1).select(
        row.alias("cust_id"),
        F.concat_ws(" ", _word(seed, "first", row, 2), _word(seed, "last", row, 3)).alias("name"),
        uniform_int(seed, "age", row, 18, 100).cast("int").alias("age"),
        address.alias("address"),
        (uniform_int(seed, "salary", row, 100000, 1000000).cast("decimal(12,0)") / 100)
        .cast("decimal(12,2)").alias("salary"))


def generate_purchases(spark: SparkSession, n: int = 3000, customers: int = 500, seed: int = 42) -> DataFrame:
    """Purchases 1..n by customers 1..customers: total 10.00..2,000.00, 1..15 items, 20..50 words."""
    row = F.col("id")
    words = uniform_int(seed, "words", row, 20, 50).cast("int")
    desc = F.array_join(F.transform(F.sequence(F.lit(1), words),
                                    lambda i: _word(seed, "desc", row, 2, i.cast("bigint"))), " ")
    return spark.range(1, n + 1).select(
        row.alias("trans_id"),
        uniform_int(seed, "cust", row, 1, customers).alias("cust_id"),
        (uniform_int(seed, "total", row, 1000, 200000).cast("decimal(12,0)") / 100)
        .cast("decimal(12,2)").alias("trans_total"),
        uniform_int(seed, "items", row, 1, 15).cast("int").alias("trans_num_items"),
        desc.alias("trans_desc"))
