"""Group customers by where they stand among all others in salary and spending."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowd_analytics.functions.scan import running_agg
from crowd_analytics.operators import clustering
from crowd_analytics.operators.purchases import dedup_purchases
from crowd_analytics.session import new_run_dir


def with_standing(rows: DataFrame, column: str, out: str, total: int, steps: int) -> DataFrame:
    """Add ``out``: how many of ``total`` rows have a smaller ``column``, scaled to 0 .. ``steps`` and rounded down.

    Rows are counted per value first, so a value that many share costs one row. The counts are then added up
    in stretches of values that differ by at most a thousandth, and carried from one stretch to the next.
    """
    value = F.col(column).cast("double")
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n"), F.lit(0).alias("everyone"))
    stretch = F.floor(F.signum(value) * F.log1p(F.abs(value)) * 1000)
    upto = running_agg(counts, ["everyone"], [column], stretch, "n", "upto", kind="sum")
    standing = upto.select(column, F.expr(f"{steps} * (upto - n) DIV {max(total, 1)}").alias(out))
    return rows.join(standing, column)


def customer_segments(customers: DataFrame, purchases: DataFrame, seeds: DataFrame, max_iterations: int = 20,
                      tol: float = 0.01, steps: int = 5000) -> DataFrame:
    """Every customer with a salary: cust_id, salary, spent, standing in both (x, y) and the group they fall into.

    The standings are points that k-means groups from the given seeds. They depend on the order of salaries
    and of spending only, so a change of currency moves nobody to another group.
    """
    spark, path = customers.sparkSession, new_run_dir(customers.sparkSession, "customer_segments")
    spent = dedup_purchases(purchases).groupBy("cust_id").agg(F.sum("trans_total").alias("spent"))
    paid = customers.filter(F.col("salary").isNotNull()).select("cust_id", "salary").join(spent, "cust_id", "left")
    paid.withColumn("spent", F.coalesce("spent", F.lit(0).cast("decimal(22,2)"))).write.parquet(f"{path}/spent")
    paid = spark.read.parquet(f"{path}/spent")
    total = paid.count()
    placed = with_standing(with_standing(paid, "salary", "x", total, steps), "spent", "y", total, steps)
    placed.withColumns({c: F.col(c).cast("double") for c in "xy"}).write.parquet(f"{path}/placed")
    placed = spark.read.parquet(f"{path}/placed")
    final = clustering.kmeans_converged(placed, seeds, max_iterations, tol).centroids
    return clustering.with_nearest(placed, final).select(
        "cust_id", "salary", "spent", F.col("x").cast("long").alias("x"), F.col("y").cast("long").alias("y"), "cluster_id")
