"""Streaming jobs over purchases.

* ``start_overspender_alerts`` – running small-purchase totals per customer
  kept in Spark's checkpointed aggregation state. A customer is alerted once,
  when the total first exceeds the salary; later totals are logged apart.
* ``start_purchases_upsert`` – purchases merged into a table keyed by
  trans_id, so redelivered rows never count twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowd_analytics.operators.purchases import small_purchases
from crowd_analytics.streaming.tables import read_if_exists, upsert, write_batch_part

ID_BUCKET = 1_000_000
PURCHASE_COLUMNS = ["trans_id", "cust_id", "trans_total", "trans_num_items", "trans_desc"]


def start_overspender_alerts(purchases: DataFrame, customers: DataFrame, path: str, checkpoint: str,
                             max_total=Decimal("100.00"), trigger: dict | None = None,
                             on_batch=None) -> StreamingQuery:
    """Write one alert per customer to ``path/alerts`` and each changed total above salary to ``path/totals``.

    Both hold cust_id, total_spent, salary and address per batch; the total of an alert is the one that caused it.
    """
    running = (small_purchases(purchases, max_total).groupBy("cust_id")
               .agg(F.sum("trans_total").alias("total_spent")))
    people = customers.select("cust_id", "salary", "address")

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        over = (df.join(people, "cust_id", "inner").filter(F.col("total_spent") > F.col("salary"))
                .select("cust_id", "total_spent", "salary", "address"))
        write_batch_part(over, f"{path}/totals", batch_id)
        new = spark.read.parquet(f"{path}/totals/batch={batch_id:010d}")
        earlier = read_if_exists(spark, f"{path}/alerts")
        if earlier is not None:
            new = new.join(earlier.filter(F.col("batch") < batch_id).select("cust_id"), "cust_id", "left_anti")
        write_batch_part(new, f"{path}/alerts", batch_id)
        if on_batch:
            on_batch(batch_id)

    return (running.writeStream.outputMode("update").foreachBatch(batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Every alerted customer with the latest total."""
    latest = F.max(F.struct("batch", "total_spent", "salary", "address")).alias("l")
    totals = spark.read.parquet(f"{path}/totals").groupBy("cust_id").agg(latest)
    return (spark.read.parquet(f"{path}/alerts").select("cust_id").join(totals, "cust_id")
            .select("cust_id", F.col("l.total_spent").alias("total_spent"),
                    F.col("l.salary").alias("salary"), F.col("l.address").alias("address")))


def start_purchases_upsert(purchases: DataFrame, table: str, checkpoint: str, staging: str,
                           trigger: dict | None = None, on_batch=None) -> StreamingQuery:
    """Merge each micro-batch into ``table`` by trans_id (later batches win), bucketed by id range."""

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = (df.select(*PURCHASE_COLUMNS).dropDuplicates(["trans_id"])
                .withColumn("batch", F.lit(batch_id))
                .withColumn("bucket", F.floor(F.col("trans_id") / ID_BUCKET)))
        upsert(rows, table, "trans_id", "bucket", ["batch"], staging, batch_id)
        if on_batch:
            on_batch(batch_id)

    return (purchases.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_purchases(df: DataFrame) -> DataFrame:
    return df.select(*PURCHASE_COLUMNS)
