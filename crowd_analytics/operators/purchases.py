"""Shop analytics: small-purchase statistics and spending against salary.

Purchases are aggregated per customer before they meet the customer table, so
a customer making a large share of all purchases costs one row in the join.
Money stays DECIMAL, so sums do not depend on the order rows are added in.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"


def dedup_purchases(purchases: DataFrame) -> DataFrame:
    """One row per trans_id; redelivered copies are identical."""
    return purchases.dropDuplicates(["trans_id"])


def small_purchases(purchases: DataFrame, max_total=Decimal("100.00")) -> DataFrame:
    """Purchases with a non-null total of at most ``max_total``."""
    return purchases.filter(F.col("trans_total") <= F.lit(Decimal(str(max_total))).cast(MONEY))


def basket_stats(purchases: DataFrame, max_total=Decimal("100.00"), exact: bool = False,
                 accuracy: int = 100000) -> DataFrame:
    """Per item count: smallest, largest and median total of small purchases.

    The median is always one of the group's values. ``exact`` gives the lower
    median (``percentile_disc``), which keeps one counter per distinct total,
    so its state is bounded by the number of distinct amounts, not rows.
    """
    small = small_purchases(purchases, max_total)
    if exact:
        median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY trans_total)")
    else:
        median = F.percentile_approx("trans_total", 0.5, accuracy)
    return (small.groupBy("trans_num_items")
            .agg(F.min("trans_total").alias("min_total"),
                 F.max("trans_total").alias("max_total"),
                 median.cast(MONEY).alias("median_total")))


def _per_customer(small: DataFrame) -> DataFrame:
    return (small.groupBy("cust_id")
            .agg(F.sum("trans_num_items").alias("total_items"),
                 F.sum("trans_total").alias("total_amount")))


def spend_by_age(customers: DataFrame, purchases: DataFrame, min_age: int = 18, max_age: int = 21,
                 max_total=Decimal("100.00")) -> DataFrame:
    """Items and amount of small purchases per customer aged ``min_age``..``max_age``."""
    in_range = customers.filter(F.col("age").between(min_age, max_age)).select("cust_id", "age")
    return (_per_customer(small_purchases(purchases, max_total))
            .join(in_range, "cust_id", "inner")
            .select("cust_id", "age", "total_items", "total_amount"))


def overspenders(customers: DataFrame, purchases: DataFrame, max_total=Decimal("100.00")) -> DataFrame:
    """Customers whose small purchases add up to strictly more than their salary."""
    spent = (small_purchases(purchases, max_total).groupBy("cust_id")
             .agg(F.sum("trans_total").alias("total_spent")))
    return (spent.join(customers.select("cust_id", "salary", "address"), "cust_id", "inner")
            .filter(F.col("total_spent") > F.col("salary"))
            .select("cust_id", "total_spent", "salary", "address"))


def run_sql(spark: SparkSession, query: str, tables: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Register ``tables`` as temporary views and answer ``query`` over them.

    ``args`` binds named parameters (``:name``) in the query text.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args) if args else spark.sql(query)


# The age-range spending question, with its parameters bound by name.
SPEND_BY_AGE_QUERY = """
SELECT c.cust_id, c.age,
       SUM(p.trans_num_items) AS total_items,
       SUM(p.trans_total) AS total_amount
FROM customers c
JOIN purchases p ON p.cust_id = c.cust_id
WHERE c.age BETWEEN :min_age AND :max_age
  AND p.trans_total <= :max_total
GROUP BY c.cust_id, c.age
"""


def sql_spend_by_age(spark: SparkSession, customers: DataFrame, purchases: DataFrame, min_age: int = 18,
                     max_age: int = 21, max_total=Decimal("100.00")) -> DataFrame:
    """The spend_by_age question answered as SQL text over registered views."""
    args = {"min_age": min_age, "max_age": max_age, "max_total": Decimal(str(max_total))}
    return run_sql(spark, SPEND_BY_AGE_QUERY, {"customers": customers, "purchases": purchases}, args)


def customer_spend_summary(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per purchasing customer: purchases, items, amount, salary and share of salary."""
    per = (dedup_purchases(purchases).filter(F.col("cust_id").isNotNull())
           .groupBy("cust_id")
           .agg(F.count(F.lit(1)).alias("purchases"),
                F.coalesce(F.sum("trans_num_items"), F.lit(0)).cast("bigint").alias("items"),
                F.coalesce(F.sum("trans_total"), F.lit(0).cast("decimal(22,2)")).alias("amount")))
    return (per.join(customers.select("cust_id", "salary"), "cust_id", "left")
            .withColumn("salary_share", F.try_divide(F.col("amount").cast("double"),
                                                     F.col("salary").cast("double"))))


def spend_rollup(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchases and amount by (age band, item count), with band subtotals and a grand total.

    ``level`` is 0 for detail rows, 1 for a band subtotal and 2 for the grand
    total, so a null item count never looks like a subtotal. Purchases are
    summed per (customer, item count) before the join.
    """
    per = (dedup_purchases(purchases)
           .groupBy("cust_id", "trans_num_items")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("trans_total").alias("amt")))
    band = F.when(F.col("age").between(18, 100), (F.floor(F.col("age") / 10) * 10).cast("int"))
    joined = per.join(customers.select("cust_id", band.alias("age_band")), "cust_id", "inner")
    return (joined.rollup("age_band", "trans_num_items")
            .agg((F.grouping("age_band") + F.grouping("trans_num_items")).cast("int").alias("level"),
                 F.sum("n").cast("bigint").alias("purchases"),
                 F.coalesce(F.sum("amt"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("amount"))
            .select("age_band", "trans_num_items", "level", "purchases", "amount"))


def top_customers(customers: DataFrame, purchases: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest total spend, ranked 1..k (ties to the lower id)."""
    spend = (dedup_purchases(purchases)
             .filter(F.col("cust_id").isNotNull() & F.col("trans_total").isNotNull())
             .groupBy("cust_id").agg(F.sum("trans_total").alias("amount")))
    top = spend.orderBy(F.desc("amount"), F.asc("cust_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("amount"), F.asc("cust_id"))).cast("int"))
    names = customers.select("cust_id", "name").join(F.broadcast(ranked.select("cust_id")), "cust_id", "left_semi")
    return (ranked.join(F.broadcast(names), "cust_id", "left")
            .select("rank", "cust_id", "name", "amount"))
