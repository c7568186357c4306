"""Shop jobs over customers and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowd_analytics.operators import purchases as shop
from crowd_analytics.sources.tables import load


def small_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return shop.small_purchases(load(spark, folder, "purchases"))


def basket_stats(spark: SparkSession, folder: str) -> DataFrame:
    return shop.basket_stats(load(spark, folder, "purchases"), exact=False)


def basket_stats_exact(spark: SparkSession, folder: str) -> DataFrame:
    return shop.basket_stats(load(spark, folder, "purchases"), exact=True)


def spend_by_age(spark: SparkSession, folder: str) -> DataFrame:
    return shop.spend_by_age(load(spark, folder, "customers"), load(spark, folder, "purchases"))


def overspenders(spark: SparkSession, folder: str) -> DataFrame:
    return shop.overspenders(load(spark, folder, "customers"), load(spark, folder, "purchases"))


def sql_spend_by_age(spark: SparkSession, folder: str) -> DataFrame:
    return shop.sql_spend_by_age(spark, load(spark, folder, "customers"), load(spark, folder, "purchases"))


def purchases_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return shop.dedup_purchases(load(spark, folder, "purchases"))


def customer_spend_summary(spark: SparkSession, folder: str) -> DataFrame:
    return shop.customer_spend_summary(load(spark, folder, "customers"), load(spark, folder, "purchases"))


def spend_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return shop.spend_rollup(load(spark, folder, "customers"), load(spark, folder, "purchases"))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return shop.top_customers(load(spark, folder, "customers"), load(spark, folder, "purchases"))


SMALL_PURCHASES_SQL = """
SELECT trans_id, cust_id, trans_total, trans_num_items, trans_desc FROM purchases
WHERE trans_total <= 100.00
"""

BASKET_STATS_EXACT_SQL = """
SELECT trans_num_items, min(trans_total) AS min_total, max(trans_total) AS max_total,
       CAST(quantile_disc(trans_total, 0.5) AS DECIMAL(12,2)) AS median_total
FROM purchases WHERE trans_total <= 100.00 GROUP BY 1
"""

SPEND_BY_AGE_SQL = """
SELECT c.cust_id, c.age, CAST(sum(p.trans_num_items) AS BIGINT) AS total_items,
       CAST(sum(p.trans_total) AS DECIMAL(22,2)) AS total_amount
FROM customers c JOIN purchases p ON p.cust_id = c.cust_id
WHERE c.age BETWEEN 18 AND 21 AND p.trans_total <= 100.00
GROUP BY 1, 2
"""

OVERSPENDERS_SQL = """
WITH s AS (SELECT cust_id, sum(trans_total) AS total_spent FROM purchases
           WHERE trans_total <= 100.00 GROUP BY 1)
SELECT s.cust_id, CAST(s.total_spent AS DECIMAL(22,2)) AS total_spent, c.salary, c.address
FROM s JOIN customers c ON c.cust_id = s.cust_id WHERE s.total_spent > c.salary
"""

PURCHASES_DEDUP_SQL = """
SELECT DISTINCT trans_id, cust_id, trans_total, trans_num_items, trans_desc FROM purchases
"""

CUSTOMER_SPEND_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases WHERE cust_id IS NOT NULL),
s AS (SELECT cust_id, count(*) AS purchases, coalesce(sum(trans_num_items), 0) AS items,
             coalesce(sum(trans_total), 0) AS amount FROM p GROUP BY 1)
SELECT s.cust_id, CAST(s.purchases AS BIGINT) AS purchases, CAST(s.items AS BIGINT) AS items,
       CAST(s.amount AS DECIMAL(22,2)) AS amount, c.salary,
       CAST(s.amount AS DOUBLE) / CAST(c.salary AS DOUBLE) AS salary_share
FROM s LEFT JOIN customers c ON c.cust_id = s.cust_id
"""

SPEND_ROLLUP_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases),
j AS (SELECT CASE WHEN c.age BETWEEN 18 AND 100 THEN CAST(floor(c.age / 10) * 10 AS INTEGER) END AS age_band,
             p.trans_num_items, p.trans_total
      FROM p JOIN customers c ON c.cust_id = p.cust_id)
SELECT age_band, trans_num_items,
       CAST(grouping(age_band) + grouping(trans_num_items) AS INTEGER) AS level,
       CAST(count(*) AS BIGINT) AS purchases,
       CAST(coalesce(sum(trans_total), 0) AS DECIMAL(22,2)) AS amount
FROM j GROUP BY ROLLUP (age_band, trans_num_items)
"""

TOP_CUSTOMERS_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases WHERE cust_id IS NOT NULL AND trans_total IS NOT NULL),
s AS (SELECT cust_id, sum(trans_total) AS amount FROM p GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY amount DESC, cust_id) AS rank FROM s)
SELECT CAST(r.rank AS INTEGER) AS rank, r.cust_id, c.name, CAST(r.amount AS DECIMAL(22,2)) AS amount
FROM r LEFT JOIN customers c ON c.cust_id = r.cust_id WHERE r.rank <= 10
"""
