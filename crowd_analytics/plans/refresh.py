"""Daily refreshes: load the waiting exports, merge them into the tables and answer the usual questions.

Each run writes the merged tables and the answers below one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowd_analytics.operators import changes, upsert
from crowd_analytics.plans.batch import answer_purchase_questions, run_tasks, social_questions
from crowd_analytics.session import new_run_dir
from crowd_analytics.sources import landing
from crowd_analytics.sources.delimited import read_csv_inferred, write_delimited
from crowd_analytics.sources.tables import load


def _stored(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def with_inferred_types(records: DataFrame, path: str) -> DataFrame:
    """``records`` with column types that fit all their values, stored as CSV under ``path``."""
    write_delimited(records, path, header=True)
    return read_csv_inferred(records.sparkSession, path, multiline=True)


def social_refresh(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge the visit, profile and friendship exports and answer questions A-H on the merged tables."""
    out = out_dir or new_run_dir(spark, "social_refresh")
    lines = load(spark, folder, "landing_lines")
    profiles = _stored(upsert.profile_upsert(load(spark, folder, "profiles"), landing.read_profile_exports(lines)), f"{out}/profiles")
    friends = _stored(upsert.friend_upsert(load(spark, folder, "friends"), landing.read_friend_exports(lines)), f"{out}/friends")
    visits = _stored(upsert.access_log_upsert(load(spark, folder, "access_logs"), landing.read_access_exports(lines)),
                     f"{out}/access_logs")
    outcomes = run_tasks(spark, f"{out}/answers", social_questions(profiles, friends, visits), sep="\t", header=False)
    return spark.createDataFrame([(task, rows) for task, rows, _, _ in outcomes], "task string, rows_written bigint")


def shop_refresh(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge the customer and purchase exports and answer the four purchase questions on the merged tables."""
    out = out_dir or new_run_dir(spark, "shop_refresh")
    records = landing.read_customer_csv(load(spark, folder, "landing_lines"), with_source=True)
    customers = _stored(upsert.customer_upsert(load(spark, folder, "customers"), records), f"{out}/customers")
    bought = with_inferred_types(landing.read_purchase_csv(load(spark, folder, "upload_lines")), f"{out}/purchase_records")
    purchases = _stored(upsert.purchase_upsert(load(spark, folder, "purchases"), bought), f"{out}/purchases")
    return answer_purchase_questions(spark, customers, purchases, f"{out}/answers")


def table_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every value that the waiting exports add to or change in the profile and customer tables."""
    lines = load(spark, folder, "landing_lines")
    profiles, customers = load(spark, folder, "profiles"), load(spark, folder, "customers")
    new_profiles = upsert.profile_upsert(profiles, landing.read_profile_exports(lines))
    new_customers = upsert.customer_upsert(customers, landing.read_customer_csv(lines, with_source=True))
    return (changes.changed_values(profiles, new_profiles, "person_id", "profiles")
            .union(changes.changed_values(customers, new_customers, "cust_id", "customers")))
