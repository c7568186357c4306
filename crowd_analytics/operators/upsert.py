"""Merge new export records into keyed tables (insert new keys, replace changed ones).

The merge is one aggregation per key: every candidate row carries a priority
(exports above the stored table, later files and lines above earlier ones)
and ``max`` over a struct led by that priority picks the winner. No window
sorts a key's rows, partial aggregation runs before the shuffle, and re-running
the merge on its own output with the same exports returns the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_latest(table: DataFrame, exports: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key`` over both inputs; an export row beats the table's row.

    Among export rows of a key, the greatest ``order`` tuple wins. Table rows of
    a key are assumed identical (copies), so any of them may stand.
    """
    columns = table.columns
    zero = [F.lit(None).cast(exports.schema[c].dataType).alias(c) for c in order]
    tagged_table = table.select(F.lit(0).alias("_prio"), *zero, *columns)
    tagged_exports = exports.select(F.lit(1).alias("_prio"), *order, *columns)
    cands = tagged_table.unionByName(tagged_exports)
    value_cols = [c for c in columns if c != key]
    best = F.max(F.struct("_prio", *order, *value_cols)).alias("_best")
    return (cands.groupBy(key).agg(best)
            .select(key, *[F.col("_best")[c].alias(c) for c in value_cols])
            .select(*columns))


def access_log_upsert(access_logs: DataFrame, access_exports: DataFrame) -> DataFrame:
    """Visit table merged with valid visit export rows; the latest (file, line) wins per access_id."""
    valid = access_exports.filter(F.col("access_id").isNotNull() & F.col("by_who").isNotNull()
                                  & F.col("what_page").isNotNull() & F.col("access_time").isNotNull())
    return merge_latest(access_logs, valid, "access_id", ["file_name", "line_no"])


def profile_upsert(profiles: DataFrame, profile_exports: DataFrame) -> DataFrame:
    """Profiles with new and changed export rows applied; the latest (file, line) wins."""
    valid = profile_exports.filter(F.col("person_id").isNotNull())
    return merge_latest(profiles, valid, "person_id", ["file_name", "line_no"])


def customer_upsert(customers: DataFrame, customer_records: DataFrame) -> DataFrame:
    """Customers with records from the quoted CSV exports applied.

    ``customer_records`` are read_customer_csv rows with their source
    (file_name, record_no). The greatest file name, then the latest record,
    wins; salary is rounded to cents.
    """
    exports = (customer_records.filter(F.col("CustID").isNotNull())
               .select("file_name", "record_no",
                       F.col("CustID").alias("cust_id"), F.col("Name").alias("name"),
                       F.col("Age").alias("age"), F.col("Address").alias("address"),
                       F.round(F.col("Salary"), 2).try_cast("decimal(12,2)").alias("salary")))
    return merge_latest(customers, exports, "cust_id", ["file_name", "record_no"])


def friend_upsert(friends: DataFrame, friend_exports: DataFrame) -> DataFrame:
    """Friendships with new and changed export rows applied; the latest (file, line) wins."""
    valid = friend_exports.filter(F.col("friend_rel").isNotNull() & F.col("person_id").isNotNull() & F.col("my_friend").isNotNull())
    return merge_latest(friends, valid, "friend_rel", ["file_name", "line_no"])


def purchase_upsert(purchases: DataFrame, purchase_records: DataFrame) -> DataFrame:
    """Purchases with records from the quoted CSV exports applied; the latest (file, record) wins.

    Values that are not numbers of the column's kind become null, and totals are rounded to cents.
    """
    def number(name: str, kind: str):
        text = purchase_records.schema[name].dataType.simpleString() == "string"
        value = F.trim(name).try_cast("double") if text else F.col(name)
        if kind == "double":
            return value.cast("double")
        whole = (F.trim(name) if text else value).try_cast(kind)
        return F.when(whole == value, whole)

    exports = (purchase_records.select(
        "file_name", "record_no", number("TransID", "bigint").alias("trans_id"), number("CustID", "bigint").alias("cust_id"),
        F.round(number("TransTotal", "double"), 2).try_cast("decimal(12,2)").alias("trans_total"),
        number("TransNumItems", "int").alias("trans_num_items"), F.col("TransDesc").cast("string").alias("trans_desc"))
        .filter("trans_id IS NOT NULL"))
    return merge_latest(purchases, exports, "trans_id", ["file_name", "record_no"])
