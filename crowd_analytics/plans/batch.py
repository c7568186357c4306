"""Batch runs that answer a family of questions in sequence and write each answer
to its own folder, reporting per question what was written.

* ``social_batch_tasks``  – the eight social questions A-H, tab-separated, with
  a per-task status and elapsed seconds; a failing task does not stop the rest.
* ``social_script_tasks`` – the scripted variant of A-H, comma-separated.
* ``tracing_batch_queries`` – the five tracing questions as text lines.
* ``purchase_sql_batch`` – the four purchase questions as SQL over views, CSV with header.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crowd_analytics.operators import purchases as shop
from crowd_analytics.operators import social, tracing
from crowd_analytics.session import new_run_dir
from crowd_analytics.sources.delimited import read_csv, write_delimited
from crowd_analytics.sources.tables import load

log = logging.getLogger(__name__)

AS_OF = "2024-12-15 00:00:00"


def count_written(spark: SparkSession, path: str, like: DataFrame, sep: str, header: bool) -> int:
    """Rows in a folder written by ``write_delimited``, read back as quoted text."""
    schema = T.StructType([T.StructField(f.name, T.StringType()) for f in like.schema.fields])
    return read_csv(spark, path, schema=schema, header=header, multiline=True, sep=sep).count()


def run_tasks(spark: SparkSession, out: str, tasks: list[tuple[str, Callable[[], DataFrame]]],
               sep: str, header: bool):
    """Write each task's answer to ``out/<task>``; never overwrite. Returns per-task outcomes."""
    outcomes = []
    for name, build in tasks:
        started = time.perf_counter()
        path = f"{out}/{name}"
        try:
            answer = build()
            write_delimited(answer, path, sep=sep, header=header, mode="error")
            rows = count_written(spark, path, answer, sep, header)
            ok = True
        except Exception:  # a failed task is reported, and later tasks still run
            log.exception("task %s failed", name)
            rows, ok = None, False
        outcomes.append((name, rows, ok, round(time.perf_counter() - started, 3)))
    report = spark.createDataFrame(outcomes, "task string, rows_written bigint, succeeded boolean, seconds double")
    report.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out}/_report")
    return outcomes


def _social_inputs(spark, folder):
    return (load(spark, folder, "profiles"), load(spark, folder, "friends"), load(spark, folder, "access_logs"))


def social_batch_tasks(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Questions A-H in their batch meanings, each written tab-separated, key first."""
    out = out_dir or new_run_dir(spark, "social_batch_tasks")
    outcomes = run_tasks(spark, out, social_questions(*_social_inputs(spark, folder)), sep="\t", header=False)
    return spark.createDataFrame([(t, r, ok) for t, r, ok, _ in outcomes],
                                 "task string, rows_written bigint, succeeded boolean")


def social_questions(profiles: DataFrame, friends: DataFrame, visits: DataFrame) -> list[tuple[str, Callable[[], DataFrame]]]:
    """Questions A-H in their batch meanings."""
    return [
        ("A", lambda: social.people_by_nationality(profiles, "Grenada", ignore_case=True)),
        ("B", lambda: social.top_pages(visits, profiles, 10)),
        ("C", lambda: social.people_per_country(profiles)),
        ("D", lambda: social.access_counts(visits)),
        ("E", lambda: social.favorites(visits)),
        ("F", lambda: social.unvisited_friends(profiles, friends, visits)),
        ("G", lambda: social.inactive_by_friendship(profiles, friends, AS_OF, 14)),
        ("H", lambda: social.friend_counts(profiles, friends)),
    ]


def social_script_tasks(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Questions A-H as the scripted variant defines them, each written comma-separated."""
    profiles, friends, visits = _social_inputs(spark, folder)
    out = out_dir or new_run_dir(spark, "social_script_tasks")
    tasks = [
        ("A", lambda: social.people_by_nationality(profiles, "Grenada", ignore_case=False)),
        ("B", lambda: social.top_page_owners(visits, profiles, 10)),
        ("C", lambda: social.people_per_country(profiles)),
        ("D", lambda: social.connectedness(profiles, friends)),
        ("E", lambda: social.favorites(visits)),
        ("F", lambda: social.silent_friends(profiles, friends, visits)),
        ("G", lambda: social.stale_visitors(visits, profiles, AS_OF, 14)),
        ("H", lambda: social.popular_people(profiles, friends)),
    ]
    outcomes = run_tasks(spark, out, tasks, sep=",", header=False)
    return spark.createDataFrame([(t, r) for t, r, _, _ in outcomes], "task string, rows_written bigint")


def tracing_batch_queries(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The five tracing questions, each written as comma-separated text lines."""
    attendees = load(spark, folder, "attendees")
    reports = load(spark, folder, "illness_reports")
    roster, _ = tracing.split_disclosure(attendees)
    out = out_dir or new_run_dir(spark, "tracing_batch_queries")
    tasks = [
        ("1", lambda: tracing.sick_attendees(attendees)),
        ("2", lambda: tracing.reported_attendees(roster, reports)),
        ("3", lambda: tracing.attendees_at_sick_tables(attendees)),
        ("4", lambda: tracing.table_health(attendees)),
        ("5", lambda: tracing.exposed_attendees(roster, reports)),
    ]
    outcomes = run_tasks(spark, out, tasks, sep=",", header=False)
    return spark.createDataFrame([(int(t), r) for t, r, _, _ in outcomes], "query int, rows_written bigint")


# The four purchase questions in Spark SQL over the views ``customers`` and ``purchases``.
PURCHASE_QUESTIONS = {
    "T1": """
SELECT trans_id, cust_id, trans_total, trans_num_items, trans_desc
FROM purchases WHERE trans_total <= 100.00
""",
    "T2": """
SELECT trans_num_items, MIN(trans_total) AS min_total, MAX(trans_total) AS max_total,
       CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY trans_total) AS DECIMAL(12,2)) AS median_total
FROM purchases WHERE trans_total <= 100.00
GROUP BY trans_num_items
""",
    "T3": """
SELECT c.cust_id, c.age, s.total_items, s.total_amount
FROM (SELECT cust_id, SUM(trans_num_items) AS total_items, SUM(trans_total) AS total_amount
      FROM purchases WHERE trans_total <= 100.00 GROUP BY cust_id) s
JOIN customers c ON c.cust_id = s.cust_id
WHERE c.age BETWEEN 18 AND 21
""",
    "T4": """
SELECT s.cust_id, s.total_spent, c.salary, c.address
FROM (SELECT cust_id, SUM(trans_total) AS total_spent
      FROM purchases WHERE trans_total <= 100.00 GROUP BY cust_id) s
JOIN customers c ON c.cust_id = s.cust_id
WHERE s.total_spent > c.salary
""",
}


def purchase_sql_batch(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Answer T1-T4 as SQL over registered views; write each as CSV with a header."""
    return answer_purchase_questions(spark, load(spark, folder, "customers"), load(spark, folder, "purchases"),
                                     out_dir or new_run_dir(spark, "purchase_sql_batch"))


def answer_purchase_questions(spark: SparkSession, customers: DataFrame, purchases: DataFrame, out: str) -> DataFrame:
    """Write the answers of T1-T4 to folders in ``out`` and count their rows."""
    tables = {"customers": customers, "purchases": purchases}
    tasks = [(q, (lambda sql=sql: shop.run_sql(spark, sql, tables))) for q, sql in PURCHASE_QUESTIONS.items()]
    outcomes = run_tasks(spark, out, tasks, sep=",", header=True)
    return spark.createDataFrame([(t, r) for t, r, _, _ in outcomes], "question string, rows_written bigint")
