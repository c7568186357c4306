"""Generator jobs: stand-ins for the stored tables, with the stored tables' columns and types."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from crowd_analytics import schemas
from crowd_analytics.operators import generate, tracing
from crowd_analytics.session import new_run_dir
from crowd_analytics.sources.tables import conform, load


def _like(spark: SparkSession, folder: str, name: str, df: DataFrame) -> DataFrame:
    """``df`` shaped as the stored table ``name`` (its columns and types)."""
    stored = load(spark, folder, name)
    return conform(df, stored.schema)


def generate_points(spark: SparkSession, folder: str) -> DataFrame:
    return _like(spark, folder, "points", generate.generate_points(spark, 3000, 0, 5000, 42))


def generate_seeds(spark: SparkSession, folder: str) -> DataFrame:
    return _like(spark, folder, "initial_centroids", generate.generate_seeds(spark, 42, 0, 10000))


def generate_attendees(spark: SparkSession, folder: str) -> DataFrame:
    return _like(spark, folder, "attendees", generate.generate_attendees(spark, 1_500_000, 100, 0.05, 42))


def generate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _like(spark, folder, "customers", generate.generate_customers(spark, 500, 42))


def generate_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return _like(spark, folder, "purchases", generate.generate_purchases(spark, 3000, 500, 42))


def generated_tracing_benchmark(spark: SparkSession, folder: str, least: int = 1_500_000,
                                out_dir: str | None = None) -> DataFrame:
    """Time the five tracing questions on made-up attendees, as many as the stored table has but at least ``least``.

    The attendees are stored with roster and reports split off. Returns query (1 to 5), answer_rows and seconds.
    """
    n = max(least, load(spark, folder, "attendees").count())
    out = out_dir or new_run_dir(spark, "tracing_benchmark")
    attendees = conform(generate.generate_attendees(spark, n, 100, 0.05, 42), schemas.ATTENDEES)
    attendees.write.mode("overwrite").parquet(f"{out}/attendees")
    stored = spark.read.parquet(f"{out}/attendees")
    roster, reports = tracing.split_disclosure(stored)
    roster.write.mode("overwrite").parquet(f"{out}/roster")
    reports.write.mode("overwrite").parquet(f"{out}/reports")
    roster = spark.read.parquet(f"{out}/roster")
    reports = spark.read.parquet(f"{out}/reports")
    questions = [
        lambda: tracing.sick_attendees(stored),
        lambda: tracing.reported_attendees(roster, reports),
        lambda: tracing.attendees_at_sick_tables(stored),
        lambda: tracing.table_health(stored),
        lambda: tracing.exposed_attendees(roster, reports),
    ]
    results = []
    for query, build in enumerate(questions, start=1):
        started = time.perf_counter()
        rows = build().count()
        results.append((query, int(rows), time.perf_counter() - started))
    return spark.createDataFrame(results, "query int, answer_rows bigint, seconds double")
