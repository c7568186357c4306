"""Cases beyond the usual sizes and layouts."""

import random
import re

from pyspark.sql import functions as F

from crowd_analytics.functions import scan
from crowd_analytics.operators import clustering, social
from crowd_analytics.sources import landing
from crowd_analytics.streaming.tables import run_available, stream_table


def test_many_seeds(spark):
    draw = random.Random(1)
    seeds = {i: (draw.uniform(0, 100), draw.uniform(0, 100)) for i in range(1500)}
    points = [(i, draw.uniform(0, 100), draw.uniform(0, 100)) for i in range(50)]
    got = clustering.assign_clusters(spark.createDataFrame(points, "point_id long, x double, y double"), seeds)
    want = {i: min(seeds, key=lambda c: ((x - seeds[c][0]) ** 2 + (y - seeds[c][1]) ** 2, c)) for i, x, y in points}
    assert {r.point_id: r.cluster_id for r in got.collect()} == want


def test_small_distinct_counts_are_close(spark):
    visits = spark.range(200_000).select(F.col("id").alias("by_who"), F.explode(F.array(
        F.col("id") * 3, F.col("id") * 3 + 1)).alias("what_page"))
    far = social.approx_distinct_pages(visits).filter("abs(approx_pages - 2) > 0.5")
    assert far.count() == 0


def test_stream_reads_a_file_and_a_folder(spark, tmp_path):
    rows = spark.range(10).select(F.concat(F.lit("access_logs/a"), F.col("id")).alias("file_name"),
                                  F.lit(1).cast("long").alias("line_no"), F.lit("x").alias("line"))
    rows.repartition(3).write.parquet(str(tmp_path / "parts" / "landing_lines.parquet"))
    rows.coalesce(1).write.parquet(str(tmp_path / "one"))
    (tmp_path / "single").mkdir()
    next((tmp_path / "one").glob("part-*")).rename(tmp_path / "single" / "landing_lines.parquet")
    for layout in ("parts", "single"):
        query = (stream_table(spark, str(tmp_path / layout), "landing_lines").writeStream.format("memory")
                 .queryName(f"lines_{layout}").trigger(availableNow=True).start())
        run_available(query)
        assert spark.table(f"lines_{layout}").count() == 10


def test_customer_headers_are_quoted_or_reordered(spark):
    # made-up customers
    lines = [("customers/a", 1, '"CustID","Name","Age","Address","Salary"'), ("customers/a", 2, '1,"Ann",30,"A, 1",5'),
             ("customers/b", 1, "Name,CustID,Salary,Age,Address"), ("customers/b", 2, 'Bob,2,6.5,40,"B\n2"')]
    got = landing.read_customer_csv(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    rows = {r.CustID: (r.Name, r.Age, r.Address, r.Salary) for r in got.collect()}
    assert rows == {1: ("Ann", 30, "A, 1", 5.0), 2: ("Bob", 40, "B\n2", 6.5)}


def test_distinct_visitors_are_counted_in_even_tasks(spark, monkeypatch):
    monkeypatch.setattr(scan, "TASK_ROWS", 50)
    visits = spark.range(1000).select(F.col("id").alias("access_id"), (F.col("id") % 700).alias("by_who"),
                                      F.when(F.col("id") > 9, F.col("id")).alias("what_page"), F.lit(" Liked").alias("access_type"))
    mix = social.access_type_mix(visits.union(visits.limit(50)))
    assert [tuple(r) for r in mix.collect()] == [("liked", 1000, 700, 990)]
    plan = mix._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(access_type#\d+, visitor#\d+, id#\d+L, 42\), REPARTITION_BY_NUM", plan)
