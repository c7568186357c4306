"""The chunked running aggregate equals a plain per-key cumulative computation."""

import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from crowd_analytics.functions import scan
from crowd_analytics.functions.scan import running_agg
from crowd_analytics.operators import influence, sessions, social


@pytest.mark.parametrize("kind,inclusive", [("sum", False), ("sum", True), ("max", False), ("max", True)])
def test_running_agg_matches_pandas(spark, kind, inclusive):
    rng = random.Random(7)
    # one hot key holding half the rows, many small keys, some null values
    rows = []
    for i in range(4000):
        key = 0 if i % 2 == 0 else rng.randint(1, 300)
        value = None if rng.random() < 0.05 else rng.randint(-50, 50)
        rows.append((key, i, value))
    df = spark.createDataFrame(rows, "k long, o long, v long")
    got = running_agg(df, ["k"], ["o"], F.floor(F.col("o") / 97), "v", "r", kind=kind, inclusive=inclusive)
    got = {(r.k, r.o): r.r for r in got.collect()}
    pdf = pd.DataFrame(rows, columns=["k", "o", "v"]).sort_values(["k", "o"])
    expected = {}
    for k, g in pdf.groupby("k"):
        acc = None
        for o, v in zip(g.o, g.v):
            v = None if pd.isna(v) else int(v)
            if not inclusive:
                expected[(k, o)] = (acc if acc is not None else (0 if kind == "sum" else None))
            if v is not None:
                acc = v if acc is None else (acc + v if kind == "sum" else max(acc, v))
            if inclusive:
                expected[(k, o)] = (acc if acc is not None else (0 if kind == "sum" else None))
    assert got == expected


def test_tasks_grow_in_number_with_the_visits(spark, monkeypatch):
    monkeypatch.setattr(scan, "TASK_ROWS", 100)
    visits = spark.range(5000).selectExpr("id access_id", "id % 7 by_who")
    parts = social.dedup_visits(visits).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 5000 and max(r["count"] for r in parts) < 200


def test_tasks_grow_in_number_with_the_paths_between_friends(spark, monkeypatch):
    # person 0 is listed by 60 people and lists 60 others: 3,600 paths from 120 friendships
    monkeypatch.setattr(scan, "TASK_ROWS", 100)
    friends = spark.range(1, 121).selectExpr("if(id <= 60, id, 0) person_id", "if(id <= 60, 0, id) my_friend")
    people = spark.range(121).selectExpr("id person_id", "string(id) name")
    found = influence.friend_suggestions(friends, people)
    assert re.search(r"hashpartitioning\(src#\d+L, dst#\d+L, 36\)", found._jdf.queryExecution().toString())
    assert found.count() == 600


def test_tasks_grow_in_number_with_the_days_of_visitors(spark, monkeypatch):
    monkeypatch.setattr(scan, "TASK_ROWS", 100)
    visits = spark.range(3600).selectExpr("id access_id", "id % 7 by_who", "id % 5 what_page",
                                          "TIMESTAMP_NTZ'2024-03-01 00:00:00' + make_dt_interval(0, id) access_time")
    found = sessions.visitor_sessions(visits)
    assert re.search(r"hashpartitioning\(by_who#\d+L, _day#\d+, 36\)", found._jdf.queryExecution().toString())
    assert found.count() == 3600
