"""Who matters in the friendship graph, and whom people may want to list next.

Both questions follow friendships from one person to the next. People with very many friends are
never gathered in one task: sums per person are built up before the shuffle, and the two-step paths
through a busy person are dealt out to many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowd_analytics.functions.scan import in_even_tasks
from crowd_analytics.session import new_run_dir

# Two-step paths through one person that a task handles.
PATHS = 1_000_000


def listings(friends: DataFrame) -> DataFrame:
    """Each pair of a person (src) and someone else they list (dst), once."""
    pairs = friends.select(F.col("person_id").alias("src"), F.col("my_friend").alias("dst"))
    return pairs.filter(F.col("src") != F.col("dst")).distinct()


def influence_scores(friends: DataFrame, rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """A score per person that grows with the scores of those who list them; all scores sum to 1.

    In each round everybody hands ``damping`` of their score on to the people they list, in equal shares.
    What is left, and the score of people who list nobody, goes to all alike. Every round is stored in
    the work folder, so a lost executor costs one round at most. Returns person_id, score and listed_by.
    """
    spark, path = friends.sparkSession, new_run_dir(friends.sparkSession, "influence_scores")
    edges = listings(friends)
    lists = edges.groupBy(F.col("src").alias("person_id")).agg(F.count(F.lit(1)).alias("lists"))
    listed = edges.groupBy(F.col("dst").alias("person_id")).agg(F.count(F.lit(1)).alias("listed_by"))
    everyone = friends.select("person_id").union(friends.select("my_friend")).distinct()
    edges.write.parquet(f"{path}/edges")
    everyone.join(lists, "person_id", "left").join(listed, "person_id", "left").write.parquet(f"{path}/people")
    edges, people = spark.read.parquet(f"{path}/edges"), spark.read.parquet(f"{path}/people")
    n = people.count()
    scores = people.withColumn("score", F.lit(1.0 / max(n, 1)))
    for number in range(rounds):
        kept = scores.filter(F.col("lists").isNull()).agg(F.sum("score")).first()[0] or 0.0
        share = scores.select(F.col("person_id").alias("src"), (F.col("score") / F.col("lists")).alias("share"))
        received = edges.join(share, "src").groupBy(F.col("dst").alias("person_id")).agg(F.sum("share").alias("received"))
        to_all = (1 - damping) / max(n, 1) + damping * kept / max(n, 1)
        (people.join(received, "person_id", "left")
         .select("person_id", "lists", "listed_by", (F.coalesce("received", F.lit(0.0)) * damping + to_all).alias("score"))
         .write.parquet(f"{path}/round={number}"))
        scores = spark.read.parquet(f"{path}/round={number}")
    return scores.select("person_id", "score", F.coalesce("listed_by", F.lit(0)).cast("bigint").alias("listed_by"))


def friend_suggestions(friends: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` people with a profile whom a person does not list, but most of those they list do.

    Ties go to the smaller id. A person in the middle of more than ``PATHS`` paths is split: those who
    list them are dealt out to pieces, and each piece gets a copy of whom they list. The number of tasks follows
    the number of paths, which few friendships can make very many.
    """
    edges = listings(friends)
    reachable = edges.join(profiles.select(F.col("person_id").alias("dst")), "dst", "left_semi")
    paths = (edges.groupBy(F.col("dst").alias("middle")).agg(F.count(F.lit(1)).alias("incoming"))
             .join(edges.groupBy(F.col("src").alias("middle")).agg(F.count(F.lit(1)).alias("outgoing")), "middle"))
    pieces = F.least("incoming", F.ceil(F.col("incoming") * F.col("outgoing") / PATHS)).cast("int")
    busy = paths.filter(F.col("incoming") * F.col("outgoing") > PATHS).select("middle", pieces.alias("pieces"))
    pieces = F.coalesce("pieces", F.lit(1))
    first = (edges.select("src", F.col("dst").alias("middle")).join(busy, "middle", "left")
             .select("src", "middle", F.pmod(F.xxhash64("src"), pieces.cast("bigint")).alias("piece")))
    second = (reachable.select(F.col("src").alias("middle"), "dst").join(busy, "middle", "left")
              .select("middle", "dst", F.explode(F.sequence(F.lit(0).cast("bigint"), (pieces - 1).cast("bigint"))).alias("piece")))
    total = int(paths.agg(F.sum(F.col("incoming") * F.col("outgoing"))).first()[0] or 0)
    found = (in_even_tasks(first, "middle", "piece", rows=total).join(in_even_tasks(second, "middle", "piece", rows=total), ["middle", "piece"])
             .filter(F.col("src") != F.col("dst")).select("src", "dst"))
    shared = in_even_tasks(found, "src", "dst", rows=total).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("shared_friends"))
    order = Window.partitionBy("src").orderBy(F.desc("shared_friends"), "dst")
    best = (shared.join(in_even_tasks(edges, "src", "dst", rows=total), ["src", "dst"], "left_anti")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))
    names = profiles.select(F.col("person_id").alias("dst"), "name")
    return best.join(names, "dst").select(F.col("src").alias("person_id"), "rank", F.col("dst").alias("suggested_id"),
                                          "name", "shared_friends")
