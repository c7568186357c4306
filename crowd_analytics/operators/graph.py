"""Connected circles and close-knit groups of the friendship graph (edge direction ignored).

Circles: min-label propagation with pointer jumping, all as DataFrame joins and
aggregations: every node starts with the smallest id among itself and its
neighbours; each round a node takes the smallest label among its neighbours
and then the label of its label. Labels only decrease and stay inside the
component, so at the fixed point every node carries the smallest id of its
component. Rounds grow with the logarithm of the component diameter in
practice. The edge list is built once and the label table is checkpointed
every round, so the plan does not grow, no round re-reads the friendship
table, and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowd_analytics.session import ensure_checkpoint_dir


def undirected_edges(friends: DataFrame) -> DataFrame:
    """Each friendship in both directions, self-listings and repeats removed: src, dst."""
    e = friends.select(F.col("person_id").alias("src"), F.col("my_friend").alias("dst"))
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.filter(F.col("src") != F.col("dst")).distinct()


def connected_labels(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """node, label: the smallest node id of each node's connected component."""
    ensure_checkpoint_dir(spark)
    first = edges.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("m"))
    labels = (nodes.join(first, "node", "left")
              .select("node", F.least("node", F.coalesce("m", "node")).alias("label"))
              .checkpoint())
    while True:
        hop = (edges.join(labels.withColumnRenamed("node", "dst"), "dst", "inner")
               .groupBy(F.col("src").alias("node")).agg(F.min("label").alias("m")))
        step = (labels.join(hop, "node", "left")
                .select("node", F.least("label", F.coalesce("m", "label")).alias("label")))
        parent = step.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = (step.join(parent, "label", "left")
                  .select("node", F.least("label", F.coalesce("grand", "label")).alias("label"))
                  .checkpoint())
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "node")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels


def friend_circles(spark: SparkSession, friends: DataFrame) -> DataFrame:
    """person_id, circle_id (smallest id in its circle) and circle_size for every graph node."""
    nodes = (friends.select(F.col("person_id").alias("node"))
             .unionByName(friends.select(F.col("my_friend").alias("node"))).distinct())
    # the edge list is reused by every round: build it (a shuffle) once
    ensure_checkpoint_dir(spark)
    edges = undirected_edges(friends).checkpoint()
    labels = connected_labels(spark, nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("circle_size"))
    return (labels.join(sizes, "label", "inner")
            .select(F.col("node").alias("person_id"), F.col("label").alias("circle_id"), "circle_size"))


def close_knit_friends(friends: DataFrame) -> DataFrame:
    """person_id, neighbours, linked_pairs and closeness: how many of a person's friends are friends with each other.

    Direction and repeated rows don't matter. Every link is owned by the end with fewer links, so a busy person
    owns few, and each triangle is found once, through the two links that its least busy member owns.
    """
    one, other = F.least("person_id", "my_friend"), F.greatest("person_id", "my_friend")
    links = friends.select(one.alias("a"), other.alias("b")).filter("a != b").distinct()
    people = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("neighbours"))

    def busy(end: str) -> DataFrame:
        return people.select(F.col("id").alias(end), F.struct("neighbours", "id").alias(f"busy_{end}"))

    a_owns = F.col("busy_a") < F.col("busy_b")
    owned = links.join(busy("a"), "a").join(busy("b"), "b").select(
        F.when(a_owns, F.col("a")).otherwise(F.col("b")).alias("owner"), F.when(a_owns, F.col("b")).otherwise(F.col("a")).alias("to"))
    pairs = (owned.withColumnRenamed("to", "a").join(owned.withColumnRenamed("to", "b"), "owner").filter("a < b"))
    triangles = pairs.join(links, ["a", "b"])
    linked = (triangles.select(F.explode(F.array("owner", "a", "b")).alias("id"))
              .groupBy("id").agg(F.count(F.lit(1)).alias("linked_pairs")))
    found, n = F.coalesce("linked_pairs", F.lit(0)), F.col("neighbours")
    return people.join(linked, "id", "left").select(
        F.col("id").alias("person_id"), "neighbours", found.alias("linked_pairs"),
        F.when(n > 1, found / (n * (n - 1) / 2)).alias("closeness"))
