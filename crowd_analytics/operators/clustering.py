"""Lloyd's k-means on 2-D points from given seeds.

Design:

* Assignment is a projection: the k current centroids are inlined as literals,
  each point's squared distances are plain double columns, and ``least`` plus
  a ``when`` chain in ascending id order pick the nearest (equal distances go
  to the lowest id). It runs inside whole-stage codegen with no join, no
  shuffle and no per-row object allocation.
* A Lloyd step is one aggregation job: per-cluster sums and counts are
  combined map-side, so only k rows per task cross the shuffle and only k rows
  reach the driver. The squared-distance cost of the current centroids comes
  out of the same pass.
* The points are persisted once per run (memory, spilling to disk) and the
  assignment is rebuilt from literals each step, so the plan never grows with
  the number of steps.

Seeds are ``(cluster_id, x, y)`` rows; points with a null coordinate are ignored.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from crowd_analytics import schemas

Centroids = dict[int, tuple[float, float]]


def usable_points(points: DataFrame) -> DataFrame:
    """Points with both coordinates present."""
    return points.filter(F.col("x").isNotNull() & F.col("y").isNotNull())


def collect_seeds(seeds: DataFrame) -> Centroids:
    """Read the seed rows to the driver."""
    rows = seeds.select("cluster_id", "x", "y").collect()
    return {int(r.cluster_id): (float(r.x), float(r.y)) for r in rows}


def centroids_frame(spark: SparkSession, centroids: Centroids) -> DataFrame:
    rows = [(cid, xy[0], xy[1]) for cid, xy in sorted(centroids.items())]
    return spark.createDataFrame(rows, schemas.CENTROIDS)


def _sq_dist(cx: float | Column, cy: float | Column) -> Column:
    dx = F.col("x") - F.lit(cx)
    dy = F.col("y") - F.lit(cy)
    return dx * dx + dy * dy


# Up to this many centroids the assignment is plain double arithmetic; beyond
# it, one literal array of centroids keeps plan and generated code small.
SCALAR_ASSIGN_MAX = 64


def with_nearest(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add ``_d2`` (squared distance to the nearest centroid) and ``cluster_id``.

    Equal distances go to the lowest cluster id. For small k the distances
    are computed as separate double columns, then ``least`` and a ``when``
    chain in ascending id order pick the winner: no per-row objects are
    allocated, so the loop over all points stays in primitive code.
    """
    if not centroids:
        raise ValueError("at least one centroid is needed")
    ids = sorted(centroids)
    if len(ids) > SCALAR_ASSIGN_MAX:
        rows = json.dumps([{"id": c, "x": centroids[c][0], "y": centroids[c][1]} for c in ids])
        table = F.from_json(F.lit(rows), "array<struct<id int, x double, y double>>")
        best = F.array_min(F.transform(table, lambda c: F.struct(
            _sq_dist(c["x"], c["y"]).alias("d2"), c["id"].alias("cluster_id"))))
        return points.withColumn("_near", best).select(
            "*", F.col("_near.d2").alias("_d2"), F.col("_near.cluster_id").alias("cluster_id")).drop("_near")
    names = [f"_dist{i}" for i in range(len(ids))]
    dists = points.select("*", *[_sq_dist(*centroids[c]).alias(n) for c, n in zip(ids, names)])
    best = F.least(*[F.col(n) for n in names]) if len(names) > 1 else F.col(names[0])
    pick = None
    for c, n in zip(ids, names):
        hit = F.col(n) == F.col("_d2")
        pick = F.when(hit, F.lit(c)) if pick is None else pick.when(hit, F.lit(c))
    return (dists.withColumn("_d2", best)
            .withColumn("cluster_id", pick.cast("int"))
            .drop(*names))


def assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Every usable point with the id of its nearest centroid."""
    return with_nearest(usable_points(points).select("point_id", "x", "y"), centroids) \
        .select("point_id", "x", "y", "cluster_id")


def _step_stats(points: DataFrame, centroids: Centroids):
    """One pass: per-cluster sums and counts for the next step, and the current cost."""
    rows = (with_nearest(points.select("x", "y"), centroids)
            .groupBy("cluster_id")
            .agg(F.sum("x").alias("sx"), F.sum("y").alias("sy"),
                 F.count(F.lit(1)).alias("cnt"), F.sum("_d2").alias("cost"))
            .collect())
    means = {int(r.cluster_id): (r.sx / r.cnt, r.sy / r.cnt) for r in rows}
    cost = sum(r.cost for r in rows) if rows else 0.0
    used = sum(r.cnt for r in rows)
    return means, cost, used


def kmeans_step(points: DataFrame, centroids: Centroids) -> DataFrame:
    """One Lloyd step as a DataFrame: the mean of each cluster that received a point."""
    return (assign_clusters(points, centroids).groupBy("cluster_id")
            .agg(F.avg("x").alias("x"), F.avg("y").alias("y")))


def _advance(current: Centroids, means: Centroids) -> Centroids:
    """Move each centroid to its mean; a centroid with no point stays where it was."""
    return {cid: means.get(cid, xy) for cid, xy in current.items()}


def _largest_move(old: Centroids, new: Centroids) -> float:
    return max(math.sqrt((new[c][0] - old[c][0]) ** 2 + (new[c][1] - old[c][1]) ** 2) for c in old)


class _Persisted:
    """Usable points, persisted for the duration of a training run.

    Every step scans these rows again, so they are first spread over at least
    the cluster's default parallelism (a table stored as a few large row
    groups would otherwise keep every step on a few cores).
    """

    def __init__(self, points: DataFrame):
        df = usable_points(points).select("x", "y")
        want = points.sparkSession.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < want:
            df = df.repartition(want)
        self.df = df.persist(StorageLevel.MEMORY_AND_DISK)

    def __enter__(self) -> DataFrame:
        return self.df

    def __exit__(self, *exc):
        self.df.unpersist()


def kmeans_fixed(points: DataFrame, seeds: DataFrame, iterations: int = 5) -> Centroids:
    """Exactly ``iterations`` Lloyd steps; empty clusters keep their centroid."""
    current = collect_seeds(seeds)
    with _Persisted(points) as pts:
        for _ in range(iterations):
            means, _, _ = _step_stats(pts, current)
            current = _advance(current, means)
    return current


@dataclass
class Trained:
    centroids: Centroids
    converged: bool
    iterations: int


def kmeans_converged(points: DataFrame, seeds: DataFrame, max_iterations: int = 20,
                     tol: float = 0.01) -> Trained:
    """Lloyd steps until no centroid moves more than ``tol``.

    At step i the new centroids are computed from the current ones; if every
    centroid would move at most ``tol`` the run stops and returns the
    centroids from before step i with ``iterations = i``. Otherwise the new
    centroids are adopted. Without convergence it returns the centroids after
    ``max_iterations`` steps.
    """
    current = collect_seeds(seeds)
    return _train(points, current, 1, max_iterations, tol)


def _train(points: DataFrame, current: Centroids, first_step: int, max_iterations: int, tol: float,
           on_step=None) -> Trained:
    with _Persisted(points) as pts:
        for step in range(first_step, max_iterations + 1):
            means, _, _ = _step_stats(pts, current)
            new = _advance(current, means)
            if _largest_move(current, new) <= tol:
                return Trained(current, True, step)
            current = new
            if on_step is not None:
                on_step(step, current)
    return Trained(current, False, max_iterations)


def kmeans_cost(points: DataFrame, seeds: DataFrame, steps: int = 20):
    """Cost (sum of squared distances to the nearest centroid) after each step 0..steps.

    Returns a list of ``(step, cost, points)``. Each pass that computes step
    s + 1 also yields the cost of step s, so ``steps + 1`` passes suffice.
    """
    current = collect_seeds(seeds)
    out = []
    with _Persisted(points) as pts:
        for step in range(steps + 1):
            means, cost, used = _step_stats(pts, current)
            out.append((step, float(cost), int(used)))
            current = _advance(current, means)
    return out


def trained_frame(spark: SparkSession, trained: Trained) -> DataFrame:
    """One row per cluster: cluster_id, x, y, converged, iterations."""
    return (centroids_frame(spark, trained.centroids)
            .withColumn("converged", F.lit(trained.converged))
            .withColumn("iterations", F.lit(trained.iterations).cast("int")))


def kmeans_labels(points: DataFrame, seeds: DataFrame, max_iterations: int = 20,
                  tol: float = 0.01) -> DataFrame:
    """Train from the seeds, then label every usable point with its final cluster."""
    return assign_clusters(points, kmeans_converged(points, seeds, max_iterations, tol).centroids)


def cluster_sizes(spark: SparkSession, points: DataFrame, seeds: DataFrame, max_iterations: int = 20,
                  tol: float = 0.01) -> DataFrame:
    """Points per final cluster (0 for an empty one) with its final centroid."""
    final = kmeans_converged(points, seeds, max_iterations, tol).centroids
    sizes = assign_clusters(points, final).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return (centroids_frame(spark, final).join(sizes, "cluster_id", "left")
            .select("cluster_id", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"), "x", "y"))


# --- resumable training ----------------------------------------------------------------


def _saved_steps(spark: SparkSession, state_dir: str):
    """The latest saved step and its centroids, or None when nothing is saved yet."""
    try:
        saved = spark.read.parquet(state_dir)
    except AnalysisException:
        return None
    last = saved.agg(F.max("step")).first()[0]
    if last is None:
        return None
    rows = saved.filter(F.col("step") == last).collect()
    return int(last), {int(r.cluster_id): (float(r.x), float(r.y)) for r in rows}


def _save_step(spark: SparkSession, state_dir: str, step: int, centroids: Centroids) -> None:
    (centroids_frame(spark, centroids).coalesce(1).write.mode("overwrite")
     .parquet(f"{state_dir}/step={step:06d}"))


def kmeans_resumable(spark: SparkSession, points: DataFrame, seeds: DataFrame, state_dir: str,
                     max_iterations: int = 20, tol: float = 0.01, stop_after: int | None = None) -> Trained:
    """As ``kmeans_converged``, saving the step number and centroids after every step.

    Started again with the same ``state_dir`` after a stop, it continues from
    the last saved step instead of the seeds, and ends with the same answer.
    ``stop_after`` ends the run after that many new steps (to rehearse a stop);
    it then raises ``InterruptedError``.
    """
    saved = _saved_steps(spark, state_dir)
    if saved is None:
        first, current = 1, collect_seeds(seeds)
    else:
        first, current = saved[0] + 1, saved[1]
    done = {"n": 0}

    def on_step(step, centroids):
        _save_step(spark, state_dir, step, centroids)
        done["n"] += 1
        if stop_after is not None and done["n"] >= stop_after:
            raise InterruptedError(f"stopped after step {step}")

    return _train(points, current, first, max_iterations, tol, on_step)


def labelled_point_lines(labelled: DataFrame) -> DataFrame:
    """'Point: <x>,<y>, Cluster: <id>' for each labelled point, as one text column."""
    return labelled.select(F.concat(
        F.lit("Point: "), F.col("x").cast("string"), F.lit(","), F.col("y").cast("string"),
        F.lit(", Cluster: "), F.col("cluster_id").cast("string")).alias("value"))


def centroid_lines(centroids: DataFrame) -> DataFrame:
    """'Cluster ID: <id>, Coordinates: <x>,<y>' for each centroid row."""
    return centroids.orderBy("cluster_id").select(F.concat(
        F.lit("Cluster ID: "), F.col("cluster_id").cast("string"), F.lit(", Coordinates: "),
        F.col("x").cast("string"), F.lit(","), F.col("y").cast("string")).alias("value"))
