"""Clustering jobs: k-means from the initial_centroids seeds over the points table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowd_analytics.functions.scan import numbered
from crowd_analytics.operators import clustering as km
from crowd_analytics.operators import segments
from crowd_analytics.session import new_run_dir
from crowd_analytics.sources.landing import read_points
from crowd_analytics.sources.tables import load

MAX_ITERATIONS = 20
TOL = 0.01
FIXED_STEPS = 5


def _inputs(spark, folder):
    return load(spark, folder, "points"), load(spark, folder, "initial_centroids")


def assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    points, seeds = _inputs(spark, folder)
    return km.assign_clusters(points, km.collect_seeds(seeds))


def kmeans_step(spark: SparkSession, folder: str) -> DataFrame:
    points, seeds = _inputs(spark, folder)
    return km.kmeans_step(points, km.collect_seeds(seeds))


def kmeans_fixed(spark: SparkSession, folder: str) -> DataFrame:
    points, seeds = _inputs(spark, folder)
    return km.centroids_frame(spark, km.kmeans_fixed(points, seeds, FIXED_STEPS))


def kmeans_converged(spark: SparkSession, folder: str) -> DataFrame:
    points, seeds = _inputs(spark, folder)
    return km.trained_frame(spark, km.kmeans_converged(points, seeds, MAX_ITERATIONS, TOL))


def kmeans_labels(spark: SparkSession, folder: str) -> DataFrame:
    points, seeds = _inputs(spark, folder)
    return km.kmeans_labels(points, seeds, MAX_ITERATIONS, TOL)


def kmeans_cost(spark: SparkSession, folder: str) -> DataFrame:
    points, seeds = _inputs(spark, folder)
    rows = km.kmeans_cost(points, seeds, MAX_ITERATIONS)
    return spark.createDataFrame(rows, "step int, cost double, points bigint")


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    points, seeds = _inputs(spark, folder)
    return km.cluster_sizes(spark, points, seeds, MAX_ITERATIONS, TOL)


def kmeans_resume(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Resumable training; saves each step under ``state_dir`` (a new run folder by default)."""
    points, seeds = _inputs(spark, folder)
    state = state_dir or new_run_dir(spark, "kmeans_resume")
    trained = km.kmeans_resumable(spark, points, seeds, state, MAX_ITERATIONS, TOL)
    return km.trained_frame(spark, trained)


def labelled_points_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write one 'Point: x,y, Cluster: id' line per labelled point; return the lines read back."""
    points, seeds = _inputs(spark, folder)
    out = out_dir or new_run_dir(spark, "labelled_points")
    km.labelled_point_lines(km.kmeans_labels(points, seeds, MAX_ITERATIONS, TOL)).write.mode("error").text(out)
    return spark.read.text(out)


def kmeans_batch(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Train to convergence and write centroids, status and labelled points under ``out_dir``.

    Each part replaces what an earlier run wrote to the same folder.
    """
    points, seeds = _inputs(spark, folder)
    trained = km.kmeans_converged(points, seeds, MAX_ITERATIONS, TOL)
    return write_clustering(spark, points, trained, out_dir or new_run_dir(spark, "kmeans_batch"))


def write_clustering(spark: SparkSession, points: DataFrame, trained: km.Trained, out: str) -> DataFrame:
    """Write centroids, status and labelled points as text below ``out``; return the centroids."""
    result = km.trained_frame(spark, trained)
    km.centroid_lines(result).coalesce(1).write.mode("overwrite").text(f"{out}/centroids")
    status = "true" if trained.converged else "false"
    (spark.createDataFrame([(f"Converged: {status}",)], "value string")
     .coalesce(1).write.mode("overwrite").text(f"{out}/status"))
    (km.labelled_point_lines(km.with_nearest(km.usable_points(points), trained.centroids))
     .write.mode("overwrite").text(f"{out}/labelled_points"))
    return result


def kmeans_from_text(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Cluster the points of headerless text files from a seed file, and write what ``kmeans_batch`` writes.

    Valid seed lines are numbered in the order of their files. Returns the centroids with their numbers of
    points; without a valid seed there are no rows and nothing is written.
    """
    out = out_dir or new_run_dir(spark, "kmeans_from_text")
    lines = load(spark, folder, "upload_lines")
    points = read_points(lines, "points/")
    seeds = numbered(read_points(lines, "seeds/"), ["file_name", "line_no"], "cluster_id", new_run_dir(spark, "seeds"))
    if seeds.isEmpty():
        return spark.createDataFrame([], "cluster_id int, x double, y double, converged boolean, iterations int, points bigint")
    trained = km.kmeans_converged(points, seeds, MAX_ITERATIONS, TOL)
    result = write_clustering(spark, points, trained, out)
    sizes = km.with_nearest(points, trained.centroids).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("points"))
    return result.join(sizes, "cluster_id", "left").select(*result.columns, F.coalesce("points", F.lit(0)).cast("bigint").alias("points"))


def kmeans_single_step(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One distributed step from the seeds, written as '<id>,<x>,<y>' lines and read back."""
    points, seeds = _inputs(spark, folder)
    out = out_dir or new_run_dir(spark, "kmeans_single_step")
    step = km.kmeans_step(points, km.collect_seeds(seeds))
    (step.select(F.concat_ws(",", F.col("cluster_id").cast("string"), F.col("x").cast("string"),
                             F.col("y").cast("string")).alias("value"))
     .write.mode("overwrite").text(out))
    parts = F.split(F.col("value"), ",")
    return spark.read.text(out).select(parts[0].cast("int").alias("cluster_id"),
                                       parts[1].cast("double").alias("x"),
                                       parts[2].cast("double").alias("y"))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers grouped by their standing in salary and spending, for targeted offers."""
    tables = (load(spark, folder, name) for name in ("customers", "purchases", "initial_centroids"))
    return segments.customer_segments(*tables, MAX_ITERATIONS, TOL)


# --- reference SQL (DuckDB): the Lloyd steps unrolled one CTE per step --------------------


def _unrolled_steps(steps: int) -> str:
    """CTEs c0..c<steps>: the centroids after each step, empty clusters kept."""
    parts = [
        "pts AS (SELECT point_id, x, y FROM points WHERE x IS NOT NULL AND y IS NOT NULL)",
        "c0 AS MATERIALIZED (SELECT cluster_id, x, y FROM initial_centroids)",
    ]
    for i in range(steps):
        parts.append(f"""a{i} AS MATERIALIZED (
  SELECT point_id, x, y, cluster_id FROM (
    SELECT p.point_id, p.x, p.y, c.cluster_id,
           row_number() OVER (PARTITION BY p.point_id
                              ORDER BY (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y), c.cluster_id) AS rn
    FROM pts p, c{i} c) WHERE rn = 1)""")
        parts.append(f"""c{i + 1} AS MATERIALIZED (
  SELECT c.cluster_id, coalesce(m.x, c.x) AS x, coalesce(m.y, c.y) AS y
  FROM c{i} c LEFT JOIN (SELECT cluster_id, sum(x) / count(*) AS x, sum(y) / count(*) AS y
                         FROM a{i} GROUP BY 1) m ON m.cluster_id = c.cluster_id)""")
    return "WITH " + ",\n".join(parts)


def _assign_to(cte: str) -> str:
    return f"""SELECT point_id, x, y, CAST(cluster_id AS INTEGER) AS cluster_id FROM (
  SELECT p.point_id, p.x, p.y, c.cluster_id,
         row_number() OVER (PARTITION BY p.point_id
                            ORDER BY (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y), c.cluster_id) AS rn
  FROM pts p, {cte} c) WHERE rn = 1"""


def _converged_sql(steps: int, tol: float) -> str:
    moves = " UNION ALL ".join(
        f"SELECT {i} AS step, max(sqrt((n.x - o.x) * (n.x - o.x) + (n.y - o.y) * (n.y - o.y))) AS mv "
        f"FROM c{i - 1} o JOIN c{i} n ON o.cluster_id = n.cluster_id" for i in range(1, steps + 1))
    all_c = " UNION ALL ".join(f"SELECT {i} AS step, cluster_id, x, y FROM c{i}" for i in range(steps + 1))
    return (_unrolled_steps(steps) + f""",
moves AS ({moves}),
stop AS (SELECT min(step) AS s FROM moves WHERE mv <= {tol}),
allc AS ({all_c}),
final AS (
  SELECT a.cluster_id, a.x, a.y, (SELECT s FROM stop) IS NOT NULL AS converged,
         CAST(coalesce((SELECT s FROM stop), {steps}) AS INTEGER) AS iterations
  FROM allc a
  WHERE a.step = coalesce((SELECT s FROM stop) - 1, {steps}))""")


ASSIGN_CLUSTERS_SQL = _unrolled_steps(0) + "\n" + _assign_to("c0")

KMEANS_STEP_SQL = _unrolled_steps(0) + """,
a AS (""" + _assign_to("c0") + """)
SELECT cluster_id, sum(x) / count(*) AS x, sum(y) / count(*) AS y FROM a GROUP BY 1
"""

KMEANS_FIXED_SQL = _unrolled_steps(FIXED_STEPS) + f"""
SELECT CAST(cluster_id AS INTEGER) AS cluster_id, x, y FROM c{FIXED_STEPS}
"""

KMEANS_CONVERGED_SQL = _converged_sql(MAX_ITERATIONS, TOL) + """
SELECT CAST(cluster_id AS INTEGER) AS cluster_id, x, y, converged, iterations FROM final
"""

KMEANS_LABELS_SQL = _converged_sql(MAX_ITERATIONS, TOL) + "\n" + _assign_to("final")

CLUSTER_SIZES_SQL = _converged_sql(MAX_ITERATIONS, TOL) + """,
lab AS (""" + _assign_to("final") + """)
SELECT CAST(f.cluster_id AS INTEGER) AS cluster_id,
       CAST((SELECT count(*) FROM lab l WHERE l.cluster_id = f.cluster_id) AS BIGINT) AS size, f.x, f.y
FROM final f
"""

CUSTOMER_SEGMENTS_SQL = """WITH spending AS (
  SELECT cust_id, sum(trans_total) AS spent FROM (SELECT DISTINCT trans_id, cust_id, trans_total FROM purchases) GROUP BY 1),
paid AS (SELECT c.cust_id, c.salary, CAST(coalesce(s.spent, 0) AS DECIMAL(22, 2)) AS spent
         FROM customers c LEFT JOIN spending s ON s.cust_id = c.cust_id WHERE c.salary IS NOT NULL),
points AS MATERIALIZED (
  SELECT cust_id AS point_id, salary, spent,
         CAST(5000 * (rank() OVER (ORDER BY salary) - 1) // count(*) OVER () AS DOUBLE) AS x,
         CAST(5000 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS DOUBLE) AS y FROM paid),
""" + _converged_sql(MAX_ITERATIONS, TOL).removeprefix("WITH ") + ",\nlab AS (" + _assign_to("final") + """)
SELECT point_id AS cust_id, salary, spent, CAST(p.x AS BIGINT) AS x, CAST(p.y AS BIGINT) AS y, cluster_id
FROM points p JOIN lab USING (point_id)
"""
