import math
import os
from decimal import Decimal

import numpy as np
import pytest

from crowd_analytics.operators import clustering as km
from crowd_analytics.operators import segments
from crowd_analytics.plans import clustering as plans
from crowd_analytics import schemas
from tests.conftest import sf_dir
from tests.oracle import check

CASES = [
    (plans.assign_clusters, plans.ASSIGN_CLUSTERS_SQL),
    (plans.kmeans_step, plans.KMEANS_STEP_SQL),
    (plans.kmeans_fixed, plans.KMEANS_FIXED_SQL),
    (plans.kmeans_converged, plans.KMEANS_CONVERGED_SQL),
    (plans.kmeans_labels, plans.KMEANS_LABELS_SQL),
    (plans.cluster_sizes, plans.CLUSTER_SIZES_SQL),
    (plans.kmeans_resume, plans.KMEANS_CONVERGED_SQL),
    (plans.kmeans_batch, plans.KMEANS_CONVERGED_SQL),
    (plans.kmeans_single_step, plans.KMEANS_STEP_SQL),
    (plans.customer_segments, plans.CUSTOMER_SEGMENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    folder = sf_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    check(job(spark, folder), folder, sql)


def _frames(spark, pts, seeds):
    p = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], schemas.POINTS)
    s = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(seeds)], schemas.CENTROIDS)
    return p, s


def test_edge_cases(spark):
    # Four points on a line and three seeds, the last far away and never chosen.
    p, s = _frames(spark, [(0, 0), (2, 0), (5, 0), (10, 0)], [(0, 0), (10, 0), (100, 100)])
    labels = sorted((r.point_id, r.cluster_id) for r in km.assign_clusters(p, km.collect_seeds(s)).collect())
    assert labels == [(0, 0), (1, 0), (2, 0), (3, 1)]  # (5, 0) ties and goes to the lower id
    step = {r.cluster_id: (r.x, r.y) for r in km.kmeans_step(p, km.collect_seeds(s)).collect()}
    assert step == {0: (7 / 3, 0.0), 1: (10.0, 0.0)}
    one = km.kmeans_fixed(p, s, 1)
    assert one[2] == (100.0, 100.0)
    assert km.kmeans_fixed(p, s, 0) == km.collect_seeds(s)
    t = km.kmeans_converged(p, s, 20, 0.01)
    assert (t.converged, t.iterations) == (True, 2)
    t3 = km.kmeans_converged(p, s, 20, 3.0)
    assert (t3.converged, t3.iterations) == (True, 1)
    assert t3.centroids == km.collect_seeds(s)


def test_null_coordinates_are_ignored(spark):
    rows = [(0, 1.0, 1.0), (1, None, 2.0), (2, 3.0, None), (3, 5.0, 5.0)]
    p = spark.createDataFrame(rows, schemas.POINTS)
    s = spark.createDataFrame([(0, 0.0, 0.0)], schemas.CENTROIDS)
    assert km.assign_clusters(p, km.collect_seeds(s)).count() == 2
    assert km.kmeans_fixed(p, s, 1) == {0: (3.0, 3.0)}


def test_cost_never_rises_and_matches_brute_force(spark):
    folder = sf_dir("sf0.01")
    pts = plans.load(spark, folder, "points")
    seeds = plans.load(spark, folder, "initial_centroids")
    costs = km.kmeans_cost(pts, seeds, 6)
    values = [c for _, c, _ in costs]
    assert all(b <= a * (1 + 1e-12) for a, b in zip(values, values[1:]))
    # brute force in numpy for the first few steps
    arr = np.array([(r.x, r.y) for r in pts.collect() if r.x is not None and r.y is not None])
    cents = km.collect_seeds(seeds)
    for step in range(3):
        ids = sorted(cents)
        c = np.array([cents[i] for i in ids])
        d2 = ((arr[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        near = d2.argmin(axis=1)
        assert math.isclose(d2.min(axis=1).sum(), costs[step][1], rel_tol=1e-9)
        assert costs[step][2] == len(arr)
        cents = {ids[j]: (tuple(arr[near == j].mean(axis=0)) if (near == j).any() else cents[ids[j]])
                 for j in range(len(ids))}


def test_resume_after_stop_gives_same_answer(spark, tmp_path):
    folder = sf_dir("sf0.01")
    pts = plans.load(spark, folder, "points")
    seeds = plans.load(spark, folder, "initial_centroids")
    expected = km.kmeans_converged(pts, seeds, 20, 0.01)
    state = str(tmp_path / "state")
    stops = 0
    while True:
        try:
            got = km.kmeans_resumable(spark, pts, seeds, state, 20, 0.01, stop_after=2)
            break
        except InterruptedError:
            stops += 1
    assert stops >= 2
    assert (got.centroids, got.converged, got.iterations) == \
        (expected.centroids, expected.converged, expected.iterations)


def test_point_lines_format(spark):
    folder = sf_dir("sf0.01")
    lines = plans.labelled_points_lines(spark, folder)
    sample = lines.first().value
    assert sample.startswith("Point: ") and ", Cluster: " in sample
    assert lines.count() == plans.kmeans_labels(spark, folder).count()


@pytest.mark.parametrize("k", [3, 70])
def test_assignment_matches_brute_force_for_small_and_large_k(spark, k):
    from crowd_analytics.operators import generate
    pts = generate.generate_points(spark, 2000, 0, 50, 11)  # a small range forces many ties
    seeds = generate.generate_points(spark, k, 0, 50, 12).selectExpr("CAST(point_id AS INT) AS cluster_id", "x", "y")
    cents = km.collect_seeds(seeds)
    got = {r.point_id: r.cluster_id for r in km.assign_clusters(pts, cents).collect()}
    ids = sorted(cents)
    c = np.array([cents[i] for i in ids])
    rows = pts.orderBy("point_id").collect()
    arr = np.array([(r.x, r.y) for r in rows])
    d2 = ((arr[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    expected = {r.point_id: ids[int(np.argmin(d2[i]))] for i, r in enumerate(rows)}
    assert got == expected


def test_segments_follow_the_order_of_salaries_only(spark):
    # three salaries, one shared; a customer without a salary; a purchase delivered twice
    rows = [(1, None, None, None, 10), (2, None, None, None, 20), (3, None, None, None, 20), (4, None, None, None, -5),
            (5, None, None, None, None)]
    bought = [(1, 1, 7, 1, None), (1, 1, 7, 1, None), (2, 4, None, 1, None), (3, None, 9, 1, None), (4, 5, 9, 1, None)]
    seeds = spark.createDataFrame([(0, 0.0, 0.0), (1, 4000.0, 4000.0)], schemas.CENTROIDS)

    def found(factor):
        money = [(*r[:4], None if r[4] is None else Decimal(r[4] * factor)) for r in rows]
        totals = [(*r[:2], None if r[2] is None else Decimal(r[2]), *r[3:]) for r in bought]
        out = segments.customer_segments(spark.createDataFrame(money, schemas.CUSTOMERS),
                                         spark.createDataFrame(totals, schemas.PURCHASES), seeds)
        return sorted((r.cust_id, int(r.spent), r.x, r.y) for r in out.collect())

    assert found(1) == found(1000) == [(1, 7, 1250, 3750), (2, 0, 2500, 0), (3, 0, 2500, 0), (4, 0, 0, 0)]
