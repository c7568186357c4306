"""Codes, search and whitening of small made-up vectors against plain numpy."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowd_analytics.llm import codes, topk, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, score double, code string"


def rows_of(n: int = 300, width: int = 16) -> list[tuple]:
    """Clustered vectors with many equal ones, a null and non-finite ones, and a shorter one."""
    draw = np.random.default_rng(5)
    points = draw.normal(size=(n, width)) * np.linspace(2, 0.3, width) + draw.integers(0, 3, (n, 1))
    points[n // 2:n // 2 + n // 3] = points[0]
    rows = [(k * 5, points[k].astype("float32").tolist(), None if k % 7 == 0 else k % 3) for k in range(n)]
    odd = [(1, None, 1), (2, [float("nan")] * width, 1), (3, [float("inf")] * width, 1), (4, [None] * width, 1),
           (n * 5, [1.0, -0.5], None)]
    return [(*r, "x", 0.0, "y") for r in [*rows, *odd]]


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def numbers(rows: list[tuple], scale: int) -> tuple[np.ndarray, np.ndarray, list]:
    """Ids, whole-number vectors and labels of the rows that count."""
    kept = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    width = max(len(r[1]) for r in kept)
    vectors = np.array([r[1] + [0.0] * (width - len(r[1])) for r in kept])
    return np.array([r[0] for r in kept]), np.floor(vectors * scale).astype(np.int64), [r[2] for r in kept]


def test_codes_equal_plain_rounds(spark):
    rows = rows_of()
    coded, books = codes.compress_vectors(table(spark, rows))
    found = {r.vec_id: r for r in codes.with_label_errors(coded).collect()}
    ids, x, labels = numbers(rows, 4096)
    parts = np.split(x, 8, axis=1)
    entries = [p[np.argsort(ids)[:16]] for p in parts]

    def distance(k):
        return ((parts[k][:, None] - entries[k][None]) ** 2).sum(2)

    for _ in range(6):
        for k, part in enumerate(parts):
            own = distance(k).argmin(1)
            entries[k] = np.array([part[own == e].sum(0) // (own == e).sum() if (own == e).any() else entries[k][e]
                                   for e in range(16)])
    assert (books == np.array(entries)).all()
    digits = np.array([distance(k).argmin(1) for k in range(8)]).T
    errors = sum(distance(k).min(1) for k in range(8))
    assert len(found) == len(ids)
    for i, code, error, label in zip(ids.tolist(), digits, errors.tolist(), labels):
        assert found[i].code == "".join(f"{c:02x}" for c in code) and found[i].error == error
        assert found[i].label_error == sum(e for e, other in zip(errors.tolist(), labels) if other == label)
    plain = ",".join(str(v) for e in entries for v in e.ravel().tolist())
    assert codes.codebook_digest(books) == hashlib.sha256(plain.encode()).hexdigest()


@pytest.mark.parametrize("width", [1, 8, 100])
def test_cover_tree_assigns_like_full_comparison(width):
    draw = np.random.default_rng(width)
    points = draw.integers(-50, 50, (700, width)) + draw.integers(0, 5, (700, 1)) * 1000
    points[300:500] = points[1]
    tree, entries = codes.CoverTree(points), points[:9].copy()
    entries[4] = entries[2]
    nearest = codes.distances(points, entries).argmin(1)
    assert (tree.nearest(entries) == nearest).all()
    totals = tree.totals(entries)
    assert (totals[:, -1] == np.bincount(nearest, minlength=9)).all()
    assert all((totals[e, :-1] == points[nearest == e].sum(0)).all() for e in range(9))


def test_matches_equal_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(topk, "PORTION", 20)  # several portions
    rows = rows_of()
    found = topk.best_matches(table(spark, rows), F.col("vec_id") % 10 == 0, k=4).collect()
    ids, x, _ = numbers(rows, 256)
    wanted = []
    for own in np.flatnonzero(ids % 10 == 0):
        score = x @ x[own]
        best = [k for k in np.lexsort((ids, -score)) if ids[k] != ids[own]][:4]
        wanted += [(int(ids[own]), n + 1, int(ids[k]), int(score[k])) for n, k in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(wanted)


def test_search_over_several_blocks_keeps_the_best():
    draw = np.random.default_rng(1)
    x = draw.integers(-200, 200, (3000, 24)).astype(np.int32)
    x[100:1500] = x[7]
    ids = draw.permutation(3000).astype(np.int64)
    best = topk.Best(ids[:70], x[:70], 6)
    for part in np.split(np.arange(3000), 6):
        best.search(ids[part], topk.ImpactIndex(x[part]))
    scores = x.astype(np.int64) @ x[:70].astype(np.int64).T
    for q in range(70):
        order = [k for k in np.lexsort((ids, -scores[:, q])) if k != q][:6]
        assert best.found[q].tolist() == ids[order].tolist() and best.scores[q].tolist() == scores[order, q].tolist()


def test_whitening_equals_full_decomposition(spark):
    rows = rows_of()
    white, model = whitening.whiten_vectors(table(spark, rows))
    found = {r.vec_id: r for r in white.collect()}
    ids, x, _ = numbers(rows, 256)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    centred = distinct - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    expected = (x - sums / n) @ directions / np.sqrt(values)
    got = np.array([found[i].whitened for i in ids.tolist()])
    assert len(found) == len(ids) and model.n == n
    assert np.abs(got * np.sign((got * expected).sum(0)) - expected).max() < 1e-9
    assert np.allclose(model.variances, values, rtol=1e-12) and model.identity_error < 1e-9
    assert all(int(found[i].deviation) == sum(int(d) ** 2 for d in n * v - sums) for i, v in zip(ids.tolist(), x))


@pytest.mark.parametrize("rows", [[], [(50, [1.0, 2.0], 1)], [(50, [1.0, 2.0], 1)] * 3, [(None, None, None)], [(50, [], None)],
                                  [(None, [1e30, -1e30], None), (50, [1.0], None)]])
def test_odd_tables(spark, rows):
    """Empty tables, equal, empty, null and huge vectors give defined results."""
    vectors = table(spark, [(*r, "x", 0.0, "y") for r in rows])
    finite = sum(r[1] is not None for r in rows)
    coded, _ = codes.compress_vectors(vectors)
    assert codes.with_label_errors(coded).count() == finite
    matches = topk.best_matches(vectors, F.col("vec_id") % 50 == 0).collect()
    assert len(matches) == (1 if len({r[0] for r in rows}) > 1 else 0)
    white, model = whitening.whiten_vectors(vectors)
    assert white.count() == (finite if model else 0) and (model is None) == (len({str(r[1]) for r in rows}) < 2)
