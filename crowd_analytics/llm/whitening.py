"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The leading directions of the covariance are found without forming it. A small block of directions is
multiplied by the covariance in passes over the vectors; a Chebyshev recurrence combines the passes into a
polynomial that damps the unwanted part of the spectrum and lets the wanted part grow. After each filter the
block is made orthonormal and rotated onto its best directions (Rayleigh-Ritz), until what the covariance
does to them differs from a mere stretch by rounding errors only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowd_analytics.llm.vectors import matrix, summed, whole_vectors
from crowd_analytics.session import new_run_dir

SCALE = 256
RANK = 1e-10  # a direction with less than this share of the variance has none


@dataclass
class Whitening:
    """What was learned from ``n`` distinct vectors with these ``sums``: directions, one per column, and their variances."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Centred vectors along the directions, in standard deviations."""
        return (vectors - self.sums / self.n) @ (self.directions / np.sqrt(self.variances))


def leading_directions(apply, width: int, wanted: int, block: int = 32, accuracy: float = 1e-14,
                       most_rounds: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvectors and eigenvalues, largest first, of the positive matrix that ``apply`` multiplies a block by.

    A round ends the search once every wanted residual is below ``accuracy`` times the largest eigenvalue,
    or is within a hundred times that and no longer falls, so that rounding is all that is left.
    """
    wanted, block = min(wanted, width), min(width, max(block, 2 * wanted))
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((width, block)))[0]
    before, low = np.inf, None
    for _ in range(most_rounds):
        image = apply(basis)
        values, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        if values[0] <= 0:
            return basis[:, :0], values[:0]
        off = np.linalg.norm(image - basis * values, axis=0)
        residual = off[:wanted].max() / values[0]
        if residual <= accuracy or (residual <= 100 * accuracy and residual > before / 2):
            return basis[:, :wanted], values[:wanted]
        before = residual
        # the unwanted eigenvalues lie below the least one of the block, and above where the random start puts their end
        low = max(values[-1] - off[-1], 0) if low is None else low
        low = low if low < 0.99 * values[-1] else 0
        half = max(values[-1] - low, 1e-6 * values[0]) / 2
        growth = np.arccosh((values[0] - low) / half - 1) / np.log(10)
        last, now = basis, (image - low * basis) / half - basis
        for _ in range(int(np.clip(8 / growth, 1, 12)) - 1):
            last, now = now, 2 * ((apply(now) - low * now) / half - now) - last
        basis = np.linalg.qr(now)[0]
    raise ArithmeticError(f"directions still off by {residual:.1e} after {most_rounds} rounds")


def learn_whitening(distinct: DataFrame, width: int, components: int = 4) -> Whitening | None:
    """Learn from a stored table of distinct vectors (column vector); None if they do not vary.

    Directions without variance are left out, so there may be fewer than ``components``.
    """
    def sizes(batch: pa.RecordBatch) -> np.ndarray:
        return np.r_[matrix(batch.column("vector"), width).sum(0, dtype=np.int64), len(batch)]

    *sums, n = summed(distinct, sizes, width + 1, np.int64).tolist()
    if n < 2:
        return None
    sums = np.array(sums)
    mean = sums / n

    def variance(batch: pa.RecordBatch) -> np.ndarray:
        return np.array([np.square(matrix(batch.column("vector"), width) - mean).sum()])

    def covariance_times(block: np.ndarray) -> np.ndarray:
        def multiply(batch: pa.RecordBatch) -> np.ndarray:
            centred = matrix(batch.column("vector"), width) - mean
            return (centred.T @ (centred @ block)).ravel()

        return summed(distinct, multiply, block.size, np.float64).reshape(block.shape) / n

    total = summed(distinct, variance, 1, np.float64)[0] / n
    if total == 0:
        return None
    directions, variances = leading_directions(covariance_times, width, components)
    real = variances > RANK * total
    found = Whitening(n, sums, directions[:, real], variances[real], total)
    k = int(real.sum())

    def spread(batch: pa.RecordBatch) -> np.ndarray:
        white = found.project(matrix(batch.column("vector"), width))
        return np.r_[white.sum(0), (white.T @ white).ravel()]

    moments = summed(distinct, spread, k + k * k, np.float64) / n
    covariance = moments[k:].reshape(k, k) - np.outer(moments[:k], moments[:k])
    found.identity_error = float(np.abs(covariance - np.eye(k)).max())
    return found


def whiten_vectors(vectors: DataFrame, components: int = 4) -> tuple[DataFrame, Whitening | None]:
    """Whitened coordinates of every vector (columns vec_id, embedding), and what they were learned from.

    Rows: vec_id, whitened (one number per direction with variance) and deviation, the exact sum of
    (n * x - sum)^2 over all components. Components x are taken as floor(256 * x); rows without a finite
    vector are left out. Equal vectors count once when learning. If all vectors are equal there are no rows.
    """
    spark = vectors.sparkSession
    kept, width = whole_vectors(vectors.select("vec_id", "embedding"), SCALE)
    path = new_run_dir(spark, "whitening")
    kept.select("vector").distinct().write.parquet(path)
    model = learn_whitening(spark.read.parquet(path), width, components)
    if model is None:
        return spark.createDataFrame([], "vec_id long, whitened array<double>, deviation decimal(38,0)"), None

    def apply(batches):
        for batch in batches:
            x = matrix(batch.column("vector"), width)
            white = model.project(x)
            offsets = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            x = x.astype(np.int64)
            yield pa.record_batch(
                [batch.column("vec_id").cast(pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel())),
                 pa.array((x * x).sum(1)), pa.array(x @ model.sums)], ["vec_id", "whitened", "squares", "products"])

    # (n * x - s)^2 summed is n^2 * sum(x^2) - 2n * sum(x * s) + sum(s^2), which outgrows 64 bits on large tables
    def exact(value: int):
        return F.lit(str(value)).cast(f"decimal({max(len(str(value)), 1)},0)")

    n, squares = model.n, sum(int(s) ** 2 for s in model.sums)
    white = kept.select("vec_id", "vector").mapInArrow(apply, "vec_id long, whitened array<double>, squares long, products long")
    deviation = F.col("squares") * exact(n * n) - F.col("products") * exact(2 * n) + exact(squares)
    return white.select("vec_id", "whitened", deviation.cast("decimal(38,0)").alias("deviation")), model
