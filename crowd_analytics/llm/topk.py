"""Exact top-k search by inner product over an impact-ordered index.

The index of a block of vectors has a posting for every component, grouped into segments of equal
quantised size (the impact) and component. Segments are processed by falling impact, and each adds its share to
the scores of its vectors. How far a score may still move is bounded by the length of the vector's part that
has not been processed. Vectors that can no longer reach a query's best k are out; once few are left, or no
segment is, the rest are scored exactly. A query's worst of the best k carries over to the next block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowd_analytics.llm.vectors import blocks, matrix, whole_vectors
from crowd_analytics.session import new_run_dir

SCALE = 256
BLOCK = 16_384  # vectors that share an index
TOGETHER = 64  # queries whose scores are added up at the same time
PORTION = 1 << 16  # queries that are sent to all tasks at once
NONE = np.iinfo(np.int64).min  # the score of a missing result
NO_ID = np.iinfo(np.int64).max  # stands for a null id, so that it comes last
PAIRS = 1 << 16  # exact scores computed at a time


class ImpactIndex:
    """Postings of a block of vectors in segments of falling impact."""

    def __init__(self, vectors: np.ndarray, levels: int = 24):
        self.vectors = vectors
        step = max(int(np.abs(vectors).max(initial=0)) // levels, 1)
        impact = np.abs(vectors) // step
        row, component = np.nonzero(impact)
        value = vectors[row, component]
        impact = impact[row, component]
        order = np.lexsort((value < 0, component, -impact))
        row, component, value, impact = (x[order] for x in (row, component, value, impact))
        new = np.flatnonzero(np.diff(impact, prepend=0) | np.diff(component, prepend=-1) | np.diff(value < 0, prepend=False))
        if len(order) and (not len(new) or new[0]):
            new = np.r_[0, new]
        self.rows = np.split(row, new[1:]) if len(new) else []
        self.component = component[new]
        # postings of a segment count as its middle
        self.share = np.sign(value[new]) * (impact[new] * step + step // 2).astype(np.float64)
        level_ends = np.flatnonzero(np.diff(impact[new], append=0))
        # the bound is looked at when about a quarter, half, three quarters and all of the postings are processed
        done = np.r_[new[1:], len(order)][level_ends]
        wanted = np.searchsorted(done, np.array([0.25, 0.5, 0.75, 1.0]) * len(order))
        self.stops = np.unique(level_ends[np.minimum(wanted, len(level_ends) - 1)]).tolist() if len(new) else []
        left = np.square(vectors.astype(np.float64)).sum(1)
        self.left, start = [], 0
        for stop in self.stops:
            for k in range(start, stop + 1):
                rest = vectors[self.rows[k], self.component[k]].astype(np.float64)
                left[self.rows[k]] += np.square(rest - self.share[k]) - np.square(rest)
            start = stop + 1
            self.left.append(np.sqrt(np.maximum(left, 0)))

    def possible(self, queries: np.ndarray, own: np.ndarray, worst: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Vectors that may be among the best k of a query, as pairs (query, vector).

        ``own`` marks the vectors [vector, query] that do not count, and ``worst`` is the score that each
        query's results must reach already.
        """
        scores = np.where(own, -np.inf, 0.0)
        length = np.sqrt(np.square(queries.astype(np.float64)).sum(1))
        weights = np.ascontiguousarray(queries.T.astype(np.float64))
        alive, start = ~own, 0
        for stop, left in zip(self.stops, self.left):
            for s in range(start, stop + 1):
                scores[self.rows[s]] += self.share[s] * weights[self.component[s]]
            start = stop + 1
            slack = left[:, None] * length * (1 + 1e-9) + 1  # rounding must not rule anything out
            if len(scores) >= k:
                worst = np.maximum(worst, np.partition(scores - slack, -k, axis=0)[-k])
            alive = ~own & (scores + slack >= worst)
            if alive.sum() <= 0.01 * alive.size:
                break
        vector, query = np.nonzero(alive)
        return query, vector


class Best:
    """The best k results so far of every query; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.scores = np.full((len(queries), k), NONE)
        self.found = np.full((len(queries), k), NO_ID)

    def search(self, ids: np.ndarray, index: ImpactIndex) -> None:
        """Take in the vectors of a block."""
        for first in range(0, len(self.queries), TOGETHER):
            some = slice(first, first + TOGETHER)
            query, vector = index.possible(self.queries[some], ids[:, None] == self.ids[some],
                                           self.scores[some, -1].astype(np.float64), self.k)
            for at in range(0, len(query), PAIRS):
                self.merge(first + query[at:at + PAIRS], vector[at:at + PAIRS], ids, index.vectors)

    def merge(self, query: np.ndarray, vector: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score pairs exactly and keep the best k of each query."""
        exact = np.einsum("ij,ij->i", vectors[vector].astype(np.int64), self.queries[query].astype(np.int64))
        touched = np.unique(query)
        query = np.r_[np.repeat(touched, self.k), query]
        exact = np.r_[self.scores[touched].ravel(), exact]
        found = np.r_[self.found[touched].ravel(), ids[vector]]
        order = np.lexsort((found, ~exact, query))  # ~ turns the order of whole numbers round
        best = order[np.flatnonzero(np.diff(query[order], prepend=-1))[:, None] + np.arange(self.k)]
        self.scores[touched], self.found[touched] = exact[best], found[best]


def best_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each row that ``is_query`` marks, the k other rows with the greatest inner product.

    Takes vec_id and embedding; returns query_id, rank (from 1), vec_id and score, with ties by smaller
    vec_id (null last). Components x are taken as floor(256 * x); rows without a finite vector are left out.
    Rows that share the query's id are not matched with it, and of queries that share an id the one with
    the smallest vector counts. Queries go to all tasks in portions of bounded size, and every portion
    meets every row.
    """
    spark = vectors.sparkSession
    kept, width = whole_vectors(vectors.select("vec_id", "embedding"), SCALE)
    kept = kept.select(F.col("vec_id").cast("long"), "vector")
    asked = kept.filter(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    path = new_run_dir(spark, "best_matches")
    asked.write.parquet(f"{path}/queries")
    asked = spark.read.parquet(f"{path}/queries")
    portions = asked.count() // PORTION + 1
    for number in range(portions):
        part = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(portions)) == number).toArrow().combine_chunks()
        query_ids = part.column("vec_id").fill_null(NO_ID).to_numpy()
        queries = matrix(part.column("vector").combine_chunks(), width)

        def search(batches, query_ids=query_ids, queries=queries):
            best = Best(query_ids, queries, k)
            for rows in blocks(batches, BLOCK):
                best.search(rows.column("vec_id").fill_null(NO_ID).to_numpy(), ImpactIndex(matrix(rows.column("vector"), width)))
            query, place = np.nonzero(best.scores > NONE)
            found = best.found[query, place]
            yield pa.record_batch([pa.array(query_ids[query]), pa.array(found, mask=found == NO_ID),
                                   pa.array(best.scores[query, place])], ["query_id", "vec_id", "score"])

        order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.col("vec_id").asc_nulls_last())
        (kept.mapInArrow(search, "query_id long, vec_id long, score long")
         .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
         .write.parquet(f"{path}/found/portion={number}"))
    return spark.read.parquet(f"{path}/found").select("query_id", "rank", "vec_id", "score")
