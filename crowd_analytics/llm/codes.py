"""Vector compression: eight codebook indexes instead of a vector, with codebooks trained over cover trees.

Vectors are cut into equal parts, and every part position has a codebook of its own, trained by Lloyd's
rounds. Each block of vectors keeps one cover tree per part position: a node covers a run of vectors
within a known radius of its centre, and cumulative sums give the total of any run. If, by the triangle
inequality, all vectors of a node are nearest to the same entry, the whole run is assigned at once.
Other nodes hand over to their children, and only the last few vectors are compared one by one. All numbers
are whole, so the result does not depend on how the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowd_analytics.llm.vectors import blocks, matrix, summed, whole_vectors
from crowd_analytics.session import new_run_dir

SCALE = 4096
BLOCK = 8192  # vectors that share their cover trees


class CoverTree:
    """A cover tree over the rows of ``points``, built level by level.

    ``order`` lists the rows so that every node covers a run from ``first`` to ``last``. A child covers what
    lies within half its parent's radius of the child's centre.
    """

    def __init__(self, points: np.ndarray, leaf: int = 8, most_children: int = 64):
        self.points, self.order = points, np.arange(len(points))
        far = squares(points - points[0])
        levels = [(np.zeros(1, np.int64), np.array([len(points)]), np.zeros(1, np.int64), np.array([far.max()]))]
        children = []
        while True:
            first, last, centre, reach = levels[-1]
            split = np.flatnonzero((last - first > leaf) & (reach > 0))
            fan = np.zeros(len(first), np.int64)
            if not len(split):
                children.append(fan)
                break
            place = ranges(first[split], last[split])
            group = np.repeat(np.arange(len(split)), (last - first)[split])
            child, far = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
            seed, seeds = centre[split].copy(), []
            todo = np.arange(len(place))
            for k in range(most_children + 1):
                there = squares(self.points[self.order[place[todo]]] - self.points[seed[group[todo]]])
                near = (4 * there <= reach[split][group[todo]]) | (k == most_children)
                child[todo[near]], far[todo[near]] = k, there[near]
                open_groups = np.unique(group[todo])
                seeds.append(np.c_[open_groups, np.full(len(open_groups), k), seed[open_groups]])
                todo = todo[~near]
                if not len(todo):
                    break
                next_seed = todo[np.diff(group[todo], prepend=-1) > 0]
                seed[group[next_seed]] = self.order[place[next_seed]]
            sort = np.lexsort((child, group))
            self.order[place] = self.order[place[sort]]
            start = np.flatnonzero((np.diff(group[sort], prepend=-1) > 0) | (np.diff(child[sort], prepend=-1) != 0))
            seeds = np.concatenate(seeds)
            seeds = seeds[np.lexsort((seeds[:, 1], seeds[:, 0]))]
            fan[split] = np.bincount(group[sort][start], minlength=len(split))
            children.append(fan)
            begin = place[start]
            levels.append((begin, begin + np.diff(start, append=len(place)), seeds[:, 2], np.maximum.reduceat(far[sort], start)))
        self.first, self.last, self.centre, self.reach = (np.concatenate(x) for x in zip(*levels))
        self.fan = np.concatenate(children)
        self.child = 1 + np.cumsum(self.fan) - self.fan

    def runs(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last place of runs in ``order`` that have the same nearest entry, and that entry.

        Of equally near entries the one with the lower index counts.
        """
        found = []
        nodes = np.zeros(1, np.int64)
        while len(nodes):
            there = distances(self.points[self.centre[nodes]], entries)
            nearest = there.argmin(1)
            best = there[np.arange(len(nodes)), nearest]
            there[np.arange(len(nodes)), nearest] = np.iinfo(np.int64).max
            # a millionth more than the radius outweighs what roots are rounded by
            room = np.sqrt(there.min(1)) - np.sqrt(best)
            sure = (room > 2.000001 * np.sqrt(self.reach[nodes]) + 1e-3) | (self.reach[nodes] == 0)
            found.append((self.first[nodes[sure]], self.last[nodes[sure]], nearest[sure]))
            nodes = nodes[~sure]
            last_ones = nodes[self.fan[nodes] == 0]
            place = ranges(self.first[last_ones], self.last[last_ones])
            found.append((place, place + 1, distances(self.points[self.order[place]], entries).argmin(1)))
            nodes = nodes[self.fan[nodes] > 0]
            nodes = ranges(self.child[nodes], self.child[nodes] + self.fan[nodes])
        return tuple(np.concatenate(x) for x in zip(*found))

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """For each entry the sum of the points nearest to it, and behind it their number."""
        sums = np.zeros((len(self.points) + 1, self.points.shape[1] + 1), np.int64)
        np.cumsum(self.points[self.order], axis=0, out=sums[1:, :-1])
        sums[:, -1] = np.arange(len(sums))
        first, last, entry = self.runs(entries)
        total = np.zeros((len(entries), sums.shape[1]), np.int64)
        np.add.at(total, entry, sums[last] - sums[first])
        return total

    def nearest(self, entries: np.ndarray) -> np.ndarray:
        """The index of the nearest entry for each point."""
        first, last, entry = self.runs(entries)
        found = np.empty(len(self.points), np.int64)
        found[self.order[ranges(first, last)]] = np.repeat(entry, last - first)
        return found


def squares(x: np.ndarray) -> np.ndarray:
    return np.einsum("...j,...j->...", x, x)


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every point from every entry."""
    return np.stack([squares(points - entry) for entry in entries], axis=-1)


def ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` up to before its ``last``, one range after the other."""
    size = last - first
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def plant(spark: SparkSession, kept: DataFrame, width: int, parts: int) -> DataFrame:
    """Blocks of vectors with their ids, labels and one cover tree for each part, stored in the work folder."""
    def grow(batches):
        for rows in blocks(batches, BLOCK):
            points = matrix(rows.column("vector"), width).astype(np.int64)
            trees = [CoverTree(np.ascontiguousarray(p)) for p in np.split(points, parts, axis=1)]
            block = pickle.dumps((rows.select(["vec_id", "label"]), trees))
            yield pa.record_batch([pa.array([block], pa.large_binary())], ["block"])

    path = new_run_dir(spark, "cover_trees")
    kept.select("vec_id", "label", "vector").mapInArrow(grow, "block binary").write.parquet(path)
    return spark.read.parquet(path)


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Code every vector (columns vec_id, embedding, label), and the codebooks [part, entry, component].

    Rows: vec_id, label, code (two hexadecimal digits per part) and error (squared distance from what the
    code stands for). Components x are taken as floor(4096 * x); rows without a finite vector are left
    out. The codebooks start as the parts of the vectors with the smallest ids (nulls last, repeated ids by
    vector); with fewer vectors than ``entries`` they have fewer entries. An entry that no part is
    nearest to stays as it is.
    """
    spark = vectors.sparkSession
    kept, width = whole_vectors(vectors.select("vec_id", "embedding", "label"), SCALE, parts)
    start = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    size = width // parts
    books = np.array([r.vector for r in start], np.int64).reshape(len(start), parts, size).swapaxes(0, 1)
    label = vectors.schema["label"].dataType.simpleString()
    result = f"vec_id long, label {label}, code string, error long"
    if not len(start):
        return spark.createDataFrame([], result), books
    planted = plant(spark, kept, width, parts)

    for _ in range(rounds):
        def measure(batch: pa.RecordBatch, books: np.ndarray = books) -> np.ndarray:
            total = np.zeros((parts, len(start), size + 1), np.int64)
            for block in batch.column("block"):
                for part, tree in enumerate(pickle.loads(block.as_py())[1]):
                    total[part] += tree.totals(books[part])
            return total.ravel()

        total = summed(planted, measure, books.size + parts * len(start), np.int64).reshape(parts, len(start), size + 1)
        count = total[..., -1:]
        books = np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)

    def code(batches):
        for batch in batches:
            for block in batch.column("block"):
                rows, trees = pickle.loads(block.as_py())
                index = [tree.nearest(books[part]) for part, tree in enumerate(trees)]
                error = sum(squares(tree.points - books[part][own]) for part, (tree, own) in enumerate(zip(trees, index)))
                digits = np.stack(index, axis=1).astype(np.uint8).tobytes().hex()
                texts = [digits[k:k + 2 * parts] for k in range(0, len(digits), 2 * parts)]
                yield pa.record_batch([rows.column("vec_id").cast(pa.int64()), rows.column("label"), pa.array(texts, pa.string()),
                                       pa.array(error)], ["vec_id", "label", "code", "error"])

    return planted.mapInArrow(code, result), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_errors(coded: DataFrame, small: int = 10_000) -> DataFrame:
    """``coded`` with the error summed over all rows of the same label, in ``label_error``; null is a label too.

    Up to ``small`` labels are sent to all tasks; more of them are joined by key.
    """
    spark, path = coded.sparkSession, new_run_dir(coded.sparkSession, "vector_codes")
    coded.write.parquet(path)
    coded = spark.read.parquet(path)
    totals = coded.groupBy(F.col("label").alias("own_label")).agg(F.sum("error").alias("label_error"))
    few = totals.limit(small + 1).count() <= small
    return coded.join(F.broadcast(totals) if few else totals, F.col("label").eqNullSafe(F.col("own_label"))).drop("own_label")
