"""Language-model scores from a weighted backoff automaton.

The smoothed word sequences of the training texts are an automaton. Its states are the two words read
last, its arcs the words seen after them. A failure arc leads from there to the state of the last word
alone, and from that to the root state, which knows every single word. The more often training texts
passed a state, the less weight its failure arc has. A text is read once from left to right, carrying the
state and adding up log-probabilities. A block of documents loads just the arcs that its texts can take,
so the automaton may be as large as the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowd_analytics.llm.blocks import REQUEST, REQUEST_SCHEMA, packed, packed_blocks, requests, rows_of, unpacked
from crowd_analytics.llm.text import LOWER, fold_of, mix, portions, word_hashes, words_of
from crowd_analytics.session import new_run_dir

END = np.uint64(0x5DEECE66D)  # the token behind the last word of a text, and the state before the first
WORDS, PAIRS, TRIPLES = 0, 1, 2
# The failure arcs of a state weigh as much as so many passages through it: with one word, and with two.
FAILURES = {PAIRS: 1500.0, TRIPLES: 20.0}


def tokens_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text followed by ``END``, and the bounds of the texts."""
    found, counts = [], []
    for _, data, bounds in portions(table.to_batches()):
        data = LOWER[data]
        starts, ends, row = words_of(data, bounds)
        n = np.bincount(row, minlength=len(bounds) - 1)
        found.append(np.insert(word_hashes(data, starts, ends), np.cumsum(n), END))
        counts.append(n + 1)
    return np.concatenate(found), np.r_[0, np.cumsum(np.concatenate(counts))]


def before(values: np.ndarray, bounds: np.ndarray, first: int | np.uint64) -> np.ndarray:
    """For each token the value of the one before it; ``first`` where a text starts."""
    moved = np.r_[values[:1], values[:-1]]
    moved[bounds[:-1]] = first
    return moved


def keys_of(tokens: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Kind and keys of the tokens alone, with the one before them, and with the two before them."""
    yield WORDS, tokens
    pairs = mix(before(tokens, bounds, END) * np.uint64(31) + tokens)
    yield PAIRS, pairs
    yield TRIPLES, mix(before(pairs, bounds, END) * np.uint64(31) + tokens)


def in_planes(values: np.ndarray) -> bytes:
    """The first byte of all values, then the second of all, and so on, compressed: small numbers take little room."""
    return packed(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def from_planes(data: bytes, kind: type) -> np.ndarray:
    """The values that ``in_planes`` was given."""
    return np.ascontiguousarray(np.frombuffer(unpacked(data), np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def count_arcs(blocks: DataFrame, buckets: int) -> DataFrame:
    """For every block (columns block, rows), how often its words, word pairs and triples occur in all training texts.

    One row of each bucket also holds its numbers of distinct words, words, and words seen once and twice.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch.column("block"), batch.column("rows")):
                table = rows_of(rows.as_py())
                tokens, bounds = tokens_of(table)
                train = np.repeat(table.column("train").to_numpy(), np.diff(bounds))
                for kind, keys in keys_of(tokens, bounds):
                    yield pa.RecordBatch.from_pylist(list(asked(block.as_py(), kind, keys, train)), REQUEST_SCHEMA)

    def asked(block: int, kind: int, keys: np.ndarray, train: np.ndarray) -> Iterator[dict]:
        distinct, place = np.unique(keys, return_inverse=True)
        seen = np.bincount(place, train, minlength=len(distinct)).astype(np.uint32)
        for row in requests(block, kind, distinct, seen, buckets):
            steps = np.diff(np.frombuffer(row["keys"], np.uint64), prepend=np.uint64(0))
            yield row | {"keys": in_planes(steps), "values": in_planes(np.frombuffer(row["values"], np.uint32))}

    def count(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(from_planes(k, np.uint64), dtype=np.uint64) for k in table.column("keys").to_pylist()]
        seen = np.concatenate([from_planes(v, np.uint32) for v in table.column("values").to_pylist()])
        words = table.column("kind")[0].as_py() == WORDS
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(place, seen, minlength=len(distinct)).astype(np.int64)
        parts = np.split(total[place], np.cumsum([len(k) for k in keys])[:-1])
        sums = [(total > 0).sum(), total.sum(), (total == 1).sum(), (total == 2).sum()]
        first = np.arange(len(keys)) == 0
        return pa.table({
            "kind": table.column("kind"), "bucket": table.column("bucket"), "block": table.column("block"),
            "values": pa.array([in_planes(p) for p in parts], pa.binary()),
            **{name: pa.array(first * int(s) * words) for name, s in zip(("types", "tokens", "once", "twice"), sums)}})

    return blocks.select("block", "rows").mapInArrow(ask, REQUEST).groupBy("kind", "bucket").applyInArrow(
        count, "kind int, bucket long, block long, values binary, types long, tokens long, once long, twice long")


def root_weights(count: np.ndarray, discount: float, types: int, total: int) -> np.ndarray:
    """Weights of the root's arcs; what seen words give up is the weight of an unknown word."""
    return np.where(count > 0, count - discount, discount * max(types, 1)) / max(total, 1)


def walk(pairs: np.ndarray, triples: np.ndarray, passed_one: np.ndarray, passed_two: np.ndarray,
         root: np.ndarray) -> np.ndarray:
    """The weight of each token's way through the automaton.

    A token is read from the state of the two words before it. If training texts never passed that arc, the
    failure arc leads to the state of one word, and from there to the root. A state's failure arc weighs
    F / (passed + F), and an arc that exists weighs its share of the passages on top of what the way over
    the failure arc weighs.
    """
    weight = root.copy()
    for count, passed, failures in ((pairs, passed_one, FAILURES[PAIRS]), (triples, passed_two, FAILURES[TRIPLES])):
        weight *= failures / (passed + failures)
        arc = count > 0
        weight[arc] += count[arc] / (passed[arc] + failures)
    return weight


def score_texts(docs: DataFrame, block_bytes: int = 12 << 20) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text, train) with a model of the rows marked ``train``.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by single words with 0.1 added to each count) and score (log10
    probability by the automaton). Null text is empty and has one token. All unknown words count as one.
    The texts are stored once, in compressed blocks of about ``block_bytes``, since each is read twice.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "language_model")
    packed_blocks(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                              F.col("train").cast("int")), block_bytes).write.parquet(f"{path}/texts")
    blocks = spark.read.parquet(f"{path}/texts")
    buckets = (blocks.agg(F.sum("size")).first()[0] or 0) // block_bytes + 1
    count_arcs(blocks, buckets).write.parquet(f"{path}/arcs")
    arcs = spark.read.parquet(f"{path}/arcs")
    found = arcs.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("types", "tokens", "once", "twice")]).first()
    types, total, once, twice = map(int, found)
    # what each seen word gives up for the unknown ones
    discount = min(max(once / (once + 2 * twice), 0.1), 0.9) if once else 0.1

    def read(block: pa.Table, answers: pa.Table) -> pa.Table:
        if not block.num_rows:
            return SCORES.empty_table()
        texts = rows_of(block.column("rows")[0].as_py())
        tokens, bounds = tokens_of(texts)
        counts = {}
        for kind, keys in keys_of(tokens, bounds):
            _, place = np.unique(keys, return_inverse=True)
            own = answers.filter(pc.equal(answers.column("kind"), kind)).sort_by("bucket").column("values")
            counts[kind] = np.concatenate([from_planes(v.as_py(), np.int64) for v in own])[place].astype(float)
        c = counts[WORDS]
        # training texts pass the state before a first word once each, as often as they end
        starts = c[bounds[1:] - 1][0]
        passed = [before(counts[kind], bounds, starts) for kind in (WORDS, PAIRS)]
        step = walk(counts[PAIRS], counts[TRIPLES], *passed, root_weights(c, discount, types, total))
        base = np.log10((c + 0.1) / (total + 0.1 * (types + 1)))
        first = bounds[:-1]
        return pa.Table.from_arrays([
            texts.column("doc_id").combine_chunks(), pa.array(np.diff(bounds)), pa.array(np.add.reduceat((c > 0).astype(np.int64), first)),
            pa.array(np.full(len(first), total)), pa.array(np.add.reduceat(base, first)),
            pa.array(np.add.reduceat(np.log10(np.minimum(step, 1.0)), first))], schema=SCORES)

    return blocks.select("block", "rows").groupBy("block").cogroup(arcs.select("kind", "bucket", "block", "values").groupBy("block")).applyInArrow(
        read, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


SCORES = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                    ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def held_out_scores(docs: DataFrame, folds: int = 10) -> DataFrame:
    """Scores of every document from a model that never saw fold 0, with that fold marked."""
    held = fold_of(F.col("doc_id"), folds) == 0
    return score_texts(docs.withColumn("train", ~held)).select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
