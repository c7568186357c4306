"""Exact duplicates by composable polynomial fingerprints, confirmed chunk by chunk.

The fingerprint of a text is a polynomial in its bytes. Chunks are hashed on their own and combined by
shifting the left part by the length of the right one, so a huge text never needs more memory than one
chunk. Texts with equal fingerprints are then compared with their group's longest text, chunk by chunk,
and a text that differs forms its own group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowd_analytics.llm.text import SPACE, portions
from crowd_analytics.session import ensure_checkpoint_dir

CHUNK = 1 << 16
# Two primes just below 2**31: products of a byte, a power and a chunk's length fit into 64 bits.
PRIMES = (2147483647, 2147483629)
RADIX = 1000003


class Fingerprint:
    """Polynomial hash modulo ``prime`` that is built from chunks."""

    def __init__(self, prime: int):
        self.prime = prime
        powers = [1]
        for _ in range(CHUNK - 1):
            powers.append(powers[-1] * RADIX % prime)
        self.powers = np.array(powers[::-1], np.uint64)

    def chunk(self, data: np.ndarray) -> int:
        return int((data * self.powers[CHUNK - len(data):]).sum() % np.uint64(self.prime))

    def join(self, left: int, right: int, right_length: int) -> int:
        """The hash of two neighbouring parts from the hashes of each."""
        return (left * pow(RADIX, right_length, self.prime) + right) % self.prime

    def of(self, data: np.ndarray) -> int:
        value = 0
        for part in chunks(data):
            value = self.join(value, self.chunk(part), len(part))
        return value


def chunks(data: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(data), CHUNK):
        yield data[start:start + CHUNK]


def squeezed(batches: Iterator[pa.RecordBatch], primes: tuple[int, int]):
    """Per row: doc_id, code points, bytes without white space, and their fingerprint."""
    first, second = (Fingerprint(p) for p in primes)
    for rows, data, bounds in portions(batches):
        solid = ~SPACE[data]
        body = data[solid]
        cut = np.r_[0, np.cumsum(solid)][bounds]
        n_chars = np.diff(np.r_[0, np.cumsum((data & 0xC0) != 0x80)][bounds])
        for k, doc_id in enumerate(rows.column("doc_id").to_pylist()):
            part = body[cut[k]:cut[k + 1]]
            yield doc_id, int(n_chars[k]), part, first.of(part) << 31 | second.of(part)


def grouped(rows: Iterator[tuple], names: list[str], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    """Tuples as record batches of ``size`` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in held], schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in held], schema)


SUMMARY = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("fingerprint", pa.int64()),
                     ("n_bytes", pa.int64()), ("text_sha256", pa.string())])
CHUNKS = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("fingerprint", pa.int64()),
                    ("n_bytes", pa.int64()), ("chunk", pa.int32()), ("body", pa.binary())])
KEY = ["fingerprint", "n_bytes"]


def exact_duplicates(docs: DataFrame, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """Which texts (columns doc_id, text) are equal apart from white space, and which of them stays.

    Returns one row per document: doc_id, keep_id, group_size, kept, text_sha256 (of the text without
    white space). The longest original text stays, then the smallest doc_id. Null text is empty; empty
    texts are equal to each other. Rows repeated under one doc_id are kept or dropped together, and a
    null doc_id ranks behind all others. Other ``primes`` only change how often fingerprints collide.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    source = docs.select(F.col("doc_id").cast("long"), "text")

    def summarise(batches):
        return grouped(((i, n, f, len(b), hashlib.sha256(b.tobytes()).hexdigest())
                        for i, n, b, f in squeezed(batches, primes)), SUMMARY.names, SUMMARY)

    def cut(batches):
        return grouped(((i, n, f, len(b), k, part.tobytes()) for i, n, b, f in squeezed(batches, primes)
                        for k, part in enumerate(chunks(b))), CHUNKS.names, CHUNKS, size=64)

    rank = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("order"))).alias("best")
    rows = source.mapInArrow(
        summarise, "doc_id long, n_chars long, fingerprint long, n_bytes long, text_sha256 string").checkpoint()
    shared = rows.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"), rank).filter("n > 1").drop("n")
    bodies = source.mapInArrow(
        cut, "doc_id long, n_chars long, fingerprint long, n_bytes long, chunk int, body binary").join(shared, KEY)
    leads = (F.col("n_chars") == F.col("best.n_chars")) & (-F.col("doc_id")).eqNullSafe(F.col("best.order"))
    leaders = bodies.filter(leads).dropDuplicates([*KEY, "chunk"]).select(*KEY, "chunk", F.col("body").alias("lead_body"))
    differ = (bodies.filter(~leads).join(leaders, [*KEY, "chunk"]).filter(F.col("body") != F.col("lead_body"))
              .select(F.col("doc_id").alias("odd_id"), F.col("fingerprint").alias("odd_fingerprint")).distinct())
    own = F.when(F.col("odd_fingerprint").isNotNull(), F.col("text_sha256")).otherwise("").alias("own")
    settled = rows.join(differ, F.col("doc_id").eqNullSafe(F.col("odd_id"))
                        & (F.col("fingerprint") == F.col("odd_fingerprint")), "left").select(*rows.columns, own)
    groups = settled.groupBy(*KEY, "own").agg(F.count(F.lit(1)).alias("group_size"), rank)
    keep_id = (-F.col("best.order")).alias("keep_id")
    return settled.join(groups, [*KEY, "own"]).select(
        "doc_id", keep_id, "group_size", F.col("doc_id").eqNullSafe(-F.col("best.order")).alias("kept"), "text_sha256")


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, with one row left of each group of texts that ``exact_duplicates`` finds equal.

    Decisions hold for a doc_id together with its text, so rows that share an id, or have none, are judged
    one by one. Of several such rows with equal texts the longest original stays.
    """
    judged = exact_duplicates(docs).filter("group_size > 1").groupBy(
        F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha256")).agg(
        F.max("kept").alias("_kept"), F.count(F.lit(1)).alias("_times")).filter("not _kept or _times > 1").checkpoint()
    solid = F.translate(F.coalesce("text", F.lit("")), " \t\n\x0b\f\r", "")
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.sha2(solid, 256) == F.col("_sha256"))
    order = Window.partitionBy("_id", "_sha256").orderBy(F.length("text").desc_nulls_last(), "text")
    repeated = docs.join(judged.filter("_kept"), same).withColumn("_rank", F.row_number().over(order)).filter("_rank = 1")
    return docs.join(judged, same, "left_anti").unionByName(repeated.select(*docs.columns))
