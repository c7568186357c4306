"""Texts of an Arrow batch as plain byte arrays, for vectorised work inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowd_analytics.sources.tables import table_path

# Bytes that count as white space: tab to carriage return, and the space.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
SPACE_PATTERN = r"[\x20\x09-\x0D]"

# A-Z become a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold a document belongs to: CRC-32 of its id as text, modulo ``folds`` (null id: fold 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column laid end to end, and the bounds of each text; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def portions(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 1 << 18,
             most_rows: int = 4096) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches so that a portion holds about ``most_bytes`` of text, or one longer text.

    Yields the rows, their bytes and their bounds. Memory then depends on the longest text, not on
    how many rows Spark puts into a batch.
    """
    for batch in batches:
        data, bounds = utf8(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(bounds, bounds[first] + most_bytes, side="right")) - 1
            last = min(max(last, first + 1), first + most_rows, batch.num_rows)
            yield (batch.slice(first, last - first), data[bounds[first]:bounds[last]],
                   bounds[first:last + 1] - bounds[first])
            first = last


def row_of(bounds: np.ndarray) -> np.ndarray:
    """For every byte, the row whose text holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def words_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every maximal run of bytes that are not white space, within one text."""
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.r_[False, inside]
    after = np.r_[inside, False]
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends, np.searchsorted(bounds, starts, side="right") - 1


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums of ``byte * BASE**position`` modulo 2**64, and the inverse powers that shift them to position 0."""
    powers, inverse = (p[:len(data) + 1] for p in powers_of(1 << max(len(data), 1).bit_length()))
    return np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1])], inverse


@lru_cache(maxsize=1)
def powers_of(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n + 1 powers of ``BASE`` and of its inverse modulo 2**64."""
    powers = (np.r_[np.uint64(1), np.full(n, factor, np.uint64)] for factor in (BASE, INVERSE))
    return tuple(np.multiply.accumulate(p) for p in powers)


def hashes_of(sums: np.ndarray, inverse: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Well mixed 64-bit hash of each byte range; equal ranges have equal hashes wherever they lie."""
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range that also tells long words apart whose sums agree modulo 2**64.

    There are such words, built from two letters. A second polynomial modulo a prime separates them.
    """
    powers, inverse = prime_powers(1 << max(len(data), 1).bit_length())
    sums = np.r_[0, np.cumsum((data.astype(np.int64) + 1) * powers[:len(data)])]
    second = (sums[ends] - sums[starts]) % PRIME * inverse[starts] % PRIME
    return mix(hashes_of(*prefix_hashes(data), starts, ends) ^ second.astype(np.uint64))


@lru_cache(maxsize=1)
def prime_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n + 1 powers of a number and of its inverse modulo ``PRIME``."""
    found = []
    for factor in (RADIX, pow(RADIX, -1, PRIME)):
        powers = np.ones(1, np.int64)
        while len(powers) <= n:
            powers = np.r_[powers, powers * pow(factor, len(powers), PRIME) % PRIME]
        found.append(powers[:n + 1])
    return tuple(found)


def mix(h: np.ndarray) -> np.ndarray:
    """Finaliser that spreads every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
PRIME, RADIX = (1 << 31) - 1, 48271
