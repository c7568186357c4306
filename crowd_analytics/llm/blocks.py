"""Blocks of documents that look up many keys at once.

A block holds a few megabytes of text. It sends each distinct key once, with its own value, to the
bucket that the key falls into; buckets combine what all blocks sent and answer in the same order. Rows
between blocks and buckets are arrays, so a corpus costs thousands of rows instead of billions, and a
key that every document holds arrives once per block. Blocks and buckets grow in number with the
corpus, not in size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowd_analytics.llm.text import portions


def in_blocks(docs: DataFrame, block_bytes: int = 4 << 20) -> tuple[DataFrame, int]:
    """``docs`` with a column ``block``, and the number of blocks; a longer text makes a larger block."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))), blocks


def packed_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """One row for each block of neighbouring rows of ``docs``: its compressed ``rows``, and the ``size`` of their texts.

    A block holds about ``block_bytes`` of text, or one longer text, and never rows of two partitions.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for rows, data, _ in portions(batches):
            if held and size + len(data) > block_bytes:
                yield block(held, size)
                held, size = [], 0
            held.append(rows)
            size += len(data)
        if held:
            yield block(held, size)

    def block(held: list[pa.RecordBatch], size: int) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema) as stream:
            stream.write_table(pa.Table.from_batches(held).combine_chunks())
        return pa.record_batch([pa.array([packed(sink.getvalue(), 3)], pa.binary()), pa.array([size])], ["rows", "size"])

    return docs.mapInArrow(pack, "rows binary, size long").withColumn("block", F.monotonically_increasing_id())


def rows_of(block: bytes) -> pa.Table:
    """The rows that ``packed_blocks`` put into a block."""
    return pa.ipc.open_stream(unpacked(block)).read_all()


def buckets_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each 64-bit key; sorted keys have sorted buckets."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def requests(block: int, kind: int, keys: np.ndarray, values: np.ndarray, buckets: int,
             sent: np.ndarray | None = None) -> Iterator[dict]:
    """One row per bucket with the sorted ``keys`` that belong to it, or what is ``sent`` in their place, and ``values``."""
    sent = keys if sent is None else sent
    cuts = np.searchsorted(buckets_of(keys, buckets), np.arange(buckets + 1, dtype=np.uint64))
    for bucket in np.flatnonzero(np.diff(cuts)).tolist():
        own = slice(cuts[bucket], cuts[bucket + 1])
        yield {"kind": kind, "bucket": bucket, "block": block, "keys": sent[own].tobytes(), "values": values[own].tobytes()}


def packed(data: bytes, level: int = 1) -> bytes:
    """``data`` compressed more closely than Spark compresses what it sends."""
    return zstandard.compress(data, level)


def unpacked(data: bytes) -> bytes:
    return zstandard.decompress(data)


def answers_of(table: pa.Table, kind: int, dtype: type) -> np.ndarray:
    """What the buckets answered to a block, in order of its sorted keys."""
    rows = [(b, v) for k, b, v in zip(*(table.column(c).to_pylist() for c in ("kind", "bucket", "values"))) if k == kind]
    return np.frombuffer(b"".join(v for _, v in sorted(rows)), dtype)


REQUEST = "kind int, bucket long, block long, keys binary, values binary"
REQUEST_SCHEMA = pa.schema([("kind", pa.int32()), ("bucket", pa.int64()), ("block", pa.int64()),
                            ("keys", pa.binary()), ("values", pa.binary())])
