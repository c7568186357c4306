"""Document fingerprints from content-defined chunks.

A rolling gear hash of the last bytes decides where a text is cut, so an insertion moves only the cuts
next to it. Cuts are rarer below the usual chunk size and more frequent above it, which keeps chunks of
similar length. A fingerprint lists the digests of a text's chunks with their lengths.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowd_analytics.llm.text import hashes_of, prefix_hashes

SMALLEST, USUAL, LARGEST = 16, 64, 256
# A random 16-bit number per byte value; the rolling hash forgets a byte after 16 steps.
GEAR = np.random.default_rng(20240501).integers(0, 1 << 16, 256).astype(np.uint16)
RARE, FREQUENT = np.uint16(1 << 9), np.uint16(1 << 11)


def cuts(data: np.ndarray, bounds: np.ndarray) -> list[list[int]]:
    """Where the chunks of each text start, and its end."""
    rolling = GEAR[data]
    for step in (1, 2, 4, 8):
        rolling[step:] += rolling[:-step] << np.uint16(step)
    frequent = np.flatnonzero(rolling < FREQUENT)
    rare = frequent[rolling[frequent] < RARE].tolist()
    frequent = frequent.tolist()
    found = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        marks = [start]
        while end - start > SMALLEST:
            # a chunk ends behind the byte that completes the hash
            k = bisect_left(rare, start + SMALLEST - 1)
            cut = rare[k] + 1 if k < len(rare) else end
            if cut > start + USUAL:
                k = bisect_left(frequent, start + USUAL)
                cut = min(frequent[k] + 1 if k < len(frequent) else end, start + LARGEST)
            start = min(cut, end)
            marks.append(start)
        if start < end or len(marks) == 1:
            marks.append(end)
        found.append(marks)
    return found


def fingerprints(texts: list[bytes]) -> list[dict[int, int]]:
    """Per text, the digests of its distinct chunks with the bytes that each covers."""
    bounds = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(b"".join(texts), np.uint8)
    marks = cuts(data, bounds)
    starts = np.array([m for own in marks for m in own[:-1]], np.int64)
    ends = np.array([m for own in marks for m in own[1:]], np.int64)
    digest = (hashes_of(*prefix_hashes(data), starts, ends) >> np.uint64(24)).tolist()
    size = (ends - starts).tolist()
    found, k = [], 0
    for own in marks:
        chunks: dict[int, int] = {}
        for k in range(k, k + len(own) - 1):
            if size[k]:
                chunks[digest[k]] = chunks.get(digest[k], 0) + size[k]
        k += 1
        found.append(chunks)
    return found


def likeness(a: dict[int, int], b: dict[int, int]) -> float:
    """Share of the shorter text's bytes that lie in chunks of both (1 if both are empty)."""
    if not a or not b:
        return float(not a and not b)
    shared = sum(min(a[k], b[k]) for k in a.keys() & b.keys())
    return shared / min(sum(a.values()), sum(b.values()))


def written(chunks: dict[int, int]) -> str:
    """``digest:bytes`` of each chunk, in order of the digests."""
    return " ".join([f"{k:010x}:{chunks[k]}" for k in sorted(chunks)])


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every whole text (null text: empty, with an empty fingerprint)."""
    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                texts = [(t or "").encode() for t in rows.column("text").to_pylist()]
                yield pa.record_batch([rows.column("doc_id"), pa.array(map(written, fingerprints(texts)), pa.string())],
                                      ["doc_id", "fingerprint"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint string")


def with_neighbours(docs: DataFrame) -> DataFrame:
    """part, place, doc_id, text, extra: documents in parts by doc_id, each part followed by the next one's first row.

    Parts hold consecutive ids. Going down, the document after a part's last one is the greatest of the
    part below, so that row is copied as ``extra``; the greatest of all follows the smallest.
    """
    lowest = -(1 << 63)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("place"),
                       F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    parts = 3 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [(k + 1) / parts for k in range(parts)]
    found = rows.agg(F.percentile_approx("place", shares, 10 * parts).alias("cuts"), F.max("place").alias("most")).first()
    tops = np.unique(np.array([*(found["cuts"] or []), *([found["most"]] if found["cuts"] else [])], np.int64))

    def place(batches):
        for batch in batches:
            ids = batch.column("place").to_numpy()
            part = np.searchsorted(tops, ids)
            top = np.flatnonzero(tops[part] == ids)
            after = (part[top] + 1) % len(tops)
            rows = pa.Table.from_batches([batch])
            both = pa.concat_tables([
                rows.append_column("part", pa.array(part)).append_column("extra", pa.array(np.zeros(len(ids), bool))),
                rows.take(top).append_column("part", pa.array(after)).append_column("extra", pa.array(np.ones(len(top), bool)))])
            yield from both.to_batches()

    return rows.mapInArrow(place, "place long, doc_id long, text string, part long, extra boolean")


NEIGHBOURS = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How well fingerprints survive an edit: each text against itself with its last third replaced.

    The last third (rounded down) of the code points gives way to as many first ones of the document
    with the next smaller doc_id (after the smallest: the greatest). Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (likeness to the edited
    text and to that next document). Null text is empty. Rows that share a doc_id follow each other in
    order of their text; a null doc_id comes last.
    """
    def compare(pairs: list[tuple[int | None, str, str]]) -> pa.RecordBatch:
        edited = [a[:len(a) - len(a) // 3] + b[:len(a) // 3] for _, a, b in pairs]
        raw = [e.encode() for e in edited]
        n = len(pairs)
        prints = fingerprints([*(a.encode() for _, a, _ in pairs), pairs[-1][2].encode(), *raw])
        return pa.RecordBatch.from_arrays([
            pa.array([i for i, _, _ in pairs], pa.int64()), pa.array([len(a) for _, a, _ in pairs], pa.int64()),
            pa.array([hashlib.sha256(r).hexdigest() for r in raw]),
            pa.array(map(written, prints[:n]), pa.string()), pa.array(map(written, prints[n + 1:]), pa.string()),
            pa.array([likeness(a, b) for a, b in zip(prints[:n], prints[n + 1:])]),
            pa.array([likeness(a, b) for a, b in zip(prints[:n], prints[1:n + 1])])], schema=NEIGHBOURS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last, done = [], 0, None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                for part, doc_id, text, extra in zip(*(rows.column(c).to_pylist() for c in ("part", "doc_id", "text", "extra"))):
                    if last is not None and last[0] == part:
                        held.append((last[1], last[2], text))
                        size += len(last[2])
                        # the neighbours in one batch must follow each other
                        if size > 1 << 19 or extra:
                            yield compare(held)
                            held, size = [], 0
                    last = None if extra else (part, doc_id, text)

    order = ["part", "extra", F.desc("place"), "text"]
    return with_neighbours(docs).repartition("part").sortWithinPartitions(*order).select(
        "part", "doc_id", "text", "extra").mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")
