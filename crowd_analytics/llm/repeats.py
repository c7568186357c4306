"""Remove passages that an earlier document already holds, by sorting suffixes.

Documents share a passage of 50 bytes only if they share its anchor: the 32 bytes in it with the least
hash. Anchors that occur in one document are settled at once. The surroundings of all others go to the
bucket of their anchor, where the suffixes that start at anchors are sorted. Two suffixes are compared
by prefix hashes: a binary search finds how far they agree, and the next byte decides. Neighbours in
the sorted order then show, byte for byte, which passages are equal, and the smallest document keeps each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowd_analytics.llm.blocks import REQUEST, REQUEST_SCHEMA, answers_of, in_blocks, packed, requests, unpacked
from crowd_analytics.llm.text import hashes_of, mix, prefix_hashes, utf8

LENGTH, ANCHOR = 50, 32
SLACK = LENGTH - ANCHOR  # how far a passage can start before its anchor
WIDTH = SLACK + LENGTH  # bytes around an anchor that its passages can cover
ANCHORS, PLACES = 0, 1
LAST = (1 << 63) - 1


def anchors_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all passages within the texts."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums, inverse = prefix_hashes(data)
    start = np.arange(len(data) - ANCHOR + 1)
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[:len(start)])
    # the position makes the first of equal hashes the least
    least = hashes >> np.uint64(32) << np.uint64(32) | start.astype(np.uint64)
    reach = 1
    while reach < SLACK + 1:
        step = min(reach, SLACK + 1 - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    whole = np.repeat(bounds[1:], np.diff(bounds))[:len(least)] - start[:len(least)] >= LENGTH
    # the anchor never moves back from one passage to the next
    place = (least[whole] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    place = place[np.diff(place, prepend=-1) > 0]
    return place, hashes[place]


class Suffixes:
    """Suffixes of a byte array, compared over their first ``LENGTH`` bytes at most."""

    def __init__(self, data: np.ndarray, start: np.ndarray, size: np.ndarray):
        self.data, self.start, self.size = data, start, size
        self.sums, self.inverse = prefix_hashes(data)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes suffixes a and b have in common, by binary search over prefix hashes."""
        low, high = np.zeros(len(a), np.int64), np.minimum(self.size[a], self.size[b])
        left, right = self.start[a], self.start[b]
        for _ in range(LENGTH.bit_length()):
            middle = (low + high + 1) >> 1
            same = ((self.sums[left + middle] - self.sums[left]) * self.inverse[left]
                    == (self.sums[right + middle] - self.sums[right]) * self.inverse[right])
            low, high = np.where(same, middle, low), np.where(same, high, np.maximum(middle - 1, low))
        return low

    def before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix a sorts before b; ``ties`` says so for equal ones."""
        n = self.common(a, b)
        ends_a, ends_b = n >= self.size[a], n >= self.size[b]
        next_a = self.data[np.minimum(self.start[a] + n, len(self.data) - 1)]
        next_b = self.data[np.minimum(self.start[b] + n, len(self.data) - 1)]
        return np.where(ends_a & ends_b, ties, np.where(ends_a | ends_b, ends_a, next_a < next_b))

    def order(self, group: np.ndarray) -> np.ndarray:
        """Mergesort within each group; all groups merge their runs at the same time."""
        order = np.argsort(group, kind="stable")
        _, first, size = np.unique(group[order], return_index=True, return_counts=True)
        first, size = np.repeat(first, size), np.repeat(size, size)
        width = 1
        while width < size.max(initial=0):
            active = np.flatnonzero(size > width)
            place = active - first[active]
            run = place // width
            other = (run ^ 1) * width
            low = np.zeros(len(active), np.int64)
            high = np.clip(size[active] - other, 0, width)
            # equal suffixes keep their order: those of the left run come first
            from_left = run % 2 == 1
            while (todo := np.flatnonzero(low < high)).size:
                middle = (low[todo] + high[todo]) >> 1
                rival = order[first[active[todo]] + other[todo] + middle]
                less = self.before(rival, order[active[todo]], from_left[todo])
                low[todo] = np.where(less, middle + 1, low[todo])
                high[todo] = np.where(less, high[todo], middle)
            merged = order.copy()
            merged[first[active] + run // 2 * 2 * width + place % width + low] = order[active]
            order, width = merged, width * 2
        return order

    def agreement(self, order: np.ndarray) -> np.ndarray:
        """Bytes that each suffix shares with the one before it in ``order``, checked byte by byte."""
        shared = np.zeros(len(order), np.int64)
        a, b = self.start[order[:-1]], self.start[order[1:]]
        most = np.minimum(self.size[order[:-1]], self.size[order[1:]])
        going = np.ones(len(a), bool)
        for k in range(LENGTH):
            going &= k < most
            going[going] = self.data[a[going] + k] == self.data[b[going] + k]
            shared[1:] += going
        return shared


def repeated(around: np.ndarray, before: np.ndarray, behind: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which passages around each anchor also lie in a text with a smaller ``owner``.

    ``around`` has a row of ``WIDTH`` bytes per place, with the anchor at ``SLACK``; ``before`` and
    ``behind`` say how many bytes of it belong to the text. Bit k of the result stands for the passage
    that starts k bytes before the anchor.
    """
    n = len(around)
    data = around.ravel()
    start = np.arange(n) * WIDTH + SLACK
    suffixes = Suffixes(data, start, behind)
    group = hashes_of(suffixes.sums, suffixes.inverse, start, start + ANCHOR)
    order = suffixes.order(group)
    shared = suffixes.agreement(order)
    found = np.zeros(n, np.uint32)
    for k in range(SLACK + 1):
        fits = (before[order] >= k) & (behind[order] >= LENGTH - k)
        alike = np.cumsum(shared < LENGTH - k)[fits]
        own = order[fits]
        left = hashes_of(suffixes.sums, suffixes.inverse, start[own] - k, start[own])
        if not len(own):
            continue
        passage = mix(left + alike.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))
        sort = np.argsort(passage)
        own, passage = own[sort], passage[sort]
        new = np.r_[True, passage[1:] != passage[:-1]]
        least = np.minimum.reduceat(owner[own], np.flatnonzero(new))[np.cumsum(new) - 1]
        found[own] |= (owner[own] > least).astype(np.uint32) << np.uint32(k)
    return found


def by_anchor(anchors: np.ndarray, usual: int = 1 << 14) -> list[np.ndarray]:
    """Rows in portions of about ``usual``, equal anchors together, so that little is sorted at a time."""
    quarters = np.ascontiguousarray(anchors).view(np.uint64)
    key = np.zeros(len(anchors), np.uint64)
    for k in range(quarters.shape[1]):
        key = mix(key * np.uint64(31) + quarters[:, k])
    portion = key % np.uint64(len(anchors) // usual + 1)
    order = np.argsort(portion, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(portion[order])) + 1)


class Block:
    """The texts of one block with their anchors; built alike in every step."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks().sort_by([("doc_id", "ascending")])
        self.ids = table.column("doc_id").fill_null(LAST).to_numpy()
        self.column = table.column("doc_id")
        self.data, self.bounds = utf8(table.column("text").combine_chunks())
        self.place, self.key = anchors_of(self.data, self.bounds)
        self.row = np.searchsorted(self.bounds, self.place, side="right") - 1

    def asked(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct anchors, in how many documents of the block they are (2: more than one), and each place's anchor."""
        distinct, first, anchor = np.unique(self.key, return_index=True, return_inverse=True)
        many = np.zeros(len(distinct), bool)
        many[anchor[self.ids[self.row] != self.ids[self.row[first]][anchor]]] = True
        return distinct, many.astype(np.uint8) + np.uint8(1), anchor

    def places(self, shared: np.ndarray):
        """Shared places: their indices, the first with each surrounding, and each one's surrounding in bucket order."""
        _, _, anchor = self.asked()
        own = np.flatnonzero(shared[anchor])
        at, row = self.place[own], self.row[own]
        before = np.minimum(at - self.bounds[row], SLACK)
        behind = np.minimum(self.bounds[row + 1] - at, LENGTH)
        sums = prefix_hashes(self.data)
        whole = hashes_of(*sums, at - before, at + behind) + before.astype(np.uint64)
        # anchors first, so that distinct surroundings come in order of their buckets
        order = np.lexsort((self.ids[row], whole, self.key[own]))
        new = np.r_[True, (whole[order][1:] != whole[order][:-1])
                    | (self.key[own][order][1:] != self.key[own][order][:-1])][:len(own)]
        kind = np.empty(len(own), np.int64)
        kind[order] = np.cumsum(new) - 1
        return own, order[new], kind, before, behind


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte that lies in a 50-byte passage which a document with a smaller doc_id holds too.

    Texts (columns doc_id, text) are UTF-8 bytes; null is empty. Passages are judged on the input, may
    overlap, and never cross documents. Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and
    kept (the other bytes). A null doc_id counts as greatest; rows that share a doc_id do not shorten each other.
    """
    docs, blocks = in_blocks(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")), 2 << 20)
    # enough bits to tell the anchors of a bucket apart; a mistaken one is found out when suffixes are sorted
    shift = np.uint64(32 - min(blocks.bit_length() - 1, 31))

    def ask_anchors(table: pa.Table) -> pa.Table:
        distinct, many, _ = Block(table).asked()
        rows = requests(table.column("block")[0].as_py(), ANCHORS, distinct, many, blocks, (distinct >> shift).astype(np.uint32))
        return pa.Table.from_pylist(list(rows), REQUEST_SCHEMA)

    def count_anchors(table: pa.Table) -> pa.Table:
        keys, many = table.column("keys").to_pylist(), table.column("values").to_pylist()
        distinct, place = np.unique(np.frombuffer(b"".join(keys), np.uint32), return_inverse=True)
        total = np.bincount(place, np.frombuffer(b"".join(many), np.uint8), minlength=len(distinct))
        return answered(table, (total > 1).astype(np.uint8)[place], [len(k) // 4 for k in keys])

    def ask_places(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return REQUEST_SCHEMA.empty_table()
        block = Block(texts)
        own, first, _, before, behind = block.places(answers_of(answers, ANCHORS, np.uint8) > 0)
        at = block.place[own[first]]
        around = np.r_[np.zeros(SLACK, np.uint8), block.data, np.zeros(LENGTH, np.uint8)][at[:, None] + np.arange(WIDTH)]
        around[:, :SLACK][np.arange(SLACK) < SLACK - before[first][:, None]] = 0
        around[:, SLACK:][np.arange(LENGTH) >= behind[first][:, None]] = 0
        sent = np.hstack([around, before[first][:, None].astype(np.uint8), behind[first][:, None].astype(np.uint8)])
        rows = requests(texts.column("block")[0].as_py(), PLACES, block.key[own[first]], block.ids[block.row[own[first]]],
                        blocks, sent)
        return pa.Table.from_pylist([row | {"keys": packed(row["keys"]), "values": packed(row["values"])} for row in rows],
                                    REQUEST_SCHEMA)

    def compare_places(table: pa.Table) -> pa.Table:
        keys, owner = ([unpacked(v) for v in table.column(c).to_pylist()] for c in ("keys", "values"))
        sent = np.frombuffer(b"".join(keys), np.uint8).reshape(-1, WIDTH + 2)
        owner = np.frombuffer(b"".join(owner), np.int64)
        found = np.zeros(len(sent), np.uint32)
        for own in by_anchor(sent[:, SLACK:SLACK + ANCHOR]):
            part = sent[own]
            found[own] = repeated(np.ascontiguousarray(part[:, :WIDTH]), part[:, WIDTH].astype(np.int64),
                                  part[:, WIDTH + 1].astype(np.int64), owner[own])
        return answered(table, found, [len(k) // (WIDTH + 2) for k in keys])

    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return RESULT.empty_table()
        block = Block(texts)
        own, first, kind, before, behind = block.places(answers_of(answers, ANCHORS, np.uint8) > 0)
        found = answers_of(answers, PLACES, np.uint32)[kind]
        # a place whose surroundings a smaller document of the block has too is repeated as a whole
        ids = block.ids[block.row[own]]
        found = np.where(ids > ids[first][kind], np.uint32(0xFFFFFFFF), found)
        at = block.place[own]
        start = np.concatenate([at[(found >> np.uint32(k) & np.uint32(1) > 0) & (before >= k) & (behind >= LENGTH - k)] - k
                                for k in range(SLACK + 1)])
        size = len(block.data) + 1
        gone = np.cumsum(np.bincount(start, minlength=size) - np.bincount(start + LENGTH, minlength=size))[:-1] > 0
        return pa.Table.from_arrays([block.column, *without(block.data, block.bounds, gone)], schema=RESULT)

    answer = "kind int, bucket long, block long, values binary"
    texts = docs.groupBy("block")
    anchors = texts.applyInArrow(ask_anchors, REQUEST).groupBy("bucket").applyInArrow(count_anchors, answer)
    places = texts.cogroup(anchors.groupBy("block")).applyInArrow(ask_places, REQUEST).groupBy("bucket").applyInArrow(
        compare_places, answer)
    return texts.cogroup(anchors.union(places).groupBy("block")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                    ("n_spans", pa.int64()), ("kept", pa.binary())])


def without(data: np.ndarray, bounds: np.ndarray, gone: np.ndarray) -> list[pa.Array]:
    """Per text: its bytes, how many are ``gone``, in how many runs, and the others."""
    opens = gone & ~np.r_[False, gone[:-1]][:len(gone)]
    first = bounds[:-1][np.diff(bounds) > 0]
    opens[first] = gone[first]
    removed, spans = (np.diff(np.r_[0, np.cumsum(flags)][bounds]) for flags in (gone, opens))
    ends = bounds - np.r_[0, np.cumsum(gone)][bounds]
    kept = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data[~gone])])
    return [pa.array(np.diff(bounds)), pa.array(removed), pa.array(spans), kept.cast(pa.binary())]


def answered(table: pa.Table, values: np.ndarray, sizes: list[int]) -> pa.Table:
    """The requests of ``table`` with their share of ``values`` as answer."""
    parts = np.split(values, np.cumsum(sizes)[:-1])
    return table.select(["kind", "bucket", "block"]).append_column("values", pa.array([p.tobytes() for p in parts], pa.binary()))
