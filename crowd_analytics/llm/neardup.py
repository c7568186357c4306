"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is the set of its five-word shingles. Its signature holds one short code per random order of
the shingles; codes of two documents agree about as often as their sets overlap. The signature is split
into chunks. If two signatures differ in fewer than ``chunks * (errors + 1)`` codes, some chunk has at
most ``errors`` differences, so both documents share a key that leaves those codes out. All pairs within
that distance therefore meet, and every link is confirmed on the full shingle sets.

Documents with equal sets are one node. In a bucket all nodes are first compared with the most typical one, its
hub; only nodes that this leaves in different components are then compared with each other. In a large bucket
they must also share some rare shingle that sets both apart from the hub, since two sets that are far from
the hub can only be close to each other if they differ from it alike. A bucket of thousands of copies thus
costs thousands of comparisons, not millions, and no link between components is lost.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowd_analytics.llm.text import LOWER, mix, portions, word_hashes, words_of
from crowd_analytics.operators.graph import connected_labels
from crowd_analytics.session import ensure_checkpoint_dir

SHINGLE = 5
# Two sets that overlap by 85% miss each other with a chance of 2 in a million.
CHUNKS, CODES_PER_CHUNK, ERRORS = 6, 4, 1
# One bit of each of 256 codes confirms that two signatures are close before texts are compared.
BITS = 256
# Up to this many nodes, all pairs of a bucket are fewer than the shingles it would take to avoid them.
SMALL_BUCKET = 64


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, ordered by text, and the bounds of each text's set.

    A text of one to four words has its whole word sequence as its only shingle.
    """
    data = LOWER[data]
    starts, ends, row = words_of(data, bounds)
    word = word_hashes(data, starts, ends)
    n = np.bincount(row, minlength=len(bounds) - 1)
    first = np.cumsum(n) - n
    shingle = np.zeros(max(len(word) - SHINGLE + 1, 0), np.uint64)
    for k in range(SHINGLE):
        shingle = mix(shingle * np.uint64(31) + word[k:k + len(shingle)])
    whole = np.flatnonzero(row[:len(shingle)] == row[SHINGLE - 1:])
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    few = np.zeros(len(short), np.uint64)
    for k in range(SHINGLE - 1):
        longer = n[short] > k
        few[longer] = mix(few[longer] * np.uint64(37) + word[first[short[longer]] + k])
    value = np.r_[shingle[whole], few]
    owner = np.r_[row[whole], short]
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.r_[True, (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])][:len(value)]
    return value[new], np.searchsorted(owner[new], np.arange(len(bounds)))


def signatures(shingles: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """One row per non-empty set: its least shingle in each of ``BITS`` random orders."""
    first = cuts[:-1][np.diff(cuts) > 0]
    if not len(first):
        return np.zeros((0, BITS), np.uint64)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    draw = np.random.default_rng(7).integers(0, 1 << 32, (BITS, 2)).astype(np.uint32)
    return np.stack([np.minimum.reduceat((short ^ a) * (b | np.uint32(1)), first) for a, b in draw], 1).astype(np.uint64)


def bucket_keys(minima: np.ndarray) -> np.ndarray:
    """For every chunk of a signature, one key for each way to leave ``ERRORS`` of its codes out."""
    codes = mix(minima[:, :CHUNKS * CODES_PER_CHUNK]) & np.uint64(0xFFFF)
    keys = []
    for chunk in range(CHUNKS):
        own = range(chunk * CODES_PER_CHUNK, (chunk + 1) * CODES_PER_CHUNK)
        for kept in combinations(own, CODES_PER_CHUNK - ERRORS):
            key = np.full(len(codes), len(keys), np.uint64)
            for slot in kept:
                key = key << np.uint64(16) | codes[:, slot]
            keys.append(key)
    return np.stack(keys, 1).view(np.int64)


def packed(minima: np.ndarray) -> np.ndarray:
    """One bit of each minimum, 64 to a number."""
    return np.packbits((mix(minima) >> np.uint64(40)).astype(np.uint8) & 1, axis=1).view(np.int64)


def distance(a: str, b: str) -> Column:
    """In how many bits two packed signatures differ."""
    return sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(BITS // 64)), F.lit(0))


def farthest(percent: int) -> int:
    """Five standard deviations above the bits in which sets with this overlap differ on average."""
    differ = (1 - percent / 100) / 2
    return int(BITS * differ + 5 * (BITS * differ * (1 - differ)) ** 0.5)


def sketch(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and the bucket keys of every document."""
    def run(batches):
        for rows, data, bounds in portions(batches):
            shingles, cuts = shingle_sets(data, bounds)
            size = np.diff(cuts)
            total = np.r_[np.uint64(0), np.cumsum(mix(shingles + np.uint64(1)))]
            minima = signatures(shingles, cuts)
            keys = bucket_keys(minima)
            ends = np.r_[0, np.cumsum((size > 0) * keys.shape[1])].astype(np.int32)
            yield pa.record_batch([
                rows.column("doc_id"), pa.array(size.astype(np.int64)),
                pa.array((total[cuts[1:]] - total[cuts[:-1]]).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel())),
                pa.ListArray.from_arrays(pa.array((ends // keys.shape[1] * (BITS // 64)).astype(np.int32)), pa.array(packed(minima).ravel()))],
                ["doc_id", "n_shingles", "set_key", "keys", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key long, keys array<long>, signature array<long>")


def full_sets(docs: DataFrame) -> DataFrame:
    """doc_id and the whole shingle set of every document."""
    def run(batches):
        for rows, data, bounds in portions(batches):
            shingles, cuts = shingle_sets(data, bounds)
            yield pa.record_batch([rows.column("doc_id"), pa.ListArray.from_arrays(
                pa.array(cuts.astype(np.int32)), pa.array(shingles.view(np.int64)))], ["node", "shingles"])

    return docs.mapInArrow(run, "node long, shingles array<long>")


def sets_of(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """node, shingles: the whole set of every document in ``nodes``."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(
        nodes, F.col("doc_id") == F.col("node"), "left_semi").dropDuplicates(["doc_id"])
    return full_sets(texts).checkpoint()


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets overlap by ``percent`` of their union."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return pairs.join(left, "a").join(right, "b").filter(100 * shared >= percent * union).select("a", "b")


def components(edges: DataFrame) -> DataFrame:
    """node, label: the smallest node that each linked node reaches."""
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).union(edges.select("b", "a")).distinct()
    both = both.checkpoint()
    return connected_labels(edges.sparkSession, both.select(F.col("src").alias("node")).distinct(), both)


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Groups of documents (columns doc_id, text) linked by near-equal texts.

    Two documents are linked if their shingle sets share at least ``percent`` percent of their union.
    Words are compared without regard to the case of A-Z. Returns one row per document: doc_id,
    n_shingles, component_id (the smallest doc_id it reaches by links), kept (doc_id = component_id).
    A text without words, or null, is linked with nothing, and so is a row without doc_id; rows
    repeated under one doc_id count as one document with the text that has most shingles.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = sketch(docs).checkpoint()
    alike = ["set_key", "n_shingles"]
    nodes = rows.filter("n_shingles > 0 and doc_id is not null").groupBy(alike).agg(
        F.min("doc_id").alias("node"), F.max("keys").alias("keys"), F.max("signature").alias("signature"))
    places = nodes.select("node", F.col("n_shingles").alias("n"), F.explode("keys").alias("key"))
    fits = within(F.col("n"), F.col("hub_n"), percent)
    sizes = places.groupBy("key").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    shared = places.join(sizes, "key").checkpoint()
    # the text that others were copied from shares most keys with them, so it links most of a bucket at once
    weight = shared.groupBy("node").agg(F.sum("members").alias("weight"))
    hubs = shared.join(weight, "node").groupBy("key").agg(
        F.max(F.struct("weight", (-F.col("node")).alias("order"), "n")).alias("hub"))
    met = shared.join(hubs, "key").select(
        "key", "node", "n", (-F.col("hub.order")).alias("hub"), F.col("hub.n").alias("hub_n"), "hub.weight", "members").checkpoint()
    first = met.filter((F.col("node") != F.col("hub")) & fits).select(
        F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b"))
    # texts are moved once, for all comparisons that follow
    sets = sets_of(met.select("node").distinct(), docs)
    edges = confirmed(first.distinct(), sets, percent).checkpoint()
    labels = components(edges)
    mixed = in_mixed_buckets(met.filter("members > 2"), labels).checkpoint()
    small = across(mixed.filter(F.col("members") <= SMALL_BUCKET), nodes.select("node", "signature"), percent)
    large = apart_alike(with_origins(mixed.filter(F.col("members") > SMALL_BUCKET), met), sets, percent)
    edges = edges.union(confirmed(small.union(large).distinct().checkpoint(), sets, percent))
    labels = components(edges)
    same_set = rows.join(nodes.select("node", *alike), alike, "left").select(
        "doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node"))
    found = same_set.join(labels, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "node")).alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def within(n: Column, m: Column, percent: int) -> Column:
    """Whether sets of these sizes can overlap enough."""
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def in_mixed_buckets(met: DataFrame, labels: DataFrame) -> DataFrame:
    """The nodes, but for hubs, of buckets that hold several components, with their own (label) and the largest (main)."""
    placed = met.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    per_label = placed.groupBy("key", "label").agg(F.count(F.lit(1)).alias("size"))
    mixed = per_label.groupBy("key").agg(
        F.max(F.struct("size", "label")).alias("main"), F.count(F.lit(1)).alias("labels")).filter("labels > 1")
    return placed.filter("node != hub").join(mixed.select("key", F.col("main.label").alias("main")), "key")


def across(mixed: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Pairs within the signature distance that share a bucket but not a component.

    Each smaller component's nodes meet all others, so a bucket that is mostly one component stays cheap.
    """
    rest = mixed.join(signed, "node")
    minor = rest.filter("label != main").select("key", F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("label").alias("label_a"),
                                                F.col("signature").alias("signature_a"))
    other = rest.select("key", F.col("node").alias("b"), "n", "label", "main", "signature")
    different = (F.col("label_a") != F.col("label")) & ((F.col("label") == F.col("main")) | (F.col("a") < F.col("b")))
    near = distance("signature_a", "signature") <= farthest(percent)
    pairs = minor.join(other, "key").filter(different & within(F.col("n_a"), F.col("n"), percent) & near)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def with_origins(mixed: DataFrame, met: DataFrame) -> DataFrame:
    """node, origin, label: one text for each bucket to compare its nodes with, the same for most buckets of a group.

    It is the heaviest hub that the bucket's own hub meets in any bucket, and the heaviest which that one meets.
    """
    above = met.groupBy("node").agg(F.max(F.struct("weight", (-F.col("hub")).alias("order"))).alias("top")).select(
        F.col("node").alias("hub"), (-F.col("top.order")).alias("next")).checkpoint()
    twice = above.join(above.select(F.col("hub").alias("next"), F.col("next").alias("origin")), "next").select("hub", "origin")
    return mixed.join(twice, "hub").select("node", "origin", "label").distinct()


def apart_alike(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs with one origin but different components that differ from the origin alike, as all linked pairs do.

    Sets of n and m shingles are linked if at most ``slack * (n + m)`` shingles are in only one of them. Let
    a and b differ from the origin in d_a and d_b shingles. Then a and b differ in d_a + d_b less twice the
    differences they share, so a link takes ``(d_a + d_b - slack * (n + m)) / 2`` shared ones. Nodes that are
    linked with the origin are paired with it; of any other pair at least one is not, which makes that more
    than zero. With the rarest differences first, the first shared one must come early enough in both lists to
    leave room for the others.
    """
    slack = (100 - percent) / (100 + percent)
    known = placed.filter("node != origin").join(sets.withColumnRenamed("shingles", "own"), "node").join(
        sets.select(F.col("node").alias("origin"), F.col("shingles").alias("typical")), "origin")
    differences = F.concat(F.array_except("own", "typical"), F.array_except("typical", "own"))
    apart = known.select("origin", "node", "label", F.size("own").alias("n"), F.size("typical").alias("m"), differences.alias("items"))
    apart = apart.withColumn("d", F.size("items")).withColumn("far", F.col("d") > slack * (F.col("n") + F.col("m"))).checkpoint()
    single = apart.withColumn("item", F.explode("items")).drop("items").checkpoint()
    often = single.groupBy("origin", "item").agg(F.count(F.lit(1)).alias("often")).filter("often > 1")
    own = Window.partitionBy("origin", "node")
    # differences that no other node has come first and need no row
    rank = F.col("d") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("often", "item"))
    ranked = single.join(often, ["origin", "item"]).withColumn("rank", rank).checkpoint()
    early = ranked.filter(F.col("rank") <= (F.col("d") + slack * (F.col("n") - F.col("m"))) / 2 + 1.001)
    a, b = early.alias("a"), ranked.filter("far").alias("b")
    room = (F.col("a.d") + F.col("b.d") - slack * (F.col("a.n") + F.col("b.n"))) / 2 - 1.001
    pairs = a.join(b, (F.col("a.origin") == F.col("b.origin")) & (F.col("a.item") == F.col("b.item"))
                   & (F.col("a.label") != F.col("b.label")) & within(F.col("a.n"), F.col("b.n"), percent)
                   & (F.col("a.rank") <= F.col("a.d") - room) & (F.col("b.rank") <= F.col("b.d") - room))
    pairs = pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).union(
        apart.filter("not far").select("node", "origin"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def keep_one_of_each(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The rows of ``docs``, all columns, with one document left of each group of near-duplicates.

    Rows without doc_id, and different texts under one doc_id, are documents of their own. They take part
    under a number made from id and text, which ranks them behind other documents.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    own_id = F.col("doc_id").cast("long")
    digest = F.xxhash64("doc_id", "text")
    unclear = docs.select(own_id.alias("_id"), digest.alias("_digest")).groupBy("_id").agg(
        F.min("_digest").alias("low"), F.max("_digest").alias("high")).filter("low < high").select("_id").checkpoint()
    # usually no id is unclear, and the texts need not move to be numbered
    marked = docs.withColumn("_id", F.lit(None)) if unclear.isEmpty() else docs.join(unclear, own_id == F.col("_id"), "left")
    number = F.when(F.col("_id").isNotNull() | own_id.isNull(), F.shiftrightunsigned(digest, 2) + F.lit(1 << 62)).otherwise(own_id)
    numbered = marked.withColumn("_number", number).drop("_id")
    found = near_duplicates(numbered.select(F.col("_number").alias("doc_id"), "text"), percent)
    gone = found.filter(~F.col("kept")).select(F.col("doc_id").alias("_gone"))
    return numbered.join(gone, F.col("_number") == F.col("_gone"), "left_anti").select(*docs.columns)
