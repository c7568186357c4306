"""Copies, near copies, repeated passages and fingerprints against brute force."""

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from crowd_analytics.llm import chunking, exact, neardup, repeats
from crowd_analytics.llm.text import portions
from tests.llm.samples import by_id, documents, sentence

OPERATORS = [exact.exact_duplicates, neardup.near_duplicates, repeats.remove_repeats, chunking.compare_with_edits]


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_table(spark, operator):
    assert operator(documents(spark, [])).count() == 0


@pytest.mark.parametrize("primes", [exact.PRIMES, (5, 7)])
def test_exact_duplicates_even_if_fingerprints_collide(spark, primes):
    docs = documents(spark)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    solid = {i: re.sub(r"[\x20\x09-\x0D]", "", t) for i, t in texts.items()}
    for i, row in by_id(exact.exact_duplicates(docs, primes).collect()).items():
        group = [j for j in texts if solid[j] == solid[i]]
        keep = min(group, key=lambda j: (-len(texts[j]), j if j is not None else 1 << 63))
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(group), i == keep)
        assert row.text_sha256 == hashlib.sha256(solid[i].encode()).hexdigest()


def test_fingerprints_combine():
    whole = exact.Fingerprint(exact.PRIMES[0])
    data = exact.np.arange(1000, dtype=exact.np.uint8)
    assert whole.join(whole.of(data[:300]), whole.of(data[300:]), 700) == whole.of(data)


def linked_groups(docs) -> tuple[dict, dict]:
    """Shingle sets and smallest reachable ids by comparing every pair."""
    sets = {}
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets[r.doc_id] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    ids = sorted(i for i in sets if i is not None)
    links = [(i, j) for i in ids for j in ids if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    reach, before = {i: i for i in sets}, None
    while before != reach:
        before = dict(reach)
        for i, j in links:
            reach[i] = reach[j] = min(reach[i], reach[j])
    return sets, reach


def test_near_duplicates(spark):
    docs = documents(spark)
    sets, reach = linked_groups(docs)
    rows = by_id(neardup.near_duplicates(docs).collect())
    assert {i: r.component_id for i, r in rows.items()} == reach
    assert all(rows[i].n_shingles == len(sets[i]) for i in sets)


@pytest.mark.parametrize("small", [2, 64])
def test_large_groups_of_loose_copies(spark, monkeypatch, small):
    """Copies of a text that is gone: most are too far from each other, some are linked in pairs and chains."""
    monkeypatch.setattr(neardup, "SMALL_BUCKET", small)
    draw = random.Random(5)
    base, rows = sentence(draw, 300).split(), []
    for k in range(150):
        words = list(rows[draw.randrange(len(rows))].split()) if k % 4 == 3 else list(base)
        for _ in range(draw.randint(3, 5)):
            words[draw.randrange(len(words))] = f"edit{draw.randrange(10**9)}"
        rows.append(" ".join(words[draw.randint(0, 9):]))
    docs = documents(spark, rows)
    _, reach = linked_groups(docs)
    assert 10 < len(set(reach.values())) < 140
    assert {r.doc_id: r.component_id for r in neardup.near_duplicates(docs).collect()} == reach


def test_near_copies_move_the_texts_once(spark, monkeypatch):
    """Whatever is compared later uses the shingle sets of the first comparison, and clear ids need no join."""
    draw, plans, read = random.Random(11), [], neardup.full_sets

    def full_sets(texts):
        plans.append(texts._jdf.queryExecution().optimizedPlan().toString())
        return read(texts)

    monkeypatch.setattr(neardup, "full_sets", full_sets)
    texts = [sentence(draw, 60) for _ in range(3)]
    docs = spark.createDataFrame(list(enumerate([*texts, f"{texts[0]} more"])), "doc_id long, text string")
    assert sorted(r.doc_id for r in neardup.keep_one_of_each(docs).collect()) == [0, 1, 2]
    assert [plan.count("Join ") for plan in plans] == [1]


def test_kept_rows_keep_their_columns(spark):
    docs = documents(spark)
    for stage in (exact.keep_first_copies, neardup.keep_one_of_each):
        assert stage(docs).schema == docs.schema


def test_rows_that_share_an_id_or_have_none_are_judged_one_by_one(spark):
    draw = random.Random(7)
    one, two, three = (sentence(draw, 60) for _ in range(3))
    rows = [(1, one), (None, one), (None, two), (None, two), (None, three), (5, "twice"), (5, "twice"), (5, "other"), (6, "other")]
    left = exact.keep_first_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = sorted([one, two, three, "twice", "other"])
    assert sorted(r.text for r in left.collect()) == texts
    near = [(1, one), (None, f"{one} more"), (None, two), (None, f"{two} more"), (7, f"{one} again"), (7, three)]
    left = neardup.keep_one_of_each(spark.createDataFrame(near, "doc_id long, text string")).collect()
    assert len(left) == 3 and {one, three} < {r.text for r in left}


def test_repeated_passages(spark):
    docs = documents(spark)
    rows = by_id(repeats.remove_repeats(docs).collect())
    seen = set()
    for r in sorted(docs.collect(), key=lambda r: 1 << 63 if r.doc_id is None else r.doc_id):
        data = (r.text or "").encode()
        gone = set()
        passages = [data[k:k + 50] for k in range(len(data) - 49)]
        for k, passage in enumerate(passages):
            if passage in seen:
                gone.update(range(k, k + 50))
        seen.update(passages)
        row = rows[r.doc_id]
        assert bytes(row.kept) == bytes(b for k, b in enumerate(data) if k not in gone)
        assert (row.n_bytes, row.n_removed) == (len(data), len(gone))
        assert row.n_spans == sum(k - 1 not in gone for k in gone)


def test_fingerprints_survive_edits(spark):
    docs = documents(spark)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    order = sorted(texts, key=lambda i: -1 if i is None else i, reverse=True)
    rows = by_id(chunking.compare_with_edits(docs).collect())
    for i, j in zip(order, order[1:] + order[:1]):
        third = len(texts[i]) // 3
        edited = texts[i][:len(texts[i]) - third] + texts[j][:third]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].near_edited > 0.5 or len(texts[i]) < 300
        assert rows[i].near_next == chunking.likeness(*chunking.fingerprints([texts[i].encode(), texts[j].encode()]))


def test_runs_of_removed_bytes_end_with_their_text():
    data = np.frombuffer(b"abcdefgh", np.uint8)
    gone = np.array([0, 1, 1, 1, 1, 0, 1, 0], bool)
    found = repeats.without(data, np.array([0, 3, 3, 8]), gone)
    assert [a.to_pylist() for a in found] == [[3, 0, 5], [2, 0, 3], [1, 0, 2], [b"a", b"", b"fh"]]


def test_memory_of_shingles_does_not_follow_the_batch():
    batch = pa.record_batch([pa.array(["a few short words that come again " * 30] * 8000)], ["text"])
    tracemalloc.start()
    try:
        sizes = [len(neardup.shingle_sets(data, bounds)[1]) - 1 for _, data, bounds in portions([batch])]
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(sizes) == 8000 and most < 50e6
