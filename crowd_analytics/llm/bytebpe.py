"""Byte-level BPE in Spark SQL: ranked merges folded over the bytes of a word, with the ranks as a literal.

A word starts as the ids of its bytes. Each step of the fold joins the neighbours whose union has the
lowest rank, until no union has one. The literal says which id two neighbouring ids make up, so a step
looks up only the two pairs that the last merge made new. Distinct words that are frequent are encoded
once, decoded once, and become a literal too if that gives the word again; all other words are encoded where they stand, so the ids never
depend on which words were frequent. Decoding concatenates the pieces of the ids.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Contractions, letters, digits, other characters and white space; (?U) gives \s its Unicode meaning.
WORDS = (r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NONE = (1 << 20) - 1  # greater than every id
SLOTS = 65_521  # a prime, so that remainders spread the keys


def read_ranks(path: str) -> dict[str, int]:
    """Pieces (in hexadecimal) with their ranks, from a file of lines ``base64 rank``."""
    lines = (line.split() for line in Path(path).read_text().splitlines() if line)
    return {base64.b64decode(piece).hex(): int(rank) for piece, rank in lines}


def table(entries: dict, kind: str, slot_of: Callable[[object], int]) -> Column:
    """A literal map of type ``kind``, spread over slots since Spark searches a map from its start."""
    slots: list[dict] = [{} for _ in range(SLOTS)]
    for key, value in entries.items():
        slots[slot_of(key) % SLOTS][key] = value
    return F.from_json(F.lit(json.dumps(slots)), f"array<map<string,{kind.split(',', 1)[1]}>>").cast(f"array<map<{kind}>>")


def find(literal: Column, key: Column, slot: Column) -> Column:
    return F.try_element_at(F.get(literal, (slot % SLOTS).cast("int")), key)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def unions_of(ranks: dict[str, int]) -> Column:
    """Literal: the id that two neighbouring ids make up, for every way to cut a piece in two."""
    cuts = {ranks[piece[:at]] << 32 | ranks[piece[at:]]: rank for piece, rank in ranks.items()
            for at in range(2, len(piece), 2) if piece[:at] in ranks and piece[at:] in ranks}
    return table(cuts, "bigint,int", int)


def byte_ids(ranks: dict[str, int]) -> Column:
    """Literal: the id of every single byte."""
    return F.from_json(F.lit(json.dumps([ranks[f"{byte:02x}"] for byte in range(256)])), "array<int>")


def word_ids(word: Column, unions: Column, singles: Column) -> Column:
    """The ids of a word after all merges. The large literal of unions stands in the plan once."""
    return let(unions, lambda once: merged(word, once, singles))


def merged(word: Column, unions: Column, singles: Column) -> Column:
    """The fold behind ``word_ids``.

    A neighbour is one whole number: the id it makes up with the next one (``NONE`` if there is none), where it
    starts in the word, and its own id. The smallest number is then the leftmost of the best pairs. Starts
    have 23 bits, enough for words of 8 MB.
    """
    def union(left: Column, right: Column) -> Column:
        found = let(left * (1 << 32) + right, lambda pair: find(unions, pair, pair))
        return F.shiftleft(F.coalesce(found, F.lit(NONE)).cast("bigint"), 43)

    def own_id(neighbour: Column) -> Column:
        return neighbour.bitwiseAND(F.lit(NONE))

    def merge(s: Column, best: Column, at: Column) -> Column:
        made = F.shiftright(best, 43)
        joint = best.bitwiseAND(F.lit((1 << 43) - 1 - NONE)) + made + union(made, own_id(F.get(s, at + 1)))
        renewed = F.transform(s, lambda n, k: F.when(k == at - 1, joint).when(
            k == at - 2, n.bitwiseAND(F.lit((1 << 43) - 1)) + union(own_id(n), made)).otherwise(n))
        return F.array_remove(renewed, F.get(s, at))  # starts differ, so this removes one neighbour

    def step(s: Column, _: Column) -> Column:
        return let(F.array_min(s), lambda best: F.when(best >= NONE << 43, s).otherwise(
            let(F.array_position(s, best).cast("int"), lambda at: merge(s, best, at))))

    # Latin-1 has one character for each byte. The number in front gives the first id a neighbour.
    letters = F.split(F.decode(word.cast("binary"), "ISO-8859-1"), "")
    first = F.array(F.lit((NONE << 43) + NONE))
    return let(F.transform(letters, lambda c: F.get(singles, F.ascii(c)).cast("bigint")), lambda ids: F.aggregate(
        ids, F.concat(first, F.transform(ids, lambda i, at: union(i, F.get(ids, at + 1)) + F.shiftleft(at.cast("bigint"), 20) + i)),
        step, lambda s: F.transform(F.slice(s, F.lit(2), F.size(s)), lambda n: own_id(n).cast("int"))))


def by_id(values: dict[int, str]) -> Column:
    """A literal array with the text of each id at its place."""
    return F.from_json(F.lit(json.dumps([values.get(k, "") for k in range(max(values) + 1)])), "array<string>")


def joined(ids: Column, texts: Column) -> Column:
    return F.array_join(F.transform(ids, lambda i: F.get(texts, i)), "")


def decode(ids: Column, ranks: dict[str, int]) -> Column:
    """The bytes that the ids stand for."""
    return F.unhex(joined(ids, by_id({rank: piece for piece, rank in ranks.items()})))


class WordCoder:
    """Encodes a word, its ids written in hexadecimal, and decodes them again."""

    def __init__(self, ranks: dict[str, int]):
        self.unions, self.singles = unions_of(ranks), byte_ids(ranks)
        self.numbers = by_id({rank: rank.to_bytes(4, "little").hex() for rank in ranks.values()})
        self.pieces = by_id({rank: piece for piece, rank in ranks.items()})

    def code(self, word: Column) -> Column:
        return let(word_ids(word, self.unions, self.singles), lambda ids: F.struct(
            joined(ids, self.numbers).alias("ids"), F.unhex(joined(ids, self.pieces)).cast("string").alias("decoded")))


def frequent_words(docs: DataFrame, coder: WordCoder, sample: int = 20_000, most: int = 1 << 17) -> dict[str, str]:
    """The ids of the ``most`` frequent words in about ``sample`` documents; they only save work.

    Spark writes literals out whenever a plan starts or changes, and keeps that text in the driver. So words are
    counted in a plan without them, and encoded in one that has a single stage.
    """
    share = sample / max(docs.count(), 1)
    drawn = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000 < share)
    words = drawn.select(F.explode(F.regexp_extract_all("text", F.lit(WORDS), F.lit(0))).alias("word"))
    top = words.groupBy("word").count().filter("count > 1").orderBy(F.desc("count"), "word").limit(most).select("word").toArrow()
    rows = [(word,) for word in top["word"].to_pylist()]
    coded = docs.sparkSession.createDataFrame(rows, "word string").select("word", coder.code(F.col("word")).alias("code")).toArrow()
    ids, decoded = coded["code"].combine_chunks().flatten()
    return {word: i for word, i, again in zip(*(c.to_pylist() for c in (coded["word"], ids, decoded))) if again == word}


def encode_documents(docs: DataFrame, ranks: dict[str, int]) -> DataFrame:
    """doc_id, ids and decoded: the token ids of every whole text, and the bytes they stand for.

    The ids are little-endian 32-bit numbers, one behind the other. Null text has none.
    """
    coder = WordCoder(ranks)
    known = table(frequent_words(docs, coder), "string,string", lambda word: zlib.crc32(word.encode()))
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORDS), F.lit(0))
    codes = F.transform(words, lambda word: let(find(known, word, F.crc32(word.cast("binary"))), lambda ids: F.when(
        ids.isNotNull(), F.struct(ids.alias("ids"), word.alias("decoded"))).otherwise(coder.code(word))))
    both = let(codes, lambda c: F.struct(F.unhex(F.array_join(c["ids"], "")).alias("ids"),
                                         F.array_join(c["decoded"], "").cast("binary").alias("decoded")))
    return docs.select(F.col("doc_id").cast("long"), both.alias("both")).select("doc_id", "both.*")
