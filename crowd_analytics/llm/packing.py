"""Training sequences without padding: documents cut into pieces whose lengths are powers of two.

A document of n tokens is cut by the binary digits of n, largest piece first. Each piece is a sequence
of its own, so no sequence crosses documents. Pieces of equal length form a bucket with a range of
sequence numbers of its own, from which batches of one shape are drawn.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crowd_analytics.llm.text import LOWER, portions, word_hashes, words_of


# ASCII punctuation but the apostrophe, which may belong to an abbreviation.
PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'))
LETTERS = np.isin(np.arange(256), list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))


def stems_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut off the punctuation at the end of words that end in a digit or a letter of Western Europe."""
    last = np.maximum.accumulate(np.where(PUNCTUATION[data], -1, np.arange(len(data))))[ends - 1] if len(data) else ends
    before, letter = data[np.maximum(last - 1, 0)], data[last]
    plain = LETTERS[letter] | (before == 0xC3) & (letter != 0x97) & (letter != 0xB7)
    cut = np.flatnonzero((last >= starts) & (last < ends - 1) & plain)
    at = last[cut] + 1
    return np.insert(starts, cut + 1, at), np.insert(ends, cut, at), np.insert(row, cut, row[cut])


class WordCoder:
    """Encodes texts word by word and remembers the ids of up to ``most`` words, in arrays of fixed size.

    The tokenizer must not join words across white space. If it ignores case and always parts letters from
    punctuation, words that differ in these only are encoded once. Words are found by their hash in a
    table with open addresses; once the arrays are full, the coder starts over.
    """

    def __init__(self, tokenizer: Tokenizer, end: int, most: int = 1 << 20):
        self.tokenizer, self.end = tokenizer, end
        self.table = np.empty(2 * most, np.int32)
        self.keys, self.begin = np.empty(most, np.uint64), np.zeros(most + 1, np.uint32)
        self.ids = np.empty(4 * most, np.uint32)
        whole, letters, point = (tokenizer.encode(t, add_special_tokens=False).ids for t in ("Ab9\u00e9.", "ab9\u00e9", "."))
        self.by_stem = whole == letters + point
        self.forget()

    def forget(self) -> None:
        """Start over with the end of a text as word 0."""
        self.table.fill(-1)
        self.known, self.begin[1], self.ids[0], self.keys[0] = 1, 1, self.end, 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each word, or -1."""
        found, todo, step = np.full(len(keys), -1, np.int32), np.arange(len(keys)), 0
        while len(todo):
            there = self.table[(keys[todo] + np.uint64(step)) % np.uint64(len(self.table))]
            same = (there >= 0) & (self.keys[there] == keys[todo])
            found[todo[same]] = there[same]
            todo, step = todo[(there >= 0) & ~same], step + 1
        return found

    def learn(self, keys: np.ndarray, words: list[str]) -> bool:
        """Remember new words; False if there is no room."""
        # words of plain letters need no preparation, which is most of the work
        plain = [self.by_stem and w.isascii() and w.isalpha() for w in words]
        rest = iter(self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        split = self.tokenizer.model.tokenize
        coded = [[t.id for t in split(w)] if p else next(rest).ids for w, p in zip(words, plain)]
        ends = self.begin[self.known] + np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)))
        if self.known + len(keys) >= len(self.keys) or ends[-1] > len(self.ids):
            return False
        new = np.arange(self.known, self.known + len(keys), dtype=np.int32)
        self.ids[self.begin[self.known]:ends[-1]] = np.fromiter(chain.from_iterable(coded), np.uint32)
        self.begin[new + 1], self.keys[new] = ends, keys
        self.known += len(keys)
        step = 0
        while len(new):
            place = (self.keys[new] + np.uint64(step)) % np.uint64(len(self.table))
            free = self.table[place] < 0
            self.table[place[free]] = new[free]
            new, step = new[self.table[place] != new], step + 1
        return True

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each text followed by the end, laid end to end, and their bounds."""
        starts, ends, row = words_of(data, bounds)
        if self.by_stem:
            data = LOWER[data]
            starts, ends, row = stems_of(data, starts, ends, row)
        keys, first, word = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        found = self.find(keys)
        new = np.flatnonzero(found < 0)
        if len(new):
            whole = data.tobytes()
            words = [whole[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            if not self.learn(keys[new], words):
                self.forget()
                if len(keys) > len(self.keys) // 2 or len(data) > len(self.ids) // 2:  # one text may hold more than there is room for
                    return WordCoder(self.tokenizer, self.end, 2 * max(len(keys), len(data))).encode(data, bounds)
                return self.encode(data, bounds)
            found = self.find(keys)
        n_words = np.bincount(row, minlength=len(bounds) - 1)
        slot = np.insert(found[word], np.cumsum(n_words), 0)
        length = (self.begin[slot + 1] - self.begin[slot]).astype(np.int64)
        at = np.cumsum(length) - length
        ids = self.ids[np.repeat(self.begin[slot] - at, length) + np.arange(length.sum())]
        return ids, np.r_[0, np.r_[at, len(ids)][np.cumsum(n_words + 1)]]


@lru_cache(maxsize=1)
def coder_for(definition: str, end: int) -> WordCoder:
    """A worker process keeps its coder, with the words it has seen, from task to task."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    return WordCoder(tokenizer, end)


def piece_lengths(n: int, longest: int) -> list[int]:
    """As many pieces of ``longest`` as fit, then the binary digits of the rest."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack_documents(docs: DataFrame, tokenizer_file: str, end: int = 2, longest: int = 4096) -> DataFrame:
    """Cut every text (columns doc_id, text) into sequences of 1, 2, 4 ... ``longest`` tokens.

    Returns one row per piece: doc_id, start (tokens of the document before it), length, ids
    (little-endian 32-bit numbers), doc_tokens, sequence_id, offset (always 0). ``sequence_id`` divided by
    2**58 and rounded down is the binary logarithm of the length. ``end`` follows every text; null and empty
    texts consist of it alone. ``longest`` is a power of two.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def cut(batches):
        coder = coder_for(definition, end)
        for rows, data, bounds in portions(batches):
            ids, cuts = coder.encode(data, bounds)
            found: list[list] = [[], [], [], [], []]
            for doc_id, first, last in zip(rows.column("doc_id").to_pylist(), cuts[:-1].tolist(), cuts[1:].tolist()):
                start = 0
                for length in piece_lengths(last - first, longest):
                    piece = ids[first + start:first + start + length].astype("<u4").tobytes()
                    for column, value in zip(found, (doc_id, start, length, piece, last - first)):
                        column.append(value)
                    start += length
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(found, kinds)],
                                  ["doc_id", "start", "length", "ids", "doc_tokens"])

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long")
    bucket = F.length(F.bin("length")) - 1
    return pieces.withColumn("sequence_id", bucket * F.lit(1 << 58) + F.monotonically_increasing_id()).withColumn(
        "offset", F.lit(0).cast("long"))
