"""Tokens against the libraries that define them."""

import base64
import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame
from tokenizers import Tokenizer

from crowd_analytics.llm import bytebpe, packing
from tests.llm.samples import by_id, documents

FOLDER = os.environ["TOKENIZER_DIR"]


def test_pieces_are_powers_of_two_and_hold_every_token(spark):
    docs, path = documents(spark), os.path.join(FOLDER, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, longest=64).collect()
    assert all(p.length & (p.length - 1) == 0 and p.length <= 64 and p.offset == 0 for p in pieces)
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for r in docs.collect():
        own = sorted((p for p in pieces if p.doc_id == r.doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
        assert all(p.doc_tokens == len(ids) for p in own)


@pytest.fixture(scope="module")
def ranks():
    return bytebpe.read_ranks(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))


def test_byte_bpe_round_trip(spark, ranks):
    docs = documents(spark)
    pattern = bytebpe.WORDS.removeprefix("(?U)")
    own = tiktoken.Encoding("own", pat_str=pattern, special_tokens={},
                            mergeable_ranks={bytes.fromhex(k): v for k, v in ranks.items()})
    rows = by_id(bytebpe.encode_documents(docs, ranks).collect())
    for r in docs.collect():
        ids = np.frombuffer(bytes(rows[r.doc_id].ids), "<u4").tolist()
        assert ids == own.encode_ordinary(r.text or "")
        assert bytes(rows[r.doc_id].decoded).decode() == (r.text or "")
    ids = own.encode_ordinary("déjà vu")
    back = spark.createDataFrame([(ids,)], "ids array<int>").select(bytebpe.decode(F.col("ids"), ranks)).first()[0]
    assert bytes(back).decode() == "déjà vu"


def test_word_counts_are_planned_without_the_ranks(spark, ranks, monkeypatch):
    """Spark keeps the text of every plan, so the large literals stand only in the plan that encodes."""
    sizes, collect = [], DataFrame.toArrow

    def measured(df):
        sizes.append(len(df._jdf.queryExecution().toString()))
        return collect(df)

    monkeypatch.setattr(DataFrame, "toArrow", measured)
    docs = documents(spark)
    known = bytebpe.frequent_words(docs, bytebpe.WordCoder(ranks))
    assert known and len(sizes) == 2 and sizes[0] < 100_000 < sizes[1]


def test_ranks_file_format(tmp_path):
    (tmp_path / "ranks").write_bytes(base64.b64encode(b" a") + b" 7\n")
    assert bytebpe.read_ranks(str(tmp_path / "ranks")) == {"2061": 7}


def test_words_with_equal_sums_get_their_own_ids(spark):
    """Made-up words of two letters whose polynomial sums agree modulo 2**64, and more words than the coder remembers."""
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    one = "".join("ab"[bin(k).count("1") % 2] for k in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    coder = packing.WordCoder(tokenizer, 2, most=64)
    for text in (one, other, " ".join(f"w{k}" for k in range(50)), " ".join(f"v{k}" for k in range(200)),
                 "it's. DON'T! a'.b c'd, x…. É. ×. ÷.. ß§. <|endoftext|> 'S's 12.34. 日本。. ñ!?! ''. K. İ. \x7f.",
                 " ".join(f"a{chr(k)}.!" for k in range(33, 900)), f"{other} {one} w3"):
        data = np.frombuffer(text.encode(), np.uint8)
        ids, bounds = coder.encode(data, np.array([0, len(data)]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [2] and bounds.tolist() == [0, len(ids)]
