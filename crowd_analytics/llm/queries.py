"""Jobs over the ``documents`` and ``embeddings`` tables of a folder, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowd_analytics.llm import (bytebpe, chunking, codes, exact, language, neardup, packing, repeats, scoring, secrets, topk,
                                 toxicity, whitening)
from crowd_analytics.llm.text import read_table


def tokenizer_path(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model that has not seen a fifth of them."""
    return language.held_out_languages(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return neardup.near_duplicates(read_table(spark, folder, "documents"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential-like string of the documents, by digest, with its verdict."""
    docs = read_table(spark, folder, "documents")
    found = secrets.find_secrets(docs, secrets.learn_secrets(secrets.example_findings(spark)), path=F.col("source"))
    return found.select("doc_id", "ordinal", F.length("finding").alias("length"),
                        F.sha2("finding", 256).alias("finding_sha256"), "score", "secret")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and the copy that stays."""
    return exact.exact_duplicates(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, from a model that has not seen a quarter of the labels."""
    return toxicity.held_out_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return chunking.compare_with_edits(read_table(spark, folder, "documents"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    ranks = bytebpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    coded = bytebpe.encode_documents(read_table(spark, folder, "documents"), ranks)
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to a model of the corpus that has not seen a tenth of it."""
    return scoring.held_out_scores(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier documents already hold, and a digest of the rest."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as eight codebook indexes, with the error of the code and of all rows with its label."""
    coded, books = codes.compress_vectors(read_table(spark, folder, "embeddings"))
    return codes.with_label_errors(coded).select(
        "vec_id", "code", "error", "label_error", F.lit(codes.codebook_digest(books)).alias("codebooks_sha256"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one, by inner product."""
    return topk.best_matches(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four directions that vary most, one row per direction.

    ``deviation`` is null where it needs more than 64 bits.
    """
    white, model = whitening.whiten_vectors(read_table(spark, folder, "embeddings"))
    shares = model.variances / model.total_variance if model else []
    return white.select("vec_id", F.posexplode("whitened").alias("place", "whitened"), "deviation").select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(F.array(*[F.lit(float(s)) for s in shares]).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"))
