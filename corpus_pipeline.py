"""Turn the raw ``documents`` table into training sequences, stage by stage.

Every stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes each stage's result as
Parquet under the session's shared work folder and hands it to the next stage, so a lost executor never
costs more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowd_analytics.llm import exact, language, neardup, packing, secrets
from crowd_analytics.llm.queries import tokenizer_path
from crowd_analytics.llm.text import read_table
from crowd_analytics.session import new_run_dir


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Find the language of every text (``lang_pred``), and drop texts that are not in it."""
    return language.keep_identified(docs, language.learn_languages(docs), "lang_pred")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the longest original of every group of equal texts."""
    return exact.keep_first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group that shares four fifths of its five-word shingles."""
    return neardup.keep_one_of_each(docs, percent=80)


def mask_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; their documents stay."""
    model = secrets.learn_secrets(secrets.example_findings(spark))
    return secrets.mask_secrets(docs, model, path=F.col("source"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the texts into token sequences whose lengths are powers of two."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``sf_dir``."""
    out = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
