"""A corpus from raw documents to packed token sequences.

Each stage reads what the one before it stored, so a stage can be repeated by
itself.  All but the last keep the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from macroseries.llm import decontamination, near_duplicates, packing, perplexity, secrets
from macroseries.llm.corpus import stored
from macroseries.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are too short, too repetitive or outside their
    language's perplexity band."""
    return perplexity.keep_good(spark, docs)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return near_duplicates.keep_first(spark, docs, near_duplicates.SHINGLE)


def keep_untested(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontamination.keep_clean(spark, docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts; no document is dropped."""
    return docs.withColumn("text", secrets.masked(F.col("text"))).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the tokens of the documents into sequences for training."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_first_copies),
    ("decontamination", keep_untested),
    ("secrets", mask_secrets),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
