"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the one before kept.  ``run`` writes every stage's result to the shared
checkpoint folder and reads it again, so a lost executor never costs more than
one stage.  All stages but the last keep the columns of the documents.

Rows with null or empty texts pass all stages, and a table without rows gives an
empty result.  Of repeated rows one is left after the exact dedup stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import exact_dedup, near_dedup, packing, personal_data, store, toxicity
from shelfwise.llm.queries import TOXIC_SCORE, is_held_out, tokenizer_file

# Texts go to Python in batches of this size.  A batch is held several times, in the
# JVM and in Python, by each task of an executor.
BATCH_BYTES = "4m"
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with the session's limit for Arrow batches at ``BATCH_BYTES``.

    Spark reads the limit when the result is computed, so it stays set."""

    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, tables_dir)

    return limited


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents whose text is toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~is_held_out())
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, labels), TOXIC_SCORE)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.without_duplicates(docs)


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.without_near_duplicates(docs)


@in_small_batches
def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data in the texts and count their characters anew."""
    return personal_data.without_personal_data(docs).withColumn("n_chars", F.char_length("text").cast("long"))


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = store.stored(stage(spark, docs, tables_dir), "corpus")
    return docs
