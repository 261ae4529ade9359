"""The text jobs over a folder of tables, each a function of (spark, folder).

The tokenizer files are looked for in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    alignment,
    exact_dedup,
    fingerprints,
    host_rules,
    near_dedup,
    packing,
    personal_data,
    piece_codec,
    sharding,
    token_counts,
    toxicity,
    warc,
)
from shelfwise.workspace import new_run_dir

# Documents with more tokens are marked in ``document_token_counts``.
TOKEN_LIMIT = 4096
TOXIC_SCORE = 0.3
SHARDS = 8


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out(id_col: str = "doc_id"):
    """A fixed quarter of all documents, whose labels no classifier learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they stand an edited last quarter."""
    return fingerprints.fingerprint_stability(_table(spark, tables_dir, "documents"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of its group of equal texts stays."""
    return exact_dedup.duplicate_report(_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels that aren't held out."""
    docs, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = toxicity.fit_toxicity(docs, labels.filter(~is_held_out()))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long."""
    counts = token_counts.count_tokens(_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"), words=3, percent=85)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The places of personal data in every document, with counts and a digest of
    the strict matches."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count_of(kind):
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strict = F.filter("spans", lambda s: s["strict"])
    counts = [count_of(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed("spans").alias("spans"))


def mixture_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards of equal row counts and mixture."""
    dealt = sharding.interleaved_shards(_table(spark, tables_dir, "documents"), SHARDS)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken")).drop("ids")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = _table(spark, tables_dir, "documents")
    return piece_codec.round_trip_digests(docs, tokenizer_file("piece_bpe_32k.model"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives, as read back from them."""
    folder = new_run_dir(spark, "warc")
    warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    records = warc.read_archives(spark, folder, with_html=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    docs = _table(spark, tables_dir, "documents")
    return alignment.alignment_report(docs, tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it and its source pass."""
    return host_rules.judge_documents(_table(spark, tables_dir, "documents"))
