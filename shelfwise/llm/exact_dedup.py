"""Exact duplicates by progressive refinement.

Texts are grouped by length first, then by a hash of their first characters,
and only the documents that still share both with another one get a digest of
their whole content.  All steps are built-in DataFrame functions.  Rows are
counted in each task before a shuffle, and those with a common length or text
stay where they are, so a third of all documents may be copies of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.store import join_repeated, small_or_shuffled, stored

PREFIX_CHARS = 128


def _still_shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` another row has too."""
    shared = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1").drop("_rows")
    return join_repeated(rows, stored(shared, "shared_keys"), key, "left_semi")


def _candidate_digests(docs: DataFrame, id_col: str, text_col: str, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """``(id, text_sha256)`` of the documents that share length and first
    characters with another one, and of all rows with their ids."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    sizes = rows.select(
        "id", F.octet_length("text").alias("n_bytes"), F.xxhash64(F.substring("text", 1, prefix_chars)).alias("prefix")
    )
    same_length = _still_shared(stored(sizes, "text_sizes"), "n_bytes")
    same_start = same_length.select("id", F.struct("n_bytes", "prefix").alias("start"))
    survivors = _still_shared(stored(same_start, "shared_lengths"), "start")
    wanted = small_or_shuffled(stored(survivors.select("id").distinct(), "shared_prefixes"))
    whole = rows.join(wanted, rows["id"].eqNullSafe(wanted["id"]), "left_semi")
    return stored(whole.select("id", F.sha2("text", 256).alias("text_sha256")), "candidate_digests")


def _repeated(digests: DataFrame) -> DataFrame:
    groups = digests.groupBy("text_sha256").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return stored(groups.filter("group_size > 1"), "repeated_texts")


def repeated_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """One row per text that several documents have.

    Returns ``(text_sha256, keep_id, group_size)``: the digest of the text, the
    largest id that has it, and how many rows do.  Texts are equal when they are
    identical; null counts as empty.  Rows without an id count towards the size
    but are never the one to keep while another has an id.  An empty table gives
    an empty result; other columns are ignored.
    """
    return _repeated(_candidate_digests(docs, id_col, text_col, prefix_chars))


def duplicate_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the one that stays of its group of equal texts.

    Returns ``(id_col, keep_id, group_size, kept, text_sha256)``, one row per
    input row.  A document without copies is a group of one.  Rows that repeat
    both id and text stay or go together.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digests = docs.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("text_sha256"))
    digests = stored(digests, "text_digests")
    groups = repeated_texts(docs, id_col, text_col)
    keep = F.coalesce("keep_id", "id")
    return join_repeated(digests, groups, "text_sha256", "left").select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, one with the largest id.

    All columns stay as they are.  Of rows that repeat both id and text, as when a
    file was delivered twice, any one stays.  The rows to drop are found on narrow
    rows, so the only texts shuffled are those repeated under the id that stays,
    while the others to drop are few.
    """
    digests = _candidate_digests(docs, id_col, text_col)
    shared = join_repeated(digests, _repeated(digests), "text_sha256")
    kept = F.col("id").eqNullSafe(F.coalesce("keep_id", "id")).alias("kept")
    copies = shared.groupBy(F.col("id").alias("_id"), F.col("text_sha256").alias("_digest"), kept).count()
    copies = stored(copies.filter("NOT kept OR count > 1"), "dropped_copies")
    repeated = stored(copies.filter("kept"), "repeated_rows")
    docs_digest = F.sha2(F.coalesce(docs[text_col], F.lit("")), 256)

    def joined(keys: DataFrame, how: str) -> DataFrame:
        keys = small_or_shuffled(keys)
        return docs.join(keys, docs[id_col].eqNullSafe(keys["_id"]) & (docs_digest == keys["_digest"]), how)

    others = joined(copies, "left_anti")
    if repeated.isEmpty():
        return others
    once = joined(repeated, "left_semi").select(docs[id_col].alias("id"), docs_digest.alias("digest"), F.struct("*").alias("row"))
    return others.union(once.dropDuplicates(["id", "digest"]).select("row.*"))
