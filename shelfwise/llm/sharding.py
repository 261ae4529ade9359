"""Shards that each have the source mixture of the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.store import small_or_shuffled
from shelfwise.operators.ids import assign_consecutive_ids


def interleaved_shards(
    docs: DataFrame,
    shards: int = 8,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    seed: int = 17,
) -> DataFrame:
    """Deal all documents into ``shards`` shards in proportion to their source.

    The documents of each source are shuffled by a seeded hash of the id and
    ranked; ordering all documents by rank / source size interleaves the sources
    evenly, and equal cuts of that order are shards whose row counts differ by
    at most one and whose share of each source is that of the table.

    Returns ``(id_col, size, text_crc32, shard, slot)``: the text's UTF-8 bytes
    plus one, its checksum, and the gapless position in the shard.  Null texts
    count as empty and a null source as the source ``''``.  Repeated rows are
    dealt out like others.  An empty table gives an empty result.

    Both orders are numbered over range partitions of narrow rows, so a source
    that holds a third of the table is spread over many tasks.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    shuffled = [F.xxhash64(F.lit(seed), "id"), F.col("id"), F.col("text_crc32")]
    ranked = assign_consecutive_ids(rows, [F.col("source"), *shuffled], 0, "rank", limit=None)
    sources = ranked.groupBy("source").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("of"))
    placed = ranked.join(small_or_shuffled(sources), "source").withColumn(
        "share", (F.col("rank") - F.col("first") + 0.5) / F.col("of")
    )
    order = [F.col("share"), F.col("source"), F.col("rank")]
    dealt = assign_consecutive_ids(placed, order, 0, "place", limit=None)
    total = rows.count()
    shard = F.floor(F.col("place") * shards / F.lit(max(total, 1))).cast("int")
    start = F.ceil(shard * F.lit(total) / shards)
    return dealt.select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        shard.alias("shard"),
        (F.col("place") - start).cast("long").alias("slot"),
    )
