"""Token counts of documents, remembered by content.

Counts are kept in a table under the digest of the text and that of the
tokenizer, so a text is only tokenized the first time any job meets it,
however often it is copied or the job is run again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import sha256

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.store import join_repeated, small_or_shuffled, stored
from shelfwise.workspace import new_run_dir

CACHE_SCHEMA = "text_sha256 string, tokenizer string, n_tokens long"
# Distinct words whose counts a Python worker remembers, and their longest length.
CACHED_WORDS = 1_000_000
CACHED_LENGTH = 64


class TokenCounter(dict):
    """Number of tokens that a SentencePiece BPE model makes of a text.

    Its tokens hold a space only at their start, so the words between single
    spaces are independent and their counts are remembered.
    """

    def __init__(self, model_file: str):
        super().__init__()
        self._model = sentencepiece.SentencePieceProcessor(model_file=model_file)

    def __missing__(self, word: str) -> int:
        n = len(self._model.encode(word))
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = n
        return n

    def count(self, text: str) -> int:
        words = text.split(" ")
        if "" in words or "▁" in text:  # runs of spaces, which are tokens too
            return len(self._model.encode(text))
        return sum(map(self.__getitem__, words))


token_counter = lru_cache(maxsize=1)(TokenCounter)


def _counted(batches: Iterator[pa.RecordBatch], model_file: str, tokenizer: str) -> Iterator[pa.RecordBatch]:
    counter = token_counter(model_file)
    for batch in batches:
        counts = pa.array([counter.count(text.as_py()) for text in batch.column(1)], pa.int64())
        names = ["text_sha256", "tokenizer", "n_tokens"]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([tokenizer] * len(counts)), counts], names)


def tokenizer_digest(model_file: str) -> str:
    """The tokenizer's version: a digest of its file."""
    with open(model_file, "rb") as model:
        return sha256(model.read()).hexdigest()


def _known_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """One stored count per text; jobs that ran at once may have added it twice."""
    rows = spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == tokenizer)
    return rows.groupBy("text_sha256").agg(F.min("n_tokens").alias("n_tokens"))


def count_tokens(
    docs: DataFrame, model_file: str, cache: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, n_bytes, n_tokens)`` of every document.

    ``cache`` is the folder of the table of counts, made if missing; without one
    a new table in the shared checkpoint folder serves this run alone.  Counts
    are without begin and end ids.  Null texts count as empty, which has no
    tokens.  Repeated texts are tokenized once, and may be any share of all rows.
    """
    spark = docs.sparkSession
    cache = cache or new_run_dir(spark, "token_counts")
    tokenizer = tokenizer_digest(model_file)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.sha2(text, 256).alias("text_sha256"))

    digests = stored(rows.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "text_sha256"), "text_digests")

    known = _known_counts(spark, cache, tokenizer)
    firsts = digests.groupBy("text_sha256").agg(F.min("id").alias("first")).join(known, "text_sha256", "left_anti")
    firsts = small_or_shuffled(stored(firsts, "uncounted_texts"))
    same = rows["id"].eqNullSafe(firsts["first"]) & (rows["text_sha256"] == firsts["text_sha256"])
    misses = rows.join(firsts, same, "left_semi").select("text_sha256", "text")
    count = partial(_counted, model_file=model_file, tokenizer=tokenizer)
    misses.mapInArrow(count, CACHE_SCHEMA).write.mode("append").parquet(cache)

    wanted = digests.select("text_sha256").distinct()
    counts = stored(_known_counts(spark, cache, tokenizer).join(wanted, "text_sha256", "left_semi"), "wanted_counts")
    return join_repeated(digests, counts, "text_sha256").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
