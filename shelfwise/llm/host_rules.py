"""Quality rules for documents, and for the hosts that they come from.

Every text is counted once: words, symbols, repeated lines and repeated phrases.
Fixed limits on these counts give each document a pass or fail for each rule.  A
host is then judged by how often its documents fail.  Hosts with few documents
would often look very bad or very good by chance, so each rate is shrunk towards
that of all hosts, by a beta prior estimated from the hosts themselves.
Documents of a failing host go, whatever their own counts.

Everything is built-in DataFrame functions.  A text's words stay within its row,
and only numbers are grouped by host.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.store import stored
from shelfwise.operators.joins import skew_aware_join

# A run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
# Consecutive words that count as repeated when they come again in a text.
PHRASE_WORDS = 5

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
MOST_SYMBOLS_PERCENT = 10
MOST_DUPLICATE_LINES_PERCENT = 30
# A host goes when more than this share of its documents fails some rule.
HOST_FAILURE_RATE = 0.5
# The prior counts as so many documents at least, so that a host of a few isn't
# judged by them alone.
LEAST_PRIOR_DOCUMENTS = 10
# Hosts whose verdicts are sent to every task at most; more are joined by a shuffle.
BROADCAST_HOSTS = 1_000_000
HOST_SALTS = 16

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Prior:
    """A beta distribution of failure rates, as failures and passes seen before."""

    failures: float
    passes: float

    def shrunk(self, failed: Column, n: Column) -> Column:
        return (failed + F.lit(self.failures)) / (n + F.lit(self.failures + self.passes))


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Word, symbol, line and phrase counts of every text, with its id and host.

    ``n_repeat_words`` counts the words that lie in some run of ``PHRASE_WORDS``
    words found twice or more in the text.  The runs are compared by a 64-bit
    hash, and sorted with their places so that equal ones are neighbours; the
    places that repeat then give the words they cover.  A null text has no words
    or lines.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), text.alias("text")).select(
        "id",
        "host",
        F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    rows = rows.select(
        "id",
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    numbers = ["id", "host", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]

    def phrase(first: Column, place: Column) -> Column:
        return F.xxhash64(first, *(F.get("hashes", place + step) for step in range(1, PHRASE_WORDS)))

    starts = F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - (PHRASE_WORDS - 1), F.lit(0)))
    rows = rows.select(*numbers, F.transform(starts, phrase).alias("phrases"))
    placed = F.transform("phrases", lambda value, place: F.struct(value.alias("phrase"), place.alias("place")))
    repeats = F.size(F.array_distinct("phrases")) < F.size("phrases")
    rows = rows.select(*numbers, F.when(repeats, F.sort_array(placed)).alias("placed"))

    def has_twin(run: Column, i: Column) -> Column:
        return (run["phrase"] == F.get("placed", i - 1)["phrase"]) | (run["phrase"] == F.get("placed", i + 1)["phrase"])

    places = F.sort_array(F.transform(F.filter("placed", has_twin), lambda run: run["place"]))
    rows = rows.select(*numbers, places.alias("places"))
    covered = F.transform(
        "places", lambda place, i: F.least(F.lit(PHRASE_WORDS), F.coalesce(F.get("places", i + 1) - place, F.lit(PHRASE_WORDS)))
    )
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda so_far, words: so_far + words)
    return rows.select(*numbers, F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words"))


def failed_rules() -> dict[str, Column]:
    """The rules by name, each a condition on the columns of ``text_counts`` that
    is true for a failing document."""
    return {
        "few_words": F.col("n_words") < LEAST_WORDS,
        "repeated_phrases": 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"),
        "symbols": 100 * F.col("n_symbols") > MOST_SYMBOLS_PERCENT * F.col("word_chars"),
        "duplicate_lines": 100 * F.col("n_dup_lines") > MOST_DUPLICATE_LINES_PERCENT * F.col("n_lines"),
    }


def fit_prior(hosts: DataFrame, failed: str) -> Prior:
    """The beta prior of hosts' failure rates, by the method of moments.

    ``hosts`` has ``n`` documents and ``failed`` failures for each host.  The
    spread of the hosts' rates beyond what chance gives them makes the prior
    weak; hosts that are all alike make it as strong as all documents together.
    """
    n, k = F.col("n"), F.col(failed)
    row = hosts.agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum(n).alias("n"),
        F.sum(k).alias("k"),
        F.sum(n.cast("double") * n).alias("n_squared"),
        F.sum(k.cast("double") * k / n).alias("spread"),
    ).first()
    if not row["n"]:
        return Prior(LEAST_PRIOR_DOCUMENTS / 2, LEAST_PRIOR_DOCUMENTS / 2)
    total, mean = row["n"], (row["k"] + 0.5) / (row["n"] + 1)
    within = mean * (1 - mean)
    extra = row["spread"] - 2 * mean * row["k"] + mean * mean * total - within * (row["hosts"] - 1)
    room = within * (total - row["n_squared"] / total - (row["hosts"] - 1))
    alike = extra / room if room > 0 else 1.0
    weight = min(max(1 / max(alike, 1e-12) - 1, LEAST_PRIOR_DOCUMENTS), max(total, LEAST_PRIOR_DOCUMENTS))
    return Prior(mean * weight, (1 - mean) * weight)


def host_verdicts(counts: DataFrame, limit: float = HOST_FAILURE_RATE) -> DataFrame:
    """``(host, n, worst_rate, host_failed)`` for every host of ``text_counts``.

    ``worst_rate`` is the highest of its shrunk failure rates over all rules.
    Documents without a host form no group.  Failures are counted in each task
    first, so one host may have any share of the documents.
    """
    rules = failed_rules()
    failures = [F.count_if(failed).alias(name) for name, failed in rules.items()]
    hosts = counts.filter("host IS NOT NULL").groupBy("host").agg(F.count(F.lit(1)).alias("n"), *failures)
    hosts = stored(hosts, "host_failures")
    rates = [fit_prior(hosts, name).shrunk(F.col(name), F.col("n")) for name in rules]
    worst = F.greatest(*rates)
    return hosts.select("host", "n", worst.alias("worst_rate"), (worst > limit).alias("host_failed"))


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    limit: float = HOST_FAILURE_RATE,
) -> DataFrame:
    """The counts of every document, its own verdict and that of its host.

    Returns ``(id_col, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, host_rate)``, one row per input row.
    ``base_failed`` is true for texts with under ``LEAST_WORDS`` words or with
    over ``MOST_REPEATED_PERCENT`` % of them in repeated phrases.  ``kept`` is
    false for these and for all documents of a failing host.  Null and empty
    texts fail.  Documents without a host have a null ``host_rate`` and are
    judged by their own text.  Repeated rows each count; an empty table gives an
    empty result; other columns are ignored.
    """
    counts = stored(text_counts(docs, id_col, text_col, host_col), "text_counts")
    verdicts = host_verdicts(counts, limit)
    judged = skew_aware_join(
        counts, verdicts, "host", "left", max_broadcast_rows=BROADCAST_HOSTS, row_bytes=256, salt_buckets=HOST_SALTS
    )
    rules = failed_rules()
    base_failed = rules["few_words"] | rules["repeated_phrases"]
    return judged.select(
        F.col("id").alias(id_col),
        *COUNTS,
        base_failed.alias("base_failed"),
        (~base_failed & ~F.coalesce("host_failed", F.lit(False))).alias("kept"),
        F.col("worst_rate").alias("host_rate"),
    )
