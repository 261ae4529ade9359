"""I-Match fingerprints: hashes of a document's terms of middling frequency.

Terms that nearly every document has say nothing, and those that hardly any has
are mostly noise, so only those in a band of document frequency form the lexicon.
``SUBSETS`` random subsets of it are drawn, the same ones for all documents, and
all of a document's terms in a subset make up one hash.  The subsets range from
the whole lexicon to a thousandth of it, so that documents of any length have
some with only a few of their terms, which an edit may well leave alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import distinct_per_text, mix, text_slices, word_hashes

SUBSETS = 64
# Share of the lexicon that is in each subset.
SHARES = 2.0 ** -np.linspace(0, 10, SUBSETS)
# Share of all documents that a term of the lexicon is in.
LEAST_SHARE, MOST_SHARE = 1e-3, 0.1
# Documents that are compared with their successor in one task.
BLOCK_ROWS = 4096
# Terms are counted by the upper 48 bits of their hash.
TERM_SHIFT = np.uint64(16)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, rows = [], 0

    def summed() -> pa.RecordBatch:
        terms, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], ["term", "n"])

    for batch in batches:
        for _, data, offsets in text_slices(batch.column(0)):
            held.append(distinct_per_text(*word_hashes(data, offsets))[0] >> TERM_SHIFT)
            rows += len(held[-1])
            if rows > 4_000_000:
                yield summed()
                held, rows = [], 0
    if rows:
        yield summed()


def lexicon(
    docs: DataFrame, text_col: str = "text", least_share: float = LEAST_SHARE, most_share: float = MOST_SHARE
) -> np.ndarray:
    """The sorted hashes of all terms in the band, counted over all documents.

    A document with t distinct terms adds t to all counts, so the lexicon has at
    most (mean t) / ``least_share`` terms, whatever the number of documents.
    """
    total = docs.count()
    counts = docs.select(text_col).mapInArrow(_term_counts, "term long, n long")
    n = F.sum("n").alias("n")
    band = counts.groupBy("term").agg(n).filter(F.col("n").between(max(2, total * least_share), total * most_share))
    return np.sort(band.select("term").toPandas()["term"].to_numpy(np.int64).view(np.uint64))


def fingerprints(texts: pa.Array, terms: np.ndarray) -> np.ndarray:
    """A row of ``SUBSETS`` 32-bit hashes per text, zero for subsets without any
    of its terms.

    Texts without a term of the lexicon are hashed as if all their terms were in
    it; those without any word get zeros.  Equal texts have equal rows.
    """
    out = [np.zeros((0, SUBSETS), np.uint32)]
    for _, data, offsets in text_slices(texts):
        found, counts = distinct_per_text(*word_hashes(data, offsets))
        text = np.repeat(np.arange(len(counts)), counts)
        counted = found >> TERM_SHIFT
        inside = np.zeros(len(found), bool)
        if len(terms):
            inside = terms[np.minimum(np.searchsorted(terms, counted), len(terms) - 1)] == counted
        inside |= (np.bincount(text[inside], minlength=len(counts)) == 0)[text]
        found, counts = found[inside], np.bincount(text[inside], minlength=len(counts))
        rows = np.zeros((len(counts), SUBSETS), np.uint32)
        full = np.flatnonzero(counts)
        if len(full):
            starts = (np.cumsum(counts) - counts)[full]
            for i, share in enumerate(SHARES):
                place = mix(found, i + 1)
                drawn = place <= np.uint64(int(share * (2**64 - 2**11)))
                kept = np.where(drawn, place * np.uint64(0x9E3779B97F4A7C15), np.uint64(0))
                rows[full, i] = (np.add.reduceat(kept, starts) >> np.uint64(32)).astype(np.uint32)
        out.append(rows)
    return np.concatenate(out)


# Numbers of terms, and how many subsets are expected to hold none of so many.
_SIZES = np.concatenate(([0.0], np.geomspace(0.05, 50_000, 2000)))
_MISSED = ((1 - SHARES) ** _SIZES[:, None]).sum(axis=1)


def _terms_behind(missed: np.ndarray) -> np.ndarray:
    return np.interp(-missed, -_MISSED, _SIZES)


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The estimated share of common terms among all terms of two texts, for each
    row of two arrays of fingerprints.

    Subsets that hold terms of neither text tell how many terms both have
    together, and subsets with equal hashes how many only one of them has.  A text
    without words is like another one without, and unlike all others.
    """
    equal = one == other
    together = _terms_behind((equal & (one == 0)).sum(axis=1))
    apart = _terms_behind(equal.sum(axis=1))
    return np.where(together > 0, 1 - apart / np.maximum(together, _SIZES[1]), 1.0)


def _written(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in rows.astype(">u4")], pa.string())


def _fingerprinted(batches: Iterator[pa.RecordBatch], terms) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), _written(fingerprints(batch.column(1), terms.value))], ["id", "fingerprint"]
        )


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, fingerprint)`` of every document, in hexadecimal digits.

    Null texts count as empty; repeated texts have equal fingerprints.
    """
    terms = docs.sparkSession.sparkContext.broadcast(lexicon(docs, text_col))
    rows = docs.select(docs[id_col].cast("long"), docs[text_col])
    return rows.mapInArrow(partial(_fingerprinted, terms=terms), f"`{id_col}` long, fingerprint string")


def _edited(text: str, following: str) -> str:
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


def _probed(block: pa.Table, terms) -> pa.Table:
    """Compare a block's documents with their edited text and their successor."""
    block = block.sort_by([("borrowed", "ascending"), ("place", "ascending"), ("text", "ascending")])
    texts = block["text"].to_pylist()
    own = len(texts) - sum(block["borrowed"].to_pylist())
    edited = [_edited(texts[i], texts[min(i + 1, len(texts) - 1)]) for i in range(own)]
    prints = fingerprints(block["text"], terms.value)
    changed = fingerprints(pa.array(edited, pa.string()), terms.value)
    following = prints[np.minimum(np.arange(own) + 1, len(texts) - 1)]
    return pa.table(
        {
            "id": block["id"].slice(0, own),
            "n_chars": pa.array([len(text) for text in texts[:own]], pa.int64()),
            "edited": pa.array(edited, pa.string()),
            "fingerprint": _written(prints[:own]),
            "edited_fingerprint": _written(changed),
            "near_edited": pa.array(likeness(prints[:own], changed)),
            "near_next": pa.array(likeness(prints[:own], following)),
        }
    )


def fingerprint_stability(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints stand an edit and tell other documents apart.

    The last quarter of each text is replaced by the start of the next document
    in id order, after the last by that of the first.  Returns ``(id_col,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next)``: the likeness of a document's fingerprint to those of its edited
    text and of the next document.

    Null texts count as empty.  Rows without an id come first, rows with one id
    are ordered by text; a single document is its own successor.

    Ids are cut into blocks of about ``BLOCK_ROWS`` documents at ids that are in
    the table, and the first document of a block is sent to the one before too,
    so each text is shuffled about once.
    """
    place = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), place.alias("place"), text.alias("text"))
    schema = (
        "id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    n, first = rows.agg(F.count(F.lit(1)), F.min("place")).first()
    steps = [i * BLOCK_ROWS / n for i in range(1, -(-n // BLOCK_ROWS))] if n else []
    cuts = {first}
    if steps:
        cuts |= set(rows.agg(F.percentile_approx("place", steps, 100_000)).first()[0])
    cuts = np.array(sorted(cuts - {None}), np.int64)

    @F.pandas_udf("array<struct<block: int, borrowed: boolean>>")
    def blocks(places):
        found = np.searchsorted(cuts, places.to_numpy(), "right") - 1
        starts = cuts[found] == places.to_numpy()
        return places.__class__(
            [
                [(block, False), ((block - 1) % len(cuts), True)] if start else [(block, False)]
                for block, start in zip(found.tolist(), starts.tolist(), strict=True)
            ]
        )

    terms = docs.sparkSession.sparkContext.broadcast(lexicon(docs, text_col))
    dealt = rows.withColumn("in", F.explode(blocks("place"))).select("id", "place", "text", "in.block", "in.borrowed")
    probed = dealt.groupBy("block").applyInArrow(lambda block: _probed(block, terms), schema)
    return probed.select(
        F.col("id").alias(id_col),
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )
