"""Which tokens of two tokenizers stand for the same text.

Both token sequences of a text end some of their tokens at the same byte.  These
shared cuts divide the text into groups: the shortest pieces that both sequences
spell out with whole tokens.  The cuts are found by divide and conquer: one near
the middle of an interval is looked up by bisection, and what lies on either side
is divided in turn; an interval without a cut inside is a group.

Where two tokens end together they are linked.  How often a pair is linked in the
whole corpus tells which token of one vocabulary a token of the other one is best
replaced with.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.packing import ByteLevelEncoder
from shelfwise.llm.store import stored
from shelfwise.operators.joins import skew_aware_join

# Stands for a space in SentencePiece tokens.
SPACE = "▁"
# Characters of text aligned at once; longer texts are cut between words.
SLICE_CHARS = 1 << 18
# Pairs whose counts are sent to every task at most; more are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000
PAIR_SALTS = 16

# Both tokenizers begin a new token at a space behind a character that is none.
_WORD_END = re.compile(r"(?<=\S) ")


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each token of A the token of B that ends with it, or -1.

    The ends ascend through all texts, of which ``texts`` has the numbers of A
    tokens up to their starts and ends; each text's last tokens end together.
    The intervals of all texts are divided at the same time.  From the middle of
    an interval on, the ends of A are looked up among those of B until one is
    shared: it divides the interval, and what was looked up before is done with.
    """
    partner = np.full(len(a_ends), -1)
    last = texts[1:][np.diff(texts) > 0] - 1
    partner[last] = np.searchsorted(b_ends, a_ends[last])
    low, high = texts[:-1], texts[1:] - 1  # the ends inside an interval
    low, high = low[low < high], high[low < high]
    middle = at = (low + high) // 2
    while len(low):
        ends = a_ends[at]
        found = np.searchsorted(b_ends, ends)
        shared = b_ends[found] == ends
        partner[at[shared]] = found[shared]
        over = shared | (at + 1 == high)
        right = shared & (at + 1 < high)
        left = over & (low < middle)
        going = ~over
        new_low, new_high = np.concatenate((low[left], at[right] + 1)), np.concatenate((middle[left], high[right]))
        new_middle = (new_low + new_high) // 2
        low, high = np.concatenate((low[going], new_low)), np.concatenate((high[going], new_high))
        middle, at = np.concatenate((middle[going], new_middle)), np.concatenate((at[going] + 1, new_middle))
    return partner


class Aligner:
    """Aligns the tokens of a byte-level vocabulary (A) with those of a
    SentencePiece BPE model (B)."""

    def __init__(self, ranks_file: str, model_file: str):
        self._a, self._b = ByteLevelEncoder(ranks_file), sentencepiece.SentencePieceProcessor(model_file=model_file)
        with open(ranks_file, "rb") as lines:
            lengths = {int(rank): len(base64.b64decode(word)) for word, rank in map(bytes.split, lines)}
        pieces = map(self._b.id_to_piece, range(self._b.get_piece_size()))
        self._a_lengths = np.array([lengths[i] for i in range(len(lengths))])
        self._b_bytes = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self._b_lengths = np.array(list(map(len, self._b_bytes)))
        self._size = max(len(lengths), len(self._b_bytes))
        self._written = [f"{i}{mark}" for mark in ",|;" for i in range(self._size)]

    def _tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of both, or None if those of B don't spell the text out; those
        of A always do."""
        b = self._b.encode(text) if text else [self._b.piece_to_id(SPACE)]
        if b"".join(map(self._b_bytes.__getitem__, b)) != f" {text}".encode():
            return None
        return np.frombuffer(self._a.plain_ids(f" {text}"), np.uint32), np.array(b)

    def align(self, texts: list[str]) -> list[tuple[int, int, str, np.ndarray] | None]:
        """For each text with a space before it its numbers of A and B tokens, its
        groups, each closed with a semicolon, and its links; None if it isn't
        spelt out."""
        tokens = list(map(self._tokens, texts))
        ids = [own or (np.zeros(0, np.uint32), np.zeros(0, np.int64)) for own in tokens]
        a, b = (np.concatenate(own).astype(np.int64) for own in zip(*ids, strict=True))
        a_texts, b_texts = (np.cumsum([0, *map(len, own)]) for own in zip(*ids, strict=True))
        partner = shared_cuts(np.cumsum(self._a_lengths[a]), np.cumsum(self._b_lengths[b]), a_texts)
        a_cuts = np.flatnonzero(partner >= 0)
        b_cuts = partner[a_cuts]
        links = b[b_cuts] << 32 | a[a_cuts]

        # A group's tokens of A stand behind all earlier tokens of B, and its own of B behind all of A so far.
        a_sizes, b_sizes = np.diff(a_cuts, prepend=-1), np.diff(b_cuts, prepend=-1)
        order = np.empty(len(a) + len(b), np.int64)
        a_marks, b_marks = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_marks[a_cuts], b_marks[b_cuts] = self._size, 2 * self._size
        order[np.arange(len(a)) + np.repeat(b_cuts + 1 - b_sizes, a_sizes)] = a + a_marks
        order[np.arange(len(b)) + np.repeat(a_cuts + 1, b_sizes)] = b + b_marks

        ends, firsts = (a_texts + b_texts).tolist(), np.searchsorted(a_cuts, a_texts).tolist()
        return [
            own and (
                len(own[0]),
                len(own[1]),
                "".join(map(self._written.__getitem__, order[ends[i] : ends[i + 1]].tolist())),
                links[firsts[i] : firsts[i + 1]],
            )
            for i, own in enumerate(tokens)
        ]


def _slices(texts: pa.Array) -> Iterator[list[tuple[int, str]]]:
    """Lists of texts with their rows, of a bounded length together.  A long text
    comes in parts, cut at single spaces between words."""
    parts, held = [], 0
    for row, text in enumerate(texts):
        text, begin = text.as_py() or "", 0
        while text and begin <= len(text):
            cut = _WORD_END.search(text, begin + SLICE_CHARS)
            end = cut.start() if cut else len(text)
            parts.append((row, text[begin:end]))
            held, begin = held + end - begin, end + 1
            if held >= SLICE_CHARS:
                yield parts
                parts, held = [], 0
    if parts:
        yield parts


def _align(
    batches: Iterator[pa.RecordBatch], ranks_file: str, model_file: str, with_groups: bool
) -> Iterator[pa.RecordBatch]:
    aligner = Aligner(ranks_file, model_file)  # one for each task, so that an idle worker holds none
    first = TaskContext.get().partitionId() << 40
    names = ["row", "id", "n_a", "n_b", "n_groups", "groups_sha256", "groups", "links"]
    kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.list_(pa.int64())]

    def written(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    for batch in batches:
        ids = batch.column(0).to_pylist()
        done, row, open_parts = [], 0, []

        def close(row: int, parts: list) -> tuple:
            """The result of a whole text from those of its parts."""
            if not parts or None in parts:
                return first + row, ids[row], 0, 0, 0, "", "" if with_groups else None, []
            n_a, n_b, groups, links = zip(*parts, strict=True)
            digest = sha256()
            for part in groups[:-1]:
                digest.update(part.encode())
            digest.update(groups[-1][:-1].encode())
            links = np.concatenate(links)
            whole = "".join(groups)[:-1] if with_groups else None
            return first + row, ids[row], sum(n_a), sum(n_b), len(links), digest.hexdigest(), whole, links

        for parts in _slices(batch.column(1)):
            rows, texts = zip(*parts, strict=True)
            for own, aligned in zip(rows, aligner.align(texts), strict=True):
                while row < own:
                    done.append(close(row, open_parts))
                    row, open_parts = row + 1, []
                open_parts.append(aligned)
            if done:
                yield written(done)
                done = []
        while row < len(batch):
            done.append(close(row, open_parts))
            row, open_parts = row + 1, []
        if done:
            yield written(done)
        first += len(batch)


def align_documents(
    docs: DataFrame,
    ranks_file: str,
    model_file: str,
    with_groups: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(row, id, n_a, n_b, n_groups, groups_sha256, groups, links)`` of every document.

    A is the byte-level vocabulary of ``ranks_file``, which gets the text with a
    space before it, as the SentencePiece model B adds one itself.  ``groups`` is
    written ``a1,a2|b1;a3|b2,b3``, or null unless ``with_groups``.  ``links`` holds
    ``B id << 32 | A id`` for each place where two tokens end together, which is
    once for each group.  Null and empty texts, and texts that B doesn't spell out
    byte by byte, have no tokens and empty groups and digests.  ``row`` numbers
    the rows, so that repeated ids stay apart.
    """
    rows = docs.select(docs[id_col].cast("long"), docs[text_col])
    schema = (
        "row long, id long, n_a long, n_b long, n_groups long, groups_sha256 string, groups string, links array<long>"
    )
    align = partial(_align, ranks_file=ranks_file, model_file=model_file, with_groups=with_groups)
    return rows.mapInArrow(align, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``(link, n, best)``: how often each pair is linked in all documents, and
    whether no other token of A is linked to its token of B more often."""
    links = aligned.select(F.explode("links").alias("link"))
    counts = stored(links.groupBy("link").agg(F.count(F.lit(1)).alias("n")), "link_counts")
    b_id = F.shiftright("link", 32)
    highest = counts.groupBy(b_id.alias("b_id")).agg(F.max("n").alias("highest"))  # a row for each token of B at most
    return counts.join(F.broadcast(highest), b_id == F.col("b_id")).select("link", "n", (F.col("n") == F.col("highest")).alias("best"))


def alignment_report(
    docs: DataFrame, ranks_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How two tokenizers agree on every document, one row per input row.

    Returns ``(id_col, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256)``: the sizes and links of ``align_documents``, how many links
    are the most frequent ones of their B token, the sum of all links' counts in
    the corpus, and a digest of the groups.  Documents without tokens have zeros
    and an empty digest.  An empty table gives an empty result.
    """
    aligned = align_documents(docs, ranks_file, model_file, False, id_col, text_col).drop("groups")
    aligned = stored(aligned, "aligned_documents")
    links = aligned.select("row", F.explode("links").alias("link"))
    counted = skew_aware_join(
        links, stored(link_counts(aligned), "best_links"), "link", max_broadcast_rows=BROADCAST_PAIRS, salt_buckets=PAIR_SALTS
    )
    sums = counted.groupBy("row").agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))
    none = F.lit(0).cast("long")
    return aligned.join(sums, "row", "left").select(
        F.col("id").alias(id_col),
        *("n_a", "n_b", "n_groups"),
        F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"),
        "groups_sha256",
    )
