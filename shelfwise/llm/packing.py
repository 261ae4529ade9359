"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

SEQUENCE_TOKENS = 1024
END_ID = 2
# Sequences that a task keeps open at a time.
OPEN_SEQUENCES = 4096
# Pieces that a task gathers before it places them, longest first.  With their ids
# they take 32 MB at most for sequences of 1024 tokens.
LOOKAHEAD = 8192
# Pieces that a task hands over at a time.
BATCH_PIECES = 1024
# Distinct words whose ids a task remembers, and their longest length.
CACHED_WORDS = 300_000
CACHED_LENGTH = 64

# How the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
# A space between white space, or at the end after some, belongs to a longer run.
_SPACE_IN_RUN = re.compile(r" (?=\s|\Z)(?<=\s )")
# White space as the split pattern has it.  It keeps a place to go back to for each
# character of a run, so runs of this length are split off before.
_WHITE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
LONG_RUN = 100_000


class ByteLevelEncoder(dict):
    """Ids of texts in the byte-level vocabulary of a ``.tiktoken`` rank file,
    as little-endian unsigned 32-bit bytes.

    The split pattern never joins a word with what precedes its space, so texts
    are cut at single spaces and the ids of each word are remembered; texts with
    longer runs of white space are encoded whole.  ``<|endoftext|>`` inside a
    text becomes that special token.
    """

    def __init__(self, ranks_file: str):
        super().__init__()
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self._special = array("I", [len(ranks)]).tobytes()
        self._encode, self._encode_run = (
            tiktoken.Encoding("bytes", pat_str=split, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            for split in (SPLIT, _WHITE.pattern)
        )

    def plain_ids(self, text: str) -> array:
        """The ids of ``text`` in which no special token is recognised."""
        if len(text) < LONG_RUN:
            return array("I", self._encode(text))
        parts, begin = [], 0
        for run in _WHITE.finditer(text):
            if run.end() - run.start() >= LONG_RUN:
                end = run.end() - (run.end() < len(text))  # the last one goes with the word behind it
                parts += self._encode(text[begin : run.start()]), self._encode_run(text[run.start() : end])
                begin = end
        return array("I", chain(*parts, self._encode(text[begin:])))

    def __missing__(self, word: str) -> bytes:
        ids = self.plain_ids(f" {word}").tobytes()
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if SPECIAL in text:
            return self._special.join(map(self.encode, text.split(SPECIAL)))
        if _SPACE_IN_RUN.search(text):
            return self.plain_ids(text).tobytes()
        first, *words = text.split(" ")
        return self.plain_ids(first).tobytes() + b"".join(map(self.__getitem__, words))


class OpenSequences:
    """Online best-fit over a bounded number of open sequences.

    Bit f of ``free`` is set while a sequence with room for f more tokens is
    open, so the tightest fit is the lowest set bit from the piece's length on.
    When too many are open, the fullest is closed.
    """

    def __init__(self, size: int, most_open: int):
        self.size, self.most_open = size, most_open
        self.free, self.open, self.begun = 0, 0, 0
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset at which a piece goes."""
        fitting = self.free >> length << length
        if fitting:
            room = (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.size, self.begun
            self.begun += 1
        left = room - length
        if left:
            self.by_room[left].append(sequence)
            self.free |= 1 << left
            self.open += 1
            if self.open > self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
        return sequence, self.size - room

    def _take(self, room: int) -> int:
        sequence = self.by_room[room].pop()
        self.open -= 1
        if not self.by_room[room]:
            self.free ^= 1 << room
        return sequence


def pieces(n_ids: int, size: int) -> Iterator[tuple[int, int]]:
    """Start and length of a document's pieces: itself if it fits, else full
    ones after a first piece with the rest."""
    start, length = 0, n_ids % size or size
    while start < n_ids:
        yield start, length
        start, length = start + length, size


def _packed(
    batches: Iterable[pa.RecordBatch], ranks_file: str, size: int, most_open: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    encoder = ByteLevelEncoder(ranks_file)  # one for each task, so that an idle worker holds none
    sequences = OpenSequences(size, most_open)
    task = TaskContext.get().partitionId() << 40
    end = array("I", [END_ID]).tobytes()
    waiting: list[tuple] = []

    def placed() -> Iterator[pa.RecordBatch]:
        waiting.sort(key=lambda row: -row[3])
        rows = [(*row, *sequences.place(row[3])) for row in waiting]
        waiting.clear()
        columns = list(zip(*rows, strict=True))
        columns[6] = [task + sequence for sequence in columns[6]]
        names = ["id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset"]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
        batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
        for first in range(0, len(batch), BATCH_PIECES):
            yield batch.slice(first, BATCH_PIECES)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = encoder.encode(text.as_py() or "") + end
            for number, (start, length) in enumerate(pieces(len(ids) // 4, size)):
                own = ids[4 * start : 4 * (start + length)]
                waiting.append((doc_id, number, start, length, zlib.crc32(own), own if with_ids else None))
                if len(waiting) == LOOKAHEAD:
                    yield from placed()
    if waiting:
        yield from placed()


def pack_documents(
    docs: DataFrame,
    ranks_file: str,
    size: int = SEQUENCE_TOKENS,
    most_open: int = OPEN_SEQUENCES,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``size`` tokens.

    Each document is its ids and an end id.  Only one with more than ``size`` is
    cut.  Returns a row per piece: ``(id_col, piece, start, length, ids_crc32,
    ids, sequence_id, offset)``; ``ids`` holds little-endian 32-bit ids, or null
    unless ``with_ids``.  A null or empty text is just the end id.  Repeated rows
    are packed each; an empty table gives an empty result.

    Every task packs what it reads, so there is no shuffle, its memory is bounded
    and a task that runs again makes the same sequences.  A task ends with some
    sequences unfilled: a few for each input partition.
    """
    schema = (
        f"`{id_col}` long, piece int, start long, length long, ids_crc32 long, ids binary, sequence_id long, offset long"
    )
    rows = docs.select(docs[id_col].cast("long"), docs[text_col])
    pack = partial(_packed, ranks_file=ranks_file, size=size, most_open=most_open, with_ids=with_ids)
    return rows.mapInArrow(pack, schema)
