"""Encoding and decoding with a SentencePiece BPE model.

BPE merges the best-scored neighbours again and again.  The same ids come from
one pass over a text: every prefix of it has one last token, the token that ends
there and is compatible with the last token of what precedes it.  An automaton
lists the tokens that end at each place, longest first; two tokens are
compatible if merging their joined text gives back just these two.  The ids are
then read off backwards from the end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import sha256
from itertools import chain

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
# Distinct words whose ids a Python worker remembers, and their longest length.
CACHED_WORDS = 1_000_000
CACHED_LENGTH = 64
CACHED_PAIRS = 1_000_000
# Stands for the token before a text's first one.
START = 1 << 30
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class CompatiblePairs(dict):
    """Whether two tokens stay apart next to each other, by ``first << 32 | second``."""

    def __init__(self, texts: list[str], scores: dict[str, float]):
        super().__init__()
        self._texts, self._scores = texts, scores

    def _merged(self, text: str) -> list[str]:
        """``text`` after all merges, by their definition."""
        parts = list(text)
        while True:
            joined = [self._scores.get(a + b, -1e30) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(joined, default=-1e30)
            if best == -1e30:
                return parts
            i = joined.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def __missing__(self, pair: int) -> bool:
        before, piece = pair >> 32, pair & 0xFFFFFFFF
        texts = [self._texts[i] for i in (before, piece) if i != START]
        if len(self) >= CACHED_PAIRS:
            self.clear()
        fits = self[pair] = self._merged("".join(texts)) == texts
        return fits


class PieceCodec(dict):
    """Encoder and decoder for a SentencePiece BPE model with byte fallback.

    No token has a space after another character, so words are independent of
    each other; as a dictionary, the codec maps words to their ids.
    """

    def __init__(self, model_file: str):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.end_id = model.eos_id()
        self._texts: list[str] = []
        self._bytes: dict[int, int] = {}
        self._scores: dict[str, float] = {}
        self._ids: dict[str, int] = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            plain = not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
            self._texts.append(piece if plain else "")
            if model.is_byte(i):
                self._bytes[i] = int(piece[3:5], 16)
            elif plain:
                self._scores[piece] = model.get_score(i)
                self._ids[piece] = i
        self._byte_ids = {byte: i for i, byte in self._bytes.items()}
        self._numbers = list(map(str, range(len(self._texts))))
        self._compatible = CompatiblePairs(self._texts, self._scores)
        self._lengths = list(map(len, self._texts))
        self._characters = {piece for piece in self._ids if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, i in self._ids.items():
            self._automaton.add_word(piece, (i, len(piece)))
        self._automaton.make_automaton()

    def _known_ids(self, text: str) -> list[int]:
        """Ids of a text whose characters are all in the vocabulary."""
        last = [0] * len(text)  # of the prefix that ends with each character
        last.append(START)  # so before the first character, at index -1
        compatible, done = self._compatible, -1
        for place, (piece, length) in self._automaton.iter(text):
            if place != done and compatible[last[place - length] << 32 | piece]:
                last[place] = piece
                done = place
        ids, place, lengths = [], len(text) - 1, self._lengths
        while place >= 0:
            piece = last[place]
            ids.append(piece)
            place -= lengths[piece]
        ids.reverse()
        return ids

    def __missing__(self, word: str) -> tuple[int, ...]:
        text = SPACE + word
        if self._characters.issuperset(text):
            ids = self._known_ids(text)
        else:
            ids, begin = [], 0
            for i, character in enumerate(text):
                if character not in self._characters:  # stands for its UTF-8 bytes
                    ids += self._known_ids(text[begin:i])
                    ids += map(self._byte_ids.__getitem__, character.encode())
                    begin = i + 1
            ids += self._known_ids(text[begin:])
        ids = tuple(ids)  # which the garbage collector need not visit, unlike lists
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """The ids of ``text`` without begin or end id."""
        if not text:
            return []
        words = text.split(" ")
        if "" in words or SPACE in text:
            words = [word[1:] for word in _WORDS.findall(SPACE + text.replace(" ", SPACE))]
        return list(chain.from_iterable(map(self.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; begin and end ids have none."""
        if self._bytes.keys().isdisjoint(ids):
            text = "".join(map(self._texts.__getitem__, ids))
        else:
            parts, raw = [], bytearray()
            for i in chain(ids, [self.end_id]):
                if i in self._bytes:
                    raw.append(self._bytes[i])
                    continue
                if raw:
                    parts.append(raw.decode(errors="replace"))
                    raw.clear()
                parts.append(self._texts[i])
            text = "".join(parts)
        return text.replace(SPACE, " ").removeprefix(" ")

    def written(self, ids: list[int]) -> str:
        """``ids`` as decimal numbers with single spaces."""
        return " ".join(map(self._numbers.__getitem__, ids))


piece_codec = lru_cache(maxsize=1)(PieceCodec)


def _encoded(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    codec = piece_codec(model_file)
    for batch in batches:
        ids = [[*codec.encode(text.as_py() or ""), codec.end_id] for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    codec = piece_codec(model_file)
    for batch in batches:
        texts = [codec.decode(ids.as_py() or []) for ids in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])


def _round_trip(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    codec = piece_codec(model_file)
    for batch in batches:
        counts, written, texts = [], [], []
        for text in batch.column(1):
            ids = codec.encode(text.as_py() or "")
            ids.append(codec.end_id)
            counts.append(len(ids))
            written.append(sha256(codec.written(ids).encode()).hexdigest())
            texts.append(sha256(codec.decode(ids).encode()).hexdigest())
        columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(written), pa.array(texts)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "ids_sha256", "decoded_sha256"])


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids)``: every text's ids and an end id.  A null or empty text
    is the end id alone.  Repeated rows each get their ids."""
    rows = docs.select(docs[id_col].cast("long"), docs[text_col])
    return rows.mapInArrow(partial(_encoded, model_file=model_file), f"`{id_col}` long, ids array<int>")


def decode_documents(encoded: DataFrame, model_file: str, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, text)`` of a table with an ``ids`` column; null ids are ``''``."""
    rows = encoded.select(encoded[id_col].cast("long"), encoded["ids"])
    return rows.mapInArrow(partial(_decoded, model_file=model_file), f"`{id_col}` long, text string")


def round_trip_digests(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text and return digests of both results.

    ``(id_col, n_tokens, ids_sha256, decoded_sha256)`` lets a tokenized corpus
    be compared with another one's without keeping either.  The ids end with the
    end id.  Null texts count as empty.
    """
    rows = docs.select(docs[id_col].cast("long"), docs[text_col])
    schema = f"`{id_col}` long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(partial(_round_trip, model_file=model_file), schema)
