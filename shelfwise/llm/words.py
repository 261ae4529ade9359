"""Word hashes of whole texts, computed on Arrow buffers instead of Python strings.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased.  Every word gets a 64-bit hash
of its bytes.  A batch of texts is hashed with a few array operations, so the
cost is that of reading the bytes, not of making a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed at once; longer texts are hashed in parts, cut between words.
SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for i below ``n``.  Those for a slice are kept."""
    if base not in _powers or n > 2 * SLICE_BYTES:
        steps = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        powers = np.multiply.accumulate(steps)
        if n > 2 * SLICE_BYTES:  # a word of that length
            return powers[:n]
        _powers[base] = powers
    return _powers[base][:n]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; each ``seed`` is a hash function of its own."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive slices of a string array: the first row, the UTF-8 bytes and
    the byte offset of each text plus the end.  Null texts count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return
    texts = texts.fill_null("").cast(pa.large_string())
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def parts_of(data: np.ndarray) -> Iterator[np.ndarray]:
    """A long text in parts of about ``SLICE_BYTES``, cut at white space."""
    begin = 0
    while begin < len(data):
        end = begin + SLICE_BYTES
        while end < len(data) and not (space := _SPACE[data[end : end + SLICE_BYTES]]).any():
            end += SLICE_BYTES
        end = end + int(space.argmax()) if end < len(data) else len(data)
        yield data[begin:end]
        begin = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in text order, and how many words each text has."""
    if len(offsets) == 2 and len(data) > 2 * SLICE_BYTES:
        parts = [_word_hashes(part, np.array([0, len(part)]))[0] for part in parts_of(data)]
        return np.concatenate(parts), np.array([sum(map(len, parts))])
    return _word_hashes(data, offsets)


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    word = ~_SPACE[data]
    joined = np.zeros(n + 1, bool)  # a word goes on from byte i - 1 to byte i
    np.logical_and(word[1:], word[:-1], out=joined[1:n])
    joined[offsets] = False
    starts = np.flatnonzero(word & ~joined[:n])
    ends = np.flatnonzero(word & ~joined[1:]) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, n), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, n)[starts])
    return hashes, np.diff(np.searchsorted(starts, offsets))


def distinct_per_text(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and how many each has."""
    hashes = hashes.copy()
    ends = np.cumsum(counts)
    for start, end in zip((ends - counts).tolist(), ends.tolist(), strict=True):
        hashes[start:end].sort()  # many short sorts beat one long one
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[(ends - counts)[counts > 0]] = True
    kept = np.concatenate(([0], np.cumsum(fresh)))
    return hashes[fresh], kept[ends] - kept[ends - counts]


def shingles(hashes: np.ndarray, counts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``words`` consecutive words per text, as hashes.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    ends = np.cumsum(counts)
    starts = ends - counts
    n = len(hashes)
    value = np.zeros(n, np.uint64)
    left = np.repeat(ends, counts) - np.arange(n)  # words from here to the end of the text
    for step in range(words):
        there = left > step
        following = np.zeros(n, np.uint64)
        following[: n - step] = hashes[step:]
        value = np.where(there, mix(value ^ following, step + 1), value)
    keep = left >= words
    keep[starts[(counts > 0) & (counts < words)]] = True
    kept = np.concatenate(([0], np.cumsum(keep)))
    return distinct_per_text(value[keep], kept[ends] - kept[starts])
