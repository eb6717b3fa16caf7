"""Words and word shingles of whole Arrow batches as 64-bit numbers.

A word is a run of bytes other than space and ``\\t``-``\\r``; A-Z count as
a-z.  Everything here works on the UTF-8 buffer of an Arrow string column at
once, so a task spends a few nanoseconds per character and never builds a
Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Texts are hashed in slices of about this many bytes, which keeps the working
# arrays small.  A longer text is one slice.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers; distinct inputs stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, row bounds within them)`` of successive slices; a null is an empty text."""
    texts = texts.fill_null("")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    bounds = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    bounds = bounds[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit number per word of a slice, and where each text's words begin and end among them."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    solid = ~_SPACE[data]
    cut = np.zeros(n + 1, bool)  # no word runs on from one text into the next
    cut[bounds] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | cut[1:n]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | cut[1:n]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    total = np.cumsum(_LOWER[data] * _powers(_BASE, n), dtype=np.uint64)
    before = np.where(start > 0, total[start - 1], np.uint64(0))
    words = mix64((total[end] - before) * _powers(_BASE_INVERSE, n)[start])
    return words, np.searchsorted(start, bounds)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[tuple[int, list[np.ndarray]]]:
    """``(first row, sorted distinct shingles of each text)`` of successive slices.

    A text with fewer than ``size`` words has one shingle, its whole word
    sequence; a text without words has none.
    """
    for first, data, bounds in text_slices(texts):
        words, at = word_hashes(data, bounds)
        rolled = np.zeros(max(len(words) - size + 1, 0), np.uint64)
        for k in range(size):
            rolled = rolled * _BASE + words[k : k + len(rolled)]
        rolled = mix64(rolled)
        sets = []
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= size:
                sets.append(np.unique(rolled[a : b - size + 1]))
            elif b > a:
                whole = np.full(1, b - a, np.uint64)
                for k in range(a, b):
                    whole = whole * _BASE + words[k]
                sets.append(mix64(whole))
            else:
                sets.append(np.zeros(0, np.uint64))
        yield first, sets
