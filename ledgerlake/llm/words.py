"""Whole-text word arithmetic on Arrow batches: word spans, word hashes, window hashes.

A word is a maximal run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. All functions work on the UTF-8 bytes of one
text at a time with numpy, so memory is bounded by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# One fixed random value per byte, and an odd multiplier with its inverse modulo
# 2^64: a word's hash is the sum of its bytes' values times powers of the
# multiplier, counted from the start of the word.
_BYTE_VALUES = np.random.default_rng(20240229).integers(0, 2**64, 256, np.uint64)
_LOWER_BYTES = np.arange(256, dtype=np.uint8)
_LOWER_BYTES[65:91] += 32
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)


class _Powers:
    """Powers of a multiplier modulo 2^64, extended as longer texts come."""

    def __init__(self, base: int) -> None:
        self._base, self._table = np.uint64(base), np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self._table) < n:
            steps = np.full(max(n, 2 * len(self._table)), self._base, np.uint64)
            steps[0] = 1
            self._table = np.multiply.accumulate(steps)
        return self._table[:n]


_UP, _DOWN = _Powers(_MULTIPLIER), _Powers(_INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them can be used alone."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def texts(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The bytes of every text of an Arrow string column; a null text is empty."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    for chunk in chunks:
        chunk = chunk.cast(pa.large_binary())
        offsets = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(chunk.buffers()[2], np.uint8) if chunk.buffers()[2] else np.zeros(0, np.uint8)
        valid = chunk.is_valid().to_numpy(zero_copy_only=False)
        for i in range(len(chunk)):
            yield data[offsets[i] : offsets[i + 1]] if valid[i] else data[:0]


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte positions of the words of one text."""
    inside = np.empty(len(data) + 2, np.int8)
    inside[0] = inside[-1] = 0
    inside[1:-1] = ~SPACE[data]
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of every word; ``lower`` reads A-Z as a-z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    values = _BYTE_VALUES[_LOWER_BYTES[data] if lower else data]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * _UP.upto(len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _DOWN.upto(len(data))[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every window of ``size`` consecutive words; none when there are fewer."""
    n = len(words) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _UP.upto(len(words)), out=sums[1:])
    return mix((sums[size:] - sums[:n]) * _DOWN.upto(n))


def shingle_set(data: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word windows, A-Z read as a-z.

    A text of fewer than ``size`` words has its whole word sequence as its only
    member; a text without words has none.
    """
    hashes = word_hashes(data, *word_spans(data), lower=True)
    windows = window_hashes(hashes, min(size, len(hashes))) if len(hashes) else hashes
    if 0 < len(hashes) < size:  # a short sequence never equals a full window
        windows = mix(windows + np.uint64(len(hashes)))
    return np.unique(windows)
