"""Words of whole Arrow text columns as numpy arrays, without a Python object per word.

A document's bytes are split at separator bytes. Each word gets a 64-bit hash, computed from
running sums over the bytes, so that hashing costs a few vector operations per megabyte.
Null texts have no words. Text is UTF-8; separators are ASCII.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = bytes([0x20, *range(0x09, 0x0E)])
BETWEEN_SPACES = np.array([b not in SPACES for b in range(256)])
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(fold: bool) -> np.ndarray:
    values = np.arange(256, dtype=np.uint64)
    if fold:
        values[65:91] += np.uint64(32)
    return mix((values + np.uint64(1)) * np.uint64(_BASE)) | np.uint64(1)


_VALUES = {fold: _byte_values(fold) for fold in (True, False)}
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of each part have about ``most_bytes`` at most (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        lo = 0
        while lo < batch.num_rows:
            before = int(ends[lo - 1]) if lo else 0
            hi = max(lo + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            yield batch.slice(lo, hi - lo)
            lo = hi


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in one array, and where each document begins (one more entry than rows)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


class Words(NamedTuple):
    """start, end: byte range of each word; hash: its 64-bit hash; first: index of each document's first word, and the end."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def document(self) -> np.ndarray:
        """For each word, the row number of its document."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray = BETWEEN_SPACES, fold: bool = True) -> Words:
    """The words of all documents; ``in_word`` says for each byte value whether it belongs to words.

    With ``fold``, A-Z hash like a-z.
    """
    inside = in_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(start), np.uint64)
    lo = 0
    while lo < len(start):
        at = start[lo]
        hi = max(lo + 1, int(np.searchsorted(end, at + _BLOCK, "right")))
        n = int(end[hi - 1] - at)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[fold][data[at : at + n]] * _power(_BASE, n), out=sums[1:])
        a, b = start[lo:hi] - at, end[lo:hi] - at
        hashes[lo:hi] = mix((sums[b] - sums[a]) * _power(_BASE_INVERSE, n)[a])
        lo = hi
    return Words(start, end, hashes, np.searchsorted(start, bounds))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` consecutive words of one document, and the index of each window's first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(n, size, np.uint64)
    for j in range(size):
        total = total * np.uint64(_BASE) + words.hash[j : j + n]
        total ^= total >> np.uint64(29)
    document = words.document()
    at = np.flatnonzero(document[:n] == document[size - 1 :])
    return mix(total[at]), at


def prefix_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives the hashes of many byte ranges of ``data``; equal ranges have equal hashes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[False][data] * _power(_BASE, len(data)), out=sums[1:])
    inverse = _power(_BASE_INVERSE, len(data))
    return lambda start, stop: mix((sums[stop] - sums[start]) * inverse[start])
