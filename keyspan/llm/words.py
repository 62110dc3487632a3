"""Word and shingle hashes of whole texts, computed on Arrow batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z folded to lower case; every other character
counts as it stands. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True

# The multiplier of the polynomial byte hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash multiplier and of its inverse."""
    if len(_powers[0]) < n:
        size = n + n // 4
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Texts(NamedTuple):
    """The bytes of some texts; text ``i`` is ``data[at[i]:at[i + 1]]``."""

    data: np.ndarray
    at: np.ndarray


class Words(NamedTuple):
    """Word hashes of some texts; text ``i`` has ``hashes[at[i]:at[i + 1]]``."""

    hashes: np.ndarray
    at: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def plain(column: pa.Array) -> Texts:
    """The bytes of a text column as they stand; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return Texts(data, at - at[0])


def folded(column: pa.Array) -> Texts:
    """The bytes of a text column with A-Z in lower case; null counts as empty."""
    data, at = plain(column)
    return Texts(_FOLD[data], at)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``; equal bytes give equal hashes."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def words_of(texts: Texts) -> Words:
    data, at = texts
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    first, last = ~space, ~space
    first[1:] &= space[:-1] | edge[1:-1]
    last[:-1] &= space[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(span_hashes(data, starts, ends), np.searchsorted(starts, at), starts, ends)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a part holds about ``most`` bytes of text or one longer text."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < len(batch):
            done = size[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(size, done + most, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` values in order."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out = mix(out * np.uint64(3) + hashes[k:n + k])
    return out


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; a shorter text is one shingle."""
    if 0 < len(hashes) < width:
        width = len(hashes)
    return np.unique(windows(hashes, width)) if len(hashes) else hashes
