"""Arrays of 64-bit integers as compressed blobs, for rows that carry many values at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(arrays: list[np.ndarray]) -> bytes:
    """Arrays of 64-bit integers as compressed byte planes."""
    head = np.array([len(a) for a in arrays], np.int64).tobytes()
    return head + pa.compress(b"".join(a.view(np.uint8).reshape(-1, 8).T.tobytes() for a in arrays), "zstd", asbytes=True)


def unpack(blob: bytes, n: int) -> list[np.ndarray]:
    """The ``n`` arrays of a blob, unsigned."""
    sizes = np.frombuffer(blob[:8 * n], np.int64)
    raw = np.frombuffer(pa.decompress(blob[8 * n:], int(sizes.sum()) * 8, "zstd", asbytes=True), np.uint8)
    cuts = np.cumsum(sizes * 8)[:-1]
    return [np.ascontiguousarray(p.reshape(8, -1).T).reshape(-1).view(np.uint64) for p in np.split(raw, cuts)]


def steps(x: np.ndarray) -> np.ndarray:
    """The differences of neighbours, from 0 on; ascending values pack well this way."""
    return np.diff(x, prepend=x.dtype.type(0))
