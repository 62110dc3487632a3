"""Occurrence counts in a fixed number of hash buckets, summed over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SEGMENT = 1 << 14
MOST = np.iinfo(np.uint16).max
_SCHEMA = pa.schema([("segment", pa.int32()), ("counts", pa.binary())])


def bucket_counts(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                  buckets: int) -> np.ndarray:
    """How many of the hashes drawn from the rows of ``df`` fall in each of ``buckets`` buckets, 65,535 standing for more.

    ``buckets`` is a power of two and at least 16,384; it bounds what every
    task holds and what the caller receives, whatever the size of ``df``. Each
    task counts in an array of its own, and the arrays are summed by segment.
    """
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for h in hashes(batch):
                np.add.at(total, (h & np.uint64(buckets - 1)).astype(np.int64), 1)
        parts = [p.tobytes() for p in total.reshape(-1, SEGMENT)] if total.any() else []
        yield pa.record_batch([pa.array(range(len(parts)), pa.int32()),
                               pa.array([pa.compress(p, "zstd", asbytes=True) for p in parts], pa.binary())],
                              schema=_SCHEMA)

    def add(key, batches):
        total = np.zeros(SEGMENT, np.int64)
        for batch in batches:
            for p in batch.column("counts"):
                total += np.frombuffer(pa.decompress(p.as_py(), SEGMENT * 8, "zstd", asbytes=True), np.int64)
        counts = np.minimum(total, MOST).astype(np.uint16).tobytes()
        yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([counts], pa.binary())],
                              schema=_SCHEMA)

    def add_all(key, table):
        return pa.Table.from_batches(list(add(key, table.to_batches())))

    parts = (df.mapInArrow(count, "segment int, counts binary")
             .groupBy("segment").applyInArrow(add_all, "segment int, counts binary").collect())
    total = np.zeros(buckets, np.uint16)
    for p in parts:
        total[p.segment * SEGMENT:(p.segment + 1) * SEGMENT] = np.frombuffer(p.counts, np.uint16)
    return total
