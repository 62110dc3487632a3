"""Logs that land file by file, for tests of streams."""

from __future__ import annotations

import os
from bisect import bisect_left

import pyarrow.parquet as pq

from keyspan.sources.logs import log_path


def land(src_dir: str, name: str, landing: str, parts: int, cuts: list[int] | None = None) -> list[str]:
    """Copy a log into ``parts`` files cut by arrival order, and return their paths (not yet visible).

    ``cuts`` names the first ``seq`` of every file but the first, for logs that are to land together.
    """
    table = pq.read_table(log_path(src_dir, name)).sort_by("seq")
    seqs = table["seq"].to_pylist()
    at = [bisect_left(seqs, c) for c in cuts] if cuts else [i * len(seqs) // parts for i in range(1, parts)]
    paths = []
    for i, (begin, end) in enumerate(zip([0, *at], [*at, len(seqs)])):
        paths.append(os.path.join(landing, f".{name}-{i:03d}.parquet.tmp"))
        pq.write_table(table.slice(begin, end - begin), paths[-1])
    return paths


def publish(path: str, t: int) -> None:
    """Make a landed file visible, as modified at ``t``."""
    final = path.replace("/.", "/").replace(".tmp", "")
    os.rename(path, final)
    os.utime(final, (t, t))


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
