"""Benchmark decontamination by greedy string tiling.

A document is contaminated by a test text when tiles, runs of words that both
share and that do not overlap in either, cover enough of the test text. Tiles
may stand in any order, so reordered passages are found too. Documents and test
texts meet only where they share a run of the shortest tile length. A test text
with fewer words than that is one tile as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyspan.llm.words import folded, powers, slices, windows, words_of

SHORTEST_TILE = 5
PERCENT = 50
BLOCK_BYTES = 16 << 20
_FILTER = 1 << 22


def greedy_tiles(test: np.ndarray, text: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """``(start in test, start in text, length)`` of the tiles of two arrays of word hashes.

    The longest unmarked match is marked again and again until none has
    ``shortest`` words. Matches of one length are found by their running
    Karp-Rabin hashes; the longest length by bisection.
    """
    up, down = powers(max(len(test), len(text)) + 1)
    sums = [np.append(np.uint64(0), np.cumsum(x * up[:len(x)])) for x in (test, text)]
    marks = [np.zeros(len(x) + 1, np.int64) for x in (test, text)]

    def matches(length: int):
        found = []
        for s, mark in zip(sums, marks, strict=True):
            n = len(s) - length
            used = np.append(0, np.cumsum(mark[:-1]))
            free = np.flatnonzero(used[length:] == used[:-length]) if n > 0 else np.zeros(0, int)
            found.append((free, (s[free + length] - s[free]) * down[free]))
        (a, ha), (b, hb) = found
        order = np.argsort(hb, kind="stable")
        return a[np.isin(ha, hb)], ha, a, b[order], hb[order]

    tiles = []
    longest = min(len(test), len(text))
    while longest >= shortest:
        low, high = shortest - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            if len(matches(middle)[0]):
                low = middle
            else:
                high = middle - 1
        if low < shortest:
            break
        longest = low
        starts, ha, a, b, hb = matches(longest)
        for i in starts:
            if marks[0][i:i + longest].any():
                continue
            h = ha[np.searchsorted(a, i)]
            for j in b[np.searchsorted(hb, h, "left"):np.searchsorted(hb, h, "right")]:
                if not marks[1][j:j + longest].any():
                    marks[0][i:i + longest] = marks[1][j:j + longest] = 1
                    tiles.append((int(i), int(j), longest))
                    break
        longest -= 1
    return tiles


def _overlaps(docs: DataFrame, tests: pa.Table, shortest: int, percent: int) -> DataFrame:
    """Contaminated documents for one block of test texts."""
    words = words_of(folded(tests.column("text").combine_chunks()))
    items = [words.hashes[a:b] for a, b in zip(words.at, words.at[1:])]
    widths = np.array([min(shortest, len(x)) for x in items], int)
    seeded = []
    for width in np.unique(widths[widths > 0]).tolist():
        of = np.flatnonzero(widths == width)
        seeds = [windows(items[i], width) for i in of]
        owner = np.repeat(of, [len(s) for s in seeds])
        start = np.concatenate([np.arange(len(s)) for s in seeds])
        seeds = np.concatenate(seeds)
        order = np.argsort(seeds, kind="stable")
        filter_ = np.zeros(_FILTER, bool)
        filter_[(seeds & np.uint64(_FILTER - 1)).astype(np.int64)] = True
        seeded.append((width, seeds[order], owner[order], start[order], filter_))
    known = docs.sparkSession.sparkContext.broadcast((tests.column("item_id").to_pylist(), items, seeded))
    tile = pa.list_(pa.struct([("item_start", pa.int32()), ("doc_start", pa.int32()), ("length", pa.int32())]))
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", tile)])

    def find(batches):
        ids, items, seeded = known.value
        for batch in slices(batches):
            words = words_of(folded(batch.column("text")))
            rows = []
            for width, seeds, owner, start, filter_ in seeded:
                runs = windows(words.hashes, width)
                at = np.flatnonzero(filter_[(runs & np.uint64(_FILTER - 1)).astype(np.int64)])
                low, high = np.searchsorted(seeds, runs[at], "left"), np.searchsorted(seeds, runs[at], "right")
                doc = np.searchsorted(words.at, at, side="right") - 1
                on = (high > low) & (at + width <= words.at[doc + 1])
                at, doc, low, many = at[on], doc[on], low[on], (high - low)[on]
                place = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                at, doc, item, seed = np.repeat(at, many), np.repeat(doc, many), owner[place], start[place]
                order = np.lexsort((at, item, doc))
                at, doc, item, seed = at[order], doc[order], item[order], seed[order]
                pair = doc * len(items) + item
                edges = np.append(np.flatnonzero(np.diff(pair, prepend=-1)), len(pair))
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    test = items[item[a]]
                    # Only words in a shared run can be in a tile; they bound the coverage before tiling.
                    shared = np.unique(seed[a:b, None] + np.arange(width))
                    if 100 * len(shared) < percent * len(test):
                        continue
                    near = np.unique(at[a:b, None] + np.arange(width))
                    gap = np.flatnonzero(np.diff(near) > 1) + 1
                    # A value that is no word of the test stands between parts of the text that are apart.
                    text = np.insert(words.hashes[near], gap, np.uint64(0))
                    where = np.insert(near, gap, -1) - words.at[doc[a]]
                    tiles = greedy_tiles(test, text, width)
                    covered = sum(t[2] for t in tiles)
                    if 100 * covered >= percent * len(test):
                        rows.append({"doc_id": batch.column("doc_id")[int(doc[a])].as_py(), "item_id": ids[item[a]],
                                     "coverage": covered / len(test),
                                     "tiles": [{"item_start": i, "doc_start": int(where[j]), "length": n}
                                               for i, j, n in sorted(tiles)]})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return docs.mapInArrow(find, "doc_id long, item_id long, coverage double, "
                                 "tiles array<struct<item_start int, doc_start int, length int>>")


def contaminated(docs: DataFrame, tests: DataFrame, shortest: int = SHORTEST_TILE, percent: int = PERCENT,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(doc_id, item_id, coverage, tiles)`` for every document of ``docs(doc_id, text)`` that holds a test text.

    Tiles of ``shortest`` or more words cover at least ``percent`` % of the
    words of the text ``item_id`` of ``tests(item_id, text)``. Starts and
    lengths are in words. The test texts are read in blocks of about
    ``block_bytes``, each sent to all tasks and matched with all documents.

    Null and empty texts match nothing. A test text with fewer than ``shortest``
    words is found where all its words stand in order.
    Repeated documents and repeated test texts each give rows of their own.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    tests = tests.select(F.col("item_id").cast("long"), "text").where("text is not null")
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    found = None
    for k in range(blocks):
        block = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        part = _overlaps(docs, block, shortest, percent)
        found = part if found is None else found.unionByName(part)
    return found


def contaminated_documents(spark, base_dir: str) -> DataFrame:
    """All documents that hold a text of the benchmark, with the tiles that show it."""
    return contaminated(spark.read.parquet(f"{base_dir}/documents.parquet"),
                        spark.read.parquet(f"{base_dir}/benchmark.parquet"))
