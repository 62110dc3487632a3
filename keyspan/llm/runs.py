"""Finds stretches of words that repeat with a period, and collapses them.

Two equal stretches of a text whose neighbours differ on both sides are a
maximal pair. Where their distance is at most a third of their length they
overlap, and together they are a run: a stretch in which every word equals the
one a period before, at least four periods long and not to be extended.

The pairs come from the tree of LCP intervals over the sorted suffixes of a
text, visited from the deepest interval up. An interval lists the positions at
which its words occur, each in the class of the word to its left; when two
intervals are joined, only neighbouring positions of different classes can be a
pair that is near enough.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyspan.llm.words import Texts, Words, plain, slices, windows, words_of

PERIODS = 4      # a run holds its period at least this often
LEAST_WORDS = 6  # and has this many words at least

# Both parts of a pair have this many words at least.
_SEED = LEAST_WORDS - 1


def _nearest(words: np.ndarray) -> np.ndarray | None:
    """How far each position is from the nearest other one with the same next words, or the text's length where there
    is none; ``None`` where no pair can be near enough for its length."""
    seeds = windows(words, _SEED)
    order = np.argsort(seeds, kind="stable")
    same = seeds[order[1:]] == seeds[order[:-1]]
    if not same.any():
        return None
    apart = np.diff(order)[same]
    after = np.full(len(words), len(words))
    before = after.copy()
    after[order[:-1][same]] = before[order[1:][same]] = apart
    near = np.minimum(after, before)
    # All seeds within the first part of a pair occur again, at the pair's distance or nearer.
    places = np.arange(len(words))
    stop = np.minimum.accumulate(np.where(near < len(words), len(words), places)[::-1])[::-1]
    return near if (stop - places + _SEED - 1 >= (PERIODS - 1) * after).any() else None


def _sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes with equal beginnings side by side, and how many words each has in common with the one before it.

    Groups of equal beginnings are split by doubling the length that is compared.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    open_, length = np.arange(n), 1
    here = ahead = words[order]
    rank = np.full(n + 1, -1, np.int32)
    ranks = []
    while True:
        new = np.append(True, (here[1:] != here[:-1]) | (ahead[1:] != ahead[:-1]))
        start = np.flatnonzero(new)
        rank = rank.copy()
        rank[order[open_]] = np.repeat(open_[start], np.diff(np.append(start, len(new))))
        ranks.append(rank)
        open_ = open_[~(new & np.append(new[1:], True))]
        if not len(open_):
            break
        here, ahead = rank[order[open_]], rank[order[open_] + length]
        by = np.lexsort((ahead, here))
        order[open_] = order[open_][by]
        here, ahead = here[by], ahead[by]
        length *= 2
    a, b = order[:-1], order[1:]
    common = np.zeros(n - 1, np.int64)
    for rank in reversed(ranks):
        common += np.where(rank[a + common] == rank[b + common], length, 0)
        length //= 2
    return order, np.append(0, common)


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in ``words``, an array of word hashes, by start and period."""
    near = _nearest(words) if len(words) >= LEAST_WORDS else None
    if near is None:
        return []
    order, common = _sorted_suffixes(words)
    # A position takes part only if its longest common beginning allows for the nearest other place.
    usable = np.flatnonzero((PERIODS - 1) * near[order] <= np.maximum(common, np.append(common[1:], 0)))
    if not len(usable):
        return []
    depth = np.minimum.reduceat(common[:usable[-1] + 1], np.append(0, usable[:-1] + 1)).tolist()
    left = [None, *words[:-1].tolist()]
    found: dict[tuple[int, int], int] = {}

    def join(a: deque, b: deque, length: int) -> deque:
        """The positions of two parts of an interval, whose common beginnings have ``length`` words."""
        few, many = (a, b) if len(a) < len(b) else (b, a)
        for x in few:
            k = len(many) if x > many[-1] else bisect_left(many, x)
            for y in ([many[k - 1]] if k else []) + ([many[k]] if k < len(many) else []):
                period = abs(x - y)
                if max((PERIODS - 1) * period, LEAST_WORDS - period) <= length and left[x] != left[y]:
                    run = min(x, y), length + period
                    found[run] = min(period, found.get(run, period))
        for x in few:
            if x > many[-1]:
                many.append(x)
            else:
                many.insert(bisect_left(many, x), x)
        return many

    intervals: list[tuple[int, deque]] = []
    last: deque | None = None
    for place, length in zip(order[usable].tolist(), depth, strict=True):
        if last is not None:
            while intervals and intervals[-1][0] >= length:
                deeper, before = intervals.pop()
                last = join(before, last, deeper)
            intervals.append((length, last))
        last = deque([place])
    while intervals:
        deeper, before = intervals.pop()
        last = join(before, last, deeper)
    return sorted((start, length, period) for (start, length), period in found.items())


def _joined(texts: Texts, words: Words, dropped: np.ndarray) -> pa.StringArray:
    """The words of each text that are not ``dropped``, with one space between them."""
    size = len(texts.data) + 1
    inside = np.bincount(words.starts[~dropped], minlength=size) - np.bincount(words.ends[~dropped], minlength=size)
    taken = np.cumsum(inside)[:-1] > 0
    kept = np.flatnonzero(~dropped)
    text = np.searchsorted(words.at, kept, side="right")
    gaps = words.ends[kept[:-1][text[:-1] == text[1:]]]  # a word that another follows has white space after it
    data = texts.data.copy()
    data[gaps] = 32
    taken[gaps] = True
    at = np.append(0, np.cumsum(taken))[texts.at].astype(np.int32)
    return pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data[taken]))


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def collapsed_runs(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id_column, runs, collapsed)`` of every row of ``docs``.

    ``runs`` lists start, length and period of each run in words, by start and
    period; words are numbered from 0, end at ASCII white space and are compared
    as they stand. ``collapsed`` holds the words of the text with one space
    between them, less those that a run contains after its first period.

    A null, empty or blank text has no runs and an empty ``collapsed``. Rows are
    neither merged nor dropped, whatever their id, and an empty table gives an
    empty result. Other columns are not read.
    """
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").alias("text"))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = plain(batch.column("text"))
            words = words_of(texts)
            dropped = np.zeros(len(words.hashes), bool)
            runs = []
            for i, begin in enumerate(words.at[:-1].tolist()):
                found = find_runs(words.hashes[begin:words.at[i + 1]])
                for start, length, period in found:
                    dropped[begin + start + period:begin + start + length] = True
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
            yield pa.record_batch([batch.column("id"), pa.array(runs, _RUNS), _joined(texts, words, dropped)],
                                  names=["id", "runs", "collapsed"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(collapse, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, "
                           "collapsed string").withColumnRenamed("id", id_column)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r.length).alias("less"), r.start.alias("start"), r.period.alias("period"))))
    line = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    found = collapsed_runs(docs).select("*", F.get(longest, F.lit(0)).alias("top"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", (-F.col("top.less")).alias("length"), "top.period",
        F.expr("-1000 * top.less div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(line, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
