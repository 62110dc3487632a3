"""Mines hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are inner products of whole-number vectors. Each vector is stored with
its norm and its angles to a few reference directions. By the triangle
inequality these bound the angle between two vectors, hence its cosine, hence
with the norms their score. Vectors are scanned in small blocks of similar
direction, and only blocks whose bounds overlap a wanted window of scores are
scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyspan.llm.storage import sent_if_small, stored

SCALE = 256                # a component x counts as floor(SCALE * x)
REFERENCES = 8             # reference directions, chosen among
REFERENCE_SAMPLE = 1024    # this many vectors
SHARD_VECTORS = 1 << 15    # vectors and
SHARD_ANCHORS = 1 << 16    # anchors that meet in one task at most
ANCHORS_AT_ONCE = 2048
BLOCK = 256                # vectors that share their bounds

# Stored angles are rounded to 32 bits; bounds are widened by more than any rounding.
_ANGLE_SLACK = 1e-6
_SCORE_SLACK = 1e-9

_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _directions(sample: pa.Table) -> dict[int, np.ndarray]:
    """Unit vectors for each length of vector in ``sample``, each as far as possible from those chosen before."""
    by_length: dict[int, list] = {}
    for x in sample.column("embedding").to_pylist():
        if any(x):
            by_length.setdefault(len(x), []).append(np.array(x) / np.abs(x).max())
    chosen = {}
    for length, rows in by_length.items():
        x = np.array(rows)
        x /= np.linalg.norm(x, axis=1)[:, None]
        picked, nearest = [0], x @ x[0]
        while len(picked) < min(REFERENCES, len(x)):
            picked.append(int(nearest.argmin()))
            nearest = np.maximum(nearest, x @ x[picked[-1]])
        chosen[length] = x[picked]
    return chosen


def _packed(values: np.ndarray) -> list[bytes]:
    """Rows of whole numbers as bytes, in the narrowest of the types that hold them all."""
    most = np.abs(values).max(initial=0)
    kind = np.int16 if most < 1 << 15 else np.int32 if most < 1 << 31 else np.int64
    return [row.tobytes() for row in values.astype(kind)]


def _unpacked(column: pa.ChunkedArray, length: int) -> np.ndarray:
    rows = column.to_pylist()
    if len({len(r) for r in rows}) == 1:
        return np.frombuffer(b"".join(rows), f"i{len(rows[0]) // length}").reshape(-1, length)
    return np.array([np.frombuffer(r, f"i{len(r) // length}") for r in rows], np.int64)


def with_angles(vectors: DataFrame) -> DataFrame:
    """``vectors(vec_id, label, anchor, embedding)`` as a stored table of whole-number vectors with norms and angles."""
    sample = vectors.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCE_SAMPLE).toArrow()
    known = vectors.sparkSession.sparkContext.broadcast(_directions(sample))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
            starts = np.cumsum(lengths) - lengths
            flat = column.flatten().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                values = np.clip(np.floor(SCALE * flat[starts[rows][:, None] + np.arange(length)]), -2.0 ** 62, 2.0 ** 62)
                norms = np.linalg.norm(values, axis=1)
                directions = known.value.get(length, np.eye(1, length))
                cosines = values @ directions.T / np.maximum(norms, 1)[:, None]
                angles = np.arccos(np.clip(cosines, -1, 1)).astype(np.float32)
                picked = batch.take(pa.array(rows))
                yield pa.record_batch([
                    *(picked.column(c) for c in ("vec_id", "label", "anchor")), pa.array(np.full(len(rows), length, np.int32)), pa.array(norms),
                    pa.array([a.tobytes() for a in angles], pa.binary()), pa.array(_packed(values), pa.binary())],
                    names=["vec_id", "label", "anchor", "length", "norm", "angles", "components"])

    return stored(vectors.mapInArrow(
        measure, "vec_id long, label long, anchor boolean, length int, norm double, angles binary, components binary"), "vector-angles")


class Side(NamedTuple):
    """Some vectors of one length."""

    ids: np.ndarray
    labels: np.ndarray
    norms: np.ndarray
    angles: np.ndarray
    components: np.ndarray

    def at(self, rows) -> Side:
        return Side(*(x[rows] for x in self))


def _side(table: pa.Table) -> Side:
    length = table.column("length")[0].as_py()
    angles = np.frombuffer(b"".join(table.column("angles").to_pylist()), np.float32).reshape(len(table), -1)
    return Side(*(table.column(c).to_numpy() for c in ("vec_id", "label", "norm")), angles.astype(float),
                _unpacked(table.column("components"), length))


def score_bounds(anchors: Side, vectors: Side, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that each anchor may have with the vectors of each block, never too narrow."""
    near = np.zeros((len(anchors.ids), len(starts)))
    far = np.full(near.shape, np.pi)
    for k in range(vectors.angles.shape[1]):
        own = anchors.angles[:, k, None]
        low, high = (f.reduceat(vectors.angles[:, k], starts) for f in (np.minimum, np.maximum))
        near = np.maximum(near, np.maximum(own - high, low - own))
        far = np.minimum(far, np.minimum(own + high, 2 * np.pi - own - low))
    top, bottom = np.cos(np.maximum(near - _ANGLE_SLACK, 0)), np.cos(np.minimum(far + _ANGLE_SLACK, np.pi))
    least, most = (f.reduceat(vectors.norms, starts) for f in (np.minimum, np.maximum))
    norms = anchors.norms[:, None]
    slack = _SCORE_SLACK * norms * most + 1
    return norms * bottom * np.where(bottom < 0, most, least) - slack, norms * top * np.where(top < 0, least, most) + slack


def _scores(anchors: Side, vectors: Side) -> np.ndarray:
    """Inner products, exact while they fit 64 bits."""
    if anchors.norms.max() * vectors.norms.max() < 2.0 ** 52:
        return (anchors.components.astype(float) @ vectors.components.T.astype(float)).astype(np.int64)
    return anchors.components.astype(np.int64) @ vectors.components.T.astype(np.int64)


def _first(found: list[np.ndarray], most: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The ``most`` best of each window among ``found`` (window, id, score), and which are the last of a full window."""
    order = np.lexsort((found[1], -found[2], found[0]))
    window, ids, scores = (x[order] for x in found)
    rank = np.arange(len(window)) - np.searchsorted(window, window)
    kept = rank < most
    return [window[kept], ids[kept], scores[kept]], rank[kept] == most - 1


def best_in_windows(anchors: Side, vectors: Side, low: np.ndarray, high: np.ndarray, same: bool,
                    most: int) -> list[np.ndarray]:
    """For every window of every anchor (a row of ``low`` and ``high``) the ``most`` best vectors that score within it.

    Only vectors of the anchor's label count if ``same``, else only those of
    others; ties go to the smaller id, and the anchor itself never counts.
    Returns window numbers (counted along the rows), ids and scores.
    """
    order = np.lexsort((vectors.angles.min(axis=1), vectors.angles.argmin(axis=1)))
    vectors = vectors.at(order)
    starts = np.arange(0, len(order), BLOCK)
    lower, upper = score_bounds(anchors, vectors, starts)
    width = low.shape[1]
    wanted = low.copy()  # rises to the score that a vector must reach to be among the best
    kept = [np.zeros(0, np.int64)] * 3
    fresh: list[list[np.ndarray]] = []
    held = 0

    def settle() -> None:
        nonlocal kept, fresh, held
        kept, last = _first([np.concatenate(x) for x in zip(kept, *fresh, strict=True)], most)
        wanted.reshape(-1)[kept[0][last]] = kept[2][last]
        fresh, held = [], 0

    for block in np.argsort(-upper.max(axis=0), kind="stable").tolist():
        overlap = (upper[:, block, None] >= wanted) & (lower[:, block, None] <= high) & (low <= high)
        rows = np.flatnonzero(overlap.any(axis=1))
        if not len(rows):
            continue
        some, part = anchors.at(rows), vectors.at(slice(starts[block], starts[block] + BLOCK))
        scores = _scores(some, part)
        allowed = ((some.labels[:, None] == part.labels) == same) & (some.ids[:, None] != part.ids)
        for w in range(width):
            r, c = np.nonzero(allowed & (scores >= wanted[rows, w, None]) & (scores <= high[rows, w, None]))
            if len(r):
                found, last = _first([rows[r] * width + w, part.ids[c], scores[r, c]], most)
                full = found[0][last]
                wanted.reshape(-1)[full] = np.maximum(wanted.reshape(-1)[full], found[2][last])
                fresh.append(found)
                held += len(found[0])
        if held > 4 * most * low.size:
            settle()
    if fresh:
        settle()
    return kept


def _windows(column: pa.ChunkedArray, fill: int) -> np.ndarray:
    rows = column.to_pylist()
    width = max(map(len, rows))
    return np.array([r + [fill] * (width - len(r)) for r in rows], np.int64)


def _searched(vectors: DataFrame, anchors: DataFrame, by: list[str], same: bool, most: int) -> DataFrame:
    """``(anchor_id, window, vec_id, score)``: the best vectors in the windows ``low[i]`` to ``high[i]`` of ``anchors``.

    Anchors meet the vectors that equal them in ``by``. Both are dealt to
    shards by a hash of their id, and each task takes one shard of either.
    """
    shards = vectors.groupBy(*by).agg(F.ceil(F.count("*") / SHARD_VECTORS).cast("int").alias("shards"))
    shards = sent_if_small(stored(shards, "shards"))
    blocks = -(-anchors.count() // SHARD_ANCHORS) or 1
    keys = [*by, "shard", "block"]
    left = (vectors.join(shards, by).withColumn("shard", F.pmod(F.xxhash64("vec_id"), "shards"))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).drop("shards"))
    right = (anchors.join(shards, by).withColumn("shard", F.explode(F.expr("sequence(0L, shards - 1L)")))
             .withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)).cast("int")))
    right = right.select(*(F.col(c).alias(c) for c in right.columns if c != "shards"))  # columns of its own, for the cogroup

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            part = _side(left)
            for begin in range(0, len(right), ANCHORS_AT_ONCE):
                rows = right.slice(begin, ANCHORS_AT_ONCE)
                some, low, high = _side(rows), _windows(rows.column("low"), _MOST), _windows(rows.column("high"), _LEAST)
                window, ids, scores = best_in_windows(some, part, low, high, same, most)
                found.append([some.ids[window // low.shape[1]], window % low.shape[1], ids, scores])
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 4
        return pa.table([pa.array(x, pa.int64()) for x in columns], names=["anchor_id", "window", "vec_id", "score"])

    parts = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        search, "anchor_id long, window long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return parts.withColumn("rank", rank).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows that ``anchors`` selects.

    ``vectors`` holds ``vec_id``, ``label`` (a whole number) and ``embedding``;
    ``anchors`` is a condition on ``vec_id``. A component x counts as
    floor(256 * x), and a row's score is its inner product with the anchor. An
    anchor's positives are the ``positives`` best other rows of its label. Each
    is followed by the ``negatives`` best rows of other labels that score from
    ``low`` to ``high`` percent of it. Ties go to the smaller id.

    Rows without an id, label or vector take no part, nor do empty vectors and
    those with a null, infinite or NaN component. Vectors of different lengths
    are not compared. Of the rows that share an id, the one with the smallest
    label, then vector, takes part. An anchor without positives or negatives
    gives no row, and an empty table gives an empty result. Scores must fit 64
    bits.
    """
    x = F.col("embedding")
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(x) > 0)
              & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))))
    row = F.min(F.struct(F.col("label").cast("long").alias("label"), x.alias("embedding"), anchors.alias("anchor")))
    rows = vectors.where(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(row.alias("row"))
    known = with_angles(rows.select("vec_id", "row.label", "row.anchor", F.col("row.embedding").cast("array<double>").alias("embedding")))
    chosen = stored(known.where("anchor"), "anchors")
    everything = chosen.withColumns({"low": F.array(F.lit(int(_LEAST))), "high": F.array(F.lit(int(_MOST)))})
    best = stored(_searched(known, everything, ["length", "label"], True, positives), "positives")

    # Percentages are taken of hundreds and rest apart, so that large scores do not overflow.
    score = F.col("score")
    hundreds, rest = F.floor(score / F.lit(100).cast("decimal(3)")).cast("long"), F.pmod(score, F.lit(100))
    window = F.struct("rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                      (hundreds * low + F.ceil(rest * low / 100)).alias("low"),
                      (hundreds * high + F.floor(rest * high / 100)).alias("high"))
    windows = best.groupBy("anchor_id").agg(F.array_sort(F.collect_list(window)).alias("w"))
    near = chosen.join(windows, F.col("vec_id") == F.col("anchor_id")).select(
        *chosen.columns, F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    found = _searched(known, near, ["length"], False, negatives)
    return (found.join(windows, "anchor_id").withColumn("p", F.get("w", F.col("window").cast("int")))
            .select("anchor_id", "p.positive_id", "rank", F.col("vec_id").alias("negative_id"), "p.positive_score",
                    F.col("score").alias("negative_score")))
