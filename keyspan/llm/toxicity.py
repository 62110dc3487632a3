"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios.

Features say whether a text contains an n-gram of characters, taken inside a
word with its borders marked and hashed into a table of fixed size. From
labelled texts every feature gets the log ratio of its smoothed rates in toxic
and other texts; the features that tell the two classes apart best are scaled
by their ratio and weighted by a logistic regression.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyspan.llm.words import folded, powers, slices, words_of

LENGTHS = (4, 5, 6)
TABLE_BITS = 20
FEATURES = 4096
LABELLED_TEXTS = 20_000
SMOOTHING = 1.0
PENALTY = 1e-3


class ToxicityModel(NamedTuple):
    """Weights by hash bucket (zero for buckets that are no feature) and the intercept."""

    weights: np.ndarray
    intercept: float


def _text_features(batch: pa.RecordBatch):
    """For each row the distinct n-gram buckets of its text."""
    texts = folded(batch.column("text"))
    words = words_of(texts)
    data, at = texts
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts] += 1
    np.add.at(inside, words.ends, -1)
    inside = np.cumsum(inside[:-1]).astype(bool)
    # All space counts as one mark, so that n-grams see where a word begins and ends. One more stands after each text.
    data = np.insert(np.where(inside, data, 1), at[1:], 1)
    at = at + np.arange(len(at))
    marked = np.concatenate([[1], data, [1] * max(LENGTHS)]).astype(np.uint64)
    up, down = powers(len(marked) + 1)
    sums = np.zeros(len(marked) + 1, np.uint64)
    np.cumsum(marked * up[:-1], out=sums[1:])
    gaps = np.concatenate([[0], np.cumsum(marked == 1)])
    found = []
    for k, n in enumerate(LENGTHS):
        h = (sums[n:n + len(data)] - sums[:len(data)]) * down[:len(data)]
        h = ((h * np.uint64(0x9E3779B97F4A7C15 + 2 * k)) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)
        # No mark between the first and the last character.
        found.append(np.where(gaps[n - 1:n - 1 + len(data)] == gaps[1:1 + len(data)], h, -1))
    last = np.empty(1 << TABLE_BITS, np.int32)
    for i in range(len(batch)):
        h = np.concatenate([f[at[i]:at[i + 1]] for f in found])
        h = h[h >= 0]
        place = np.arange(len(h), dtype=np.int32)
        last[h] = place
        yield h[last[h] == place]


def train_toxicity(labelled: DataFrame, most: int = LABELLED_TEXTS, features: int = FEATURES) -> ToxicityModel:
    """Learn from ``labelled(doc_id, text, toxic)``.

    At most ``most`` rows, chosen by a hash of their id, take part; they are
    the caller's to bound too when reading whole texts costs. Rows whose label
    is null are left out. Without both labels the model scores every text by
    the labels' share alone, and without any label by 0.
    """
    spark = labelled.sparkSession

    def counts(batches):
        rates = np.zeros((2, 1 << TABLE_BITS), np.int64)
        texts = np.zeros(2, np.int64)
        for batch in slices(batches):
            for toxic, h in zip(batch.column("toxic").to_pylist(), _text_features(batch), strict=True):
                rates[toxic, h] += 1
                texts[toxic] += 1
        on = np.flatnonzero(rates.any(axis=0))
        yield pa.record_batch([pa.array(np.append(on, -1)), *(pa.array(np.append(rates[y, on], texts[y])) for y in (0, 1))],
                              names=["feature", "other", "toxic"])

    rates = (labelled.mapInArrow(counts, "feature long, other long, toxic long").groupBy("feature")
             .agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).toArrow())
    feature, other, toxic = (rates.column(c).to_numpy() for c in ("feature", "other", "toxic"))
    whole = feature == -1
    texts = np.array([other[whole].sum(), toxic[whole].sum()], float)
    weights = np.zeros(1 << TABLE_BITS, np.float32)
    if not texts.all():
        return ToxicityModel(weights, 0.0 if texts[1] else -50.0)
    rate = np.array([(other + SMOOTHING) / (texts[0] + 2 * SMOOTHING), (toxic + SMOOTHING) / (texts[1] + 2 * SMOOTHING)])
    ratio = np.log(rate[1] / rate[0])
    spread = np.sqrt((other + toxic + SMOOTHING) / texts.sum() * (1 / texts[0] + 1 / texts[1]))
    telling = np.where(whole, 0, np.abs(rate[1] - rate[0]) / spread)
    chosen = np.argsort(-telling, kind="stable")[:min(features, len(feature) - 1)]
    column = np.full(1 << TABLE_BITS, -1, np.int32)
    column[feature[chosen]] = np.arange(len(chosen))
    scale = ratio[chosen]
    columns = spark.sparkContext.broadcast(column)

    def sparse(batches):
        for batch in slices(batches):
            found = [np.sort(c[c >= 0]).tobytes() for c in (columns.value[h] for h in _text_features(batch))]
            yield pa.record_batch([batch.column("toxic"), pa.array(found, pa.binary())], names=["toxic", "columns"])

    rows = labelled.mapInArrow(sparse, "toxic int, columns binary").toArrow()
    y = rows.column("toxic").to_numpy().astype(float)
    found = [np.frombuffer(x.as_buffer(), np.int32) for x in rows.column("columns")]
    row, col = np.repeat(np.arange(len(y)), [len(f) for f in found]), np.concatenate(found)
    w, b = _logistic(row, col, scale, y)
    weights[feature[chosen]] = w * scale
    return ToxicityModel(weights, b)


def _logistic(row: np.ndarray, col: np.ndarray, scale: np.ndarray, y: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Penalised logistic regression on rows holding ``scale[col]`` in column ``col``, by accelerated gradient steps."""
    value = scale[col]
    w, b = np.zeros(len(scale)), np.log(y.mean() / (1 - y.mean()))
    size = np.bincount(row, value * value, minlength=len(y))
    # The largest eigenvalue of the Gram matrix bounds the curvature; a few power steps find it.
    u = np.ones(len(scale))
    for _ in range(20):
        u /= max(np.linalg.norm(u), 1e-12)
        u = np.bincount(col, value * np.bincount(row, value * u[col], minlength=len(y))[row], minlength=len(scale))
    rate = 1 / (0.3 * (np.linalg.norm(u) + size.max() + len(y)) / len(y) + PENALTY)
    ahead, ahead_b, t = w.copy(), b, 1.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, value * ahead[col], minlength=len(y)) + ahead_b, -50, 50)))
        gap = (p - y) / len(y)
        w_new = ahead - rate * (np.bincount(col, value * gap[row], minlength=len(scale)) + PENALTY * ahead)
        b_new = ahead_b - rate * gap.sum()
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, ahead_b = w_new + (t - 1) / t_new * (w_new - w), b_new + (t - 1) / t_new * (b_new - b)
        w, b, t = w_new, b_new, t_new
    return w, float(b)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) to ``docs``; a null or empty text scores by the intercept alone."""
    known = docs.sparkSession.sparkContext.broadcast(tuple(model))
    columns = [c for c in docs.columns if c != "score"]
    schema = docs.select(*columns).withColumn("score", F.lit(0.0)).schema

    def score(batches):
        weights, intercept = known.value
        for batch in slices(batches):
            total = np.array([weights[h].sum(dtype=float) for h in _text_features(batch)])
            value = 1 / (1 + np.exp(-np.clip(total + intercept, -50, 50)))
            yield pa.record_batch([*batch.columns, pa.array(value, pa.float64())], names=[*batch.schema.names, "score"])

    return docs.select(*columns).mapInArrow(score, schema)


def labelled_texts(docs: DataFrame, labels: DataFrame, learn: Column, most: int = LABELLED_TEXTS) -> DataFrame:
    """``(doc_id, text, toxic)`` of up to ``most`` labelled documents, chosen by a hash of their id.

    ``learn`` is a condition on ``doc_id``. The bound keeps the chosen ids
    small enough to be sent to every task that reads documents.
    """
    chosen = (labels.where(learn & F.col("toxic").isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def _split() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5


def toxic_documents(spark, base_dir: str) -> DataFrame:
    """Toxicity of all documents; one in five, by a checksum of its id, is held out from learning."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    model = train_toxicity(labelled_texts(docs, labels, _split() != 0))
    return toxicity_scores(docs.select("doc_id", "text"), model).select(
        "doc_id", (_split() == 0).alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
