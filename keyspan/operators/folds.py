"""User-defined folds over keyed records, in arrival order.

Count, sum, max and min have built-in, hot-key-safe forms (see
``keyspan.operators.ordered``). An arbitrary fold ``acc = step(acc, record)``
has no merge step, so the records of one key must pass through one function
call in order. ``fold_by_key`` does this with Spark's shuffle and sort: rows
are hash-partitioned by key and sorted by key and order within each
partition, and ``mapInPandas`` walks the sorted rows in Arrow batches,
carrying each key's accumulator across batch boundaries. Memory stays
bounded by the batch size however many rows a key has; a key's rows are
processed by one task, which is the price of a fold that cannot be merged.
``mergeable_fold_by_key`` takes a merge step as well and spreads a key's rows
over many tasks.

``retractable_fold_by_key`` applies an adder and a subtractor to signed
deltas (``weight`` +1 or -1), the form table aggregates take.
"""

from __future__ import annotations

from typing import Any, Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyspan.operators import ordered


def fold_by_key(df: DataFrame, key: str, order: list[str], init: Callable[[], Any],
                step: Callable[[Any, dict], Any], result_type: T.DataType,
                emit_every: bool = True, partitions: int | None = None) -> DataFrame:
    """Fold each key's records in ``order`` from ``init()`` with ``step``.

    ``step(acc, record)`` gets the previous accumulator and the record as a
    dict of its columns and returns the new accumulator (of ``result_type``;
    a dict where that is a struct). ``keyspan.streaming.folds`` has the same
    fold for streams.
    With ``emit_every`` every input row is returned with its accumulator in
    column ``acc``; otherwise one row per key holds the final one.
    """
    cols = df.columns
    if emit_every:
        out_schema = T.StructType(df.schema.fields + [T.StructField("acc", result_type, True)])
    else:
        out_schema = T.StructType([df.schema[key], T.StructField("acc", result_type, True)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marker = object()
        current, acc = marker, None
        for pdf in batches:
            accs, finished = [], []
            for rec in pdf.to_dict("records"):
                k = rec[key]
                if current is marker or k != current:
                    if current is not marker:
                        finished.append((current, acc))
                    current, acc = k, init()
                acc = step(acc, rec)
                accs.append(acc)
            if emit_every:
                out = pdf[cols].copy()
                out["acc"] = accs
                yield out
            elif finished:
                yield pd.DataFrame(finished, columns=[key, "acc"])
        if not emit_every and current is not marker:
            yield pd.DataFrame([(current, acc)], columns=[key, "acc"])

    parts = [partitions] if partitions else []
    ordered = df.repartition(*parts, key).sortWithinPartitions(key, *order)
    return ordered.mapInPandas(run, out_schema)


def mergeable_fold_by_key(df: DataFrame, key: str, order: list[str], init: Callable[[], Any], step: Callable[[Any, dict], Any],
                          merge: Callable[[Any, Any], Any], result_type: T.DataType,
                          rows_per_range: int = ordered.ROWS_PER_BUCKET) -> DataFrame:
    """The final accumulator of each key, as ``fold_by_key`` gives it, for folds with a ``merge`` step.

    The rows are cut into ranges of the first column of ``order``, a whole
    number. Ranges are folded apart, each from ``init()``, and the accumulators
    of a key are merged in order: ``merge(earlier, later)`` must equal folding
    the later range's records onto the earlier accumulator.
    """
    ranges = ordered.with_bucket(df, ordered.plan_buckets(df, order[0], rows_per_range), order[0])
    part = F.struct(F.col(key).alias("key"), F.col(ordered.BUCKET).alias("range"))
    parts = fold_by_key(ranges.withColumn("_part", part), "_part", order, init, step, result_type, emit_every=False)

    def join(acc: Any, record: dict) -> Any:
        return record["acc"] if acc is None else merge(acc, record["acc"])

    return fold_by_key(parts.select(F.col("_part.key").alias(key), F.col("_part.range").alias("range"), "acc"), key, ["range"],
                       lambda: None, join, result_type, emit_every=False)


def retractable_fold_by_key(deltas: DataFrame, key: str, order: list[str], init: Callable[[], Any],
                            adder: Callable[[Any, dict], Any], subtractor: Callable[[Any, dict], Any],
                            result_type: T.DataType, weight: str = "weight",
                            emit_every: bool = True) -> DataFrame:
    """Fold signed deltas per key: ``adder`` for weight > 0, ``subtractor`` otherwise.

    ``order`` should end with ``weight`` so a retraction precedes the addition
    it pairs with at the same position.
    """
    def step(acc: Any, rec: dict) -> Any:
        return adder(acc, rec) if rec[weight] > 0 else subtractor(acc, rec)

    return fold_by_key(deltas, key, order, init, step, result_type, emit_every)

