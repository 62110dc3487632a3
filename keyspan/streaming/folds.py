"""User-defined folds over keyed streams, in arrival order.

The streaming forms of ``keyspan.operators.folds``: the same ``init`` and
``step`` give the same results, however the records are cut into micro-batches
and however often the query is stopped. Each key's accumulator is kept in the
state store. Records of a key must reach the stream in order; within a
micro-batch they are sorted.
"""

from __future__ import annotations

from typing import Any, Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyspan.streaming.processors import Fold


def key_shard(column: str, shards: int) -> Column:
    """The shard of keys that a record's state is kept with; ``shards`` must stay the same over a query's restarts."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(shards)).alias("_shard")


def fold_stream_by_key(df: DataFrame, key: str, order: list[str], init: Callable[[], Any], step: Callable[[Any, dict], Any],
                       result_type: T.DataType, shards: int, emit_every: bool = True) -> DataFrame:
    """Fold each key's records in ``order`` from ``init()`` with ``step``; ``key`` is a text column without nulls.

    With ``emit_every`` every record is returned with its accumulator in column
    ``acc``; otherwise only the last record of each key and micro-batch is. An
    accumulator of several values is a dict, with a struct as its ``result_type``.
    """
    out = T.StructType([*df.schema.fields, T.StructField("acc", result_type, True)])
    return df.select("*", key_shard(key, shards)).groupBy("_shard").transformWithStateInPandas(
        Fold(key, order, init, step, result_type, emit_every), outputStructType=out, outputMode="Append", timeMode="None")


def retractable_fold_stream_by_key(deltas: DataFrame, key: str, order: list[str], init: Callable[[], Any],
                                   adder: Callable[[Any, dict], Any], subtractor: Callable[[Any, dict], Any],
                                   result_type: T.DataType, shards: int, weight: str = "weight",
                                   emit_every: bool = True) -> DataFrame:
    """Fold signed deltas per key: ``adder`` for weight > 0, ``subtractor`` otherwise; ``order`` should end with ``weight``."""
    def step(acc: Any, record: dict) -> Any:
        return adder(acc, record) if record[weight] > 0 else subtractor(acc, record)

    return fold_stream_by_key(deltas, key, order, init, step, result_type, shards, emit_every)
