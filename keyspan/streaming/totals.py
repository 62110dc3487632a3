"""Running totals of a stream, also where single groups are very large.

A micro-batch is summed with the batch operator ``running_totals``: a group with
many rows is cut into ranges that are summed side by side, and the ranges'
totals give each range its offset. The totals of every group are carried from one
micro-batch to the next: few groups in a small table that each micro-batch writes
anew (``totals_writer``), many in one to which it adds the groups it changed
(``write_running_totals``).

A replayed micro-batch starts from the same totals and overwrites what it wrote
before, so every record counts once.
"""

from __future__ import annotations

from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyspan.operators import ordered
from keyspan.session import materialize
from keyspan.streaming.runner import BATCH_ID, read_upserts, upsert_writer


def read_totals(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Every group with its total after the newest micro-batch (``before`` a given one), or ``None`` if there is none."""
    try:
        batches = spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    newest = batches.where(F.lit(True) if before is None else F.col(BATCH_ID) < before).agg(F.max(BATCH_ID)).first()[0]
    return None if newest is None else batches.where(F.col(BATCH_ID) == newest).drop(BATCH_ID)


def totals_writer(path: str, key: str, amount: str, total: str, changes: str | None = None, order: tuple[str, ...] = ("seq",),
                  rows_per_range: int = ordered.ROWS_PER_BUCKET) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds ``amount`` up by ``key`` and writes the ``total`` of every group to ``path``.

    With ``changes`` each record is also written there, with its group's total
    just after it in ``order``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = materialize(batch)  # read twice or more, and computed from state
        old = read_totals(batch.sparkSession, path, batch_id)
        new = rows.groupBy(key).agg(F.sum(amount).alias(total))
        if changes is not None:
            running = ordered.running_totals(rows, ordered.plan_buckets(rows, order[0], rows_per_range), [key], list(order),
                                             {total: ("sum", amount)}).drop(ordered.BUCKET)
            if old is not None:
                running = (running.join(old.withColumnRenamed(total, "_old"), key, "left")
                           .withColumn(total, F.col(total) + F.coalesce("_old", F.lit(0))).drop("_old"))
            running.write.mode("overwrite").parquet(f"{changes}/{BATCH_ID}={batch_id}")
        if old is not None:
            new = new.unionByName(old).groupBy(key).agg(F.sum(total).alias(total))
        new.write.mode("overwrite").parquet(f"{path}/{BATCH_ID}={batch_id}")

    return write


def _totals_before(spark: SparkSession, path: str, key: str, names: list[str], batch_id: int) -> DataFrame | None:
    try:
        old = read_upserts(spark, path, [key], names, before=batch_id)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    return old.withColumnsRenamed({n: f"_old_{n}" for n in names})


def write_running_totals(rows: DataFrame, batch_id: int, ranges: ordered.RangeBuckets, key: str, order: list[str],
                         measures: dict[str, tuple[str, str]], path: str, changes: str,
                         finish: Callable[[DataFrame], DataFrame] = lambda running: running) -> None:
    """Write the ``rows`` of a micro-batch to ``changes``, each with the totals of its ``key`` over all records up to it.

    ``ranges``, ``order`` and ``measures`` (counts, sums and maxima) are those of
    ``keyspan.operators.ordered.running_totals``; ``finish`` makes the written columns.
    The totals of the keys that occur are upserted into ``path``.
    """
    old = _totals_before(rows.sparkSession, path, key, list(measures), batch_id)

    def carried(df: DataFrame) -> DataFrame:
        if old is None:
            return df
        return df.join(old, key, "left").withColumns({
            name: F.greatest(name, f"_old_{name}") if kind == "max" else F.col(name) + F.coalesce(f"_old_{name}", F.lit(0))
            for name, (kind, _) in measures.items()}).drop(*(f"_old_{name}" for name in measures))

    running = ordered.running_totals(rows, ranges, [key], order, measures).drop(ordered.BUCKET)
    finish(carried(running)).write.mode("overwrite").parquet(f"{changes}/{BATCH_ID}={batch_id}")
    new = rows.groupBy(key).agg(*(
        getattr(F, kind)(F.lit(1) if column == "*" else F.col(column)).alias(name) for name, (kind, column) in measures.items()))
    upsert_writer(path, [key])(carried(new), batch_id)
