"""Running streaming jobs and their sinks.

Every job keeps its progress (and operator state) in a checkpoint folder, so
stopping and starting it again resumes from the last committed micro-batch.
Output goes either to an append-only file sink (exactly once through the
sink's own commit log) or through ``foreachBatch`` into a folder partitioned
by micro-batch id: a replayed micro-batch overwrites its own partition, which
makes the write idempotent, and readers see an upsert table by keeping the
latest row per key. Every so often the rows that still count are written
together, so that a reader needs only these and the micro-batches since.
"""

from __future__ import annotations

import uuid
from typing import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH_ID = "batch_id"

# Micro-batches of an upsert table from one compaction to the next.
COMPACT_EVERY = 50


def file_sink(df: DataFrame, path: str, checkpoint: str, name: str | None = None) -> DataStreamWriter:
    """Append to a Parquet folder, exactly once across restarts."""
    w = (df.writeStream.format("parquet").outputMode("append")
         .option("path", path).option("checkpointLocation", checkpoint))
    return w.queryName(name) if name else w


def batch_partition_writer(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to its own
    ``batch_id=<n>`` partition (overwritten when a batch is replayed)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch) if prepare is not None else batch
        out.write.mode("overwrite").parquet(f"{path}/{BATCH_ID}={batch_id}")

    return write


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_upserts(spark: SparkSession, path: str) -> DataFrame:
    """The rows of an upsert folder that may still count: the newest compacted ones and the micro-batches after them."""
    batches, compactions = spark.read.parquet(path), _read_or_none(spark, f"{path}-compactions")
    if compactions is None:
        return batches
    newest = compactions.orderBy(F.desc("upto"), "folder").first()
    return (batches.where(F.col(BATCH_ID) > newest["upto"])
            .unionByName(spark.read.parquet(f"{path}-compacted/{newest['folder']}")))


def compact_upserts(spark: SparkSession, path: str, keys: list[str], order: Sequence[Column], upto: int) -> None:
    """Write the latest row per key of the micro-batches up to ``upto`` together.

    The new files count once the row that names them is written, after them; a
    compaction that stops before that changes nothing. Deletes stay as rows.
    """
    latest = (current_upserts(spark, path).where(F.col(BATCH_ID) <= upto)
              .groupBy(*keys).agg(F.max_by(F.struct("*"), F.struct(BATCH_ID, *order)).alias("_r")).select("_r.*"))
    folder = uuid.uuid4().hex
    latest.write.parquet(f"{path}-compacted/{folder}")
    (spark.createDataFrame([(upto, folder)], "upto long, folder string").coalesce(1)
     .write.mode("append").parquet(f"{path}-compactions"))


def upsert_writer(path: str, keys: list[str], order: Sequence[Column] = (), prepare: Callable[[DataFrame], DataFrame] | None = None,
                  compact_every: int = COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
    """``batch_partition_writer`` for a table with one row per ``keys``, compacted every so many micro-batches.

    When a micro-batch begins, those before it are final, so they can be compacted then.
    """
    write = batch_partition_writer(path, prepare)

    def write_and_compact(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % compact_every == 0:
            compact_upserts(batch.sparkSession, path, keys, order, batch_id - 1)
        write(batch, batch_id)

    return write_and_compact


def upsert_sink(df: DataFrame, path: str, checkpoint: str, keys: list[str], order: Sequence[Column] = (),
                output_mode: str = "update") -> DataStreamWriter:
    """Upsert each micro-batch's rows into a batch-partitioned table folder with one row per ``keys``; see ``read_upserts``."""
    return (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
            .foreachBatch(upsert_writer(path, keys, order)))


def state_partitions(spark: SparkSession, rows: int, rows_per_partition: int = 1_000_000) -> int:
    """A partition count for keyed state sized to the data: at least the
    cluster's parallelism and about one partition per ``rows_per_partition``
    rows. It is fixed in the checkpoint at the first start."""
    floor = spark.sparkContext.defaultParallelism
    return max(floor, -(-rows // rows_per_partition))


def run_until_caught_up(writers: Iterable[DataStreamWriter],
                        partitions: int | None = None) -> list[StreamingQuery]:
    """Start the queries with an available-now trigger (everything that has
    landed, in bounded micro-batches) and wait for all of them to finish.

    ``partitions`` sets the shuffle (and state) partitions of queries that
    start without a checkpoint; restarted queries keep their own.
    """
    writers = list(writers)
    spark = SparkSession.getActiveSession()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key) if (partitions and spark is not None) else None
    try:
        if before is not None:
            spark.conf.set(key, str(partitions))
        queries = [w.trigger(availableNow=True).start() for w in writers]
    finally:
        if before is not None:
            spark.conf.set(key, before)
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
    return queries


def read_upserts(spark: SparkSession, path: str, keys: list[str], columns: list[str],
                 order: list[Column] | None = None, before: int | None = None) -> DataFrame:
    """The current table of an upsert folder: the latest row per key, by
    micro-batch id and then ``order``; with ``before`` as it was when that micro-batch began."""
    df = current_upserts(spark, path)
    if before is not None:
        df = df.where(F.col(BATCH_ID) < before)
    rank = F.struct(F.col(BATCH_ID), *(order or []))
    rec = F.struct(*[F.col(c).alias(c) for c in columns])
    latest = df.groupBy(*keys).agg(F.max_by(rec, rank).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in columns])
