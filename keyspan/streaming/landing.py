"""Landing broker topics as the logs that all other jobs read."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from keyspan.sources.broker import RECORD_SCHEMA, log_records
from keyspan.sources.logs import log_path
from keyspan.streaming.runner import file_sink


def record_files(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> Callable[[str], DataFrame]:
    """Streams of broker records kept as Parquet in ``source/<topic>``, by topic."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return lambda topic: reader.parquet(f"{source}/{topic}")


def landing_writers(records_of: Callable[[str], DataFrame], topics: Iterable[str], landing: str, work: str) -> list[DataStreamWriter]:
    """Append each topic's records to its own log under ``landing``, each partition and offset once.

    ``records_of(topic)`` gives a topic's stream of broker records: see
    ``record_files``, or subscribe with Spark's Kafka source. Redelivered records
    are known by the positions kept in the checkpoint, however late they come.
    """
    return [file_sink(log_records(records_of(topic).dropDuplicates(["partition", "offset"])), log_path(landing, topic), f"{work}/ck_{topic}")
            for topic in topics]
