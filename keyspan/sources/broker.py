"""Records as a message broker delivers them, turned into landed logs.

A broker numbers records by partition and offset and carries bytes. The columns
are those of Spark's Kafka source: ``key`` and ``value`` BINARY, ``topic``,
``partition``, ``offset`` and ``timestamp``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyspan.sources.codecs import bytes_to_text

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()), T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType())])

# A topic's partitions share one order: offsets first, partitions within an offset.
MOST_PARTITIONS = 1 << 16


def log_records(records: DataFrame) -> DataFrame:
    """The log form of broker records: ``seq, key, value, log_time``, with ``partition`` and ``offset``.

    ``seq`` is unique within a topic and rises with the offset of a partition.
    It follows from these two alone, so reading a record again gives the same
    one, and a topic may get more partitions later. Text is UTF-8; a null stays
    null and zero bytes give an empty text.
    """
    seq = F.col("offset") * MOST_PARTITIONS + F.col("partition")
    return records.select(seq.alias("seq"), bytes_to_text(F.col("key")).alias("key"), bytes_to_text(F.col("value")).alias("value"),
                          F.col("timestamp").alias("log_time"), "partition", "offset")
