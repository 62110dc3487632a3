"""Landed topic logs as DataFrames.

A landed log is a folder (or file) of Parquet with one row per record as a
consumer received it: ``seq`` (arrival order), ``key``, ``value`` and
``log_time``. Logs are always read with an explicit schema; nothing is
inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), True),
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("log_time", T.TimestampType(), True),
])

# The five landed logs the jobs read.
TEXT_LINES = "text_lines"
COLOUR_VOTES = "colour_votes"
BANK_TRANSACTIONS = "bank_transactions"
USER_PROFILES = "user_profiles"
USER_PURCHASES = "user_purchases"
LOGS = (TEXT_LINES, COLOUR_VOTES, BANK_TRANSACTIONS, USER_PROFILES, USER_PURCHASES)


def log_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read every record of the log ``name`` under ``base_dir`` as a batch."""
    return spark.read.schema(LOG_SCHEMA).parquet(log_path(base_dir, name))


def read_log_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None,
                    source_format: str = "parquet") -> DataFrame:
    """Read the log ``name`` under ``path`` as a stream, from its earliest record.

    The log is everything at ``path/<name>*.parquet``: single files, or
    folders with any number of files, which are taken in the order they
    landed. A file source always starts from the earliest file and resumes
    from its checkpoint afterwards. ``source_format`` names another file
    format with the same columns, whose suffix then replaces ``.parquet``.
    """
    reader = spark.readStream.schema(LOG_SCHEMA).format(source_format)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(f"{path.rstrip('/')}/{name}*.{source_format}")
