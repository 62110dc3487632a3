"""Binary record codecs for exporting and importing tables as log records.

Keys and values of a log record are bytes. Text travels as UTF-8 (a null
stays null, an empty string is zero bytes); counts travel as 8-byte
big-endian two's complement integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_to_bytes(c: Column) -> Column:
    return F.encode(c, "UTF-8")


def bytes_to_text(c: Column) -> Column:
    return F.decode(c, "UTF-8")


def long_to_bytes(c: Column) -> Column:
    """8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(c.cast("long")), 16, "0"))


def bytes_to_long(c: Column) -> Column:
    """Inverse of ``long_to_bytes`` (signed)."""
    return F.conv(F.hex(c), 16, -10).cast("long")


def encode_count_records(df: DataFrame, key: str, count: str) -> DataFrame:
    """``key BINARY, value BINARY`` records of a count table."""
    return df.select(text_to_bytes(F.col(key)).alias("key"), long_to_bytes(F.col(count)).alias("value"))


def decode_count_records(records: DataFrame, key: str, count: str) -> DataFrame:
    """Typed ``key, count`` rows from count records, one per key.

    In a count log every later record of a key carries a count at least as
    large as the earlier ones, so the latest record per key is the one with
    the greatest count; no arrival order is needed.
    """
    typed = records.select(bytes_to_text(F.col("key")).alias(key), bytes_to_long(F.col("value")).alias(count))
    return typed.groupBy(key).agg(F.max(count).alias(count))
