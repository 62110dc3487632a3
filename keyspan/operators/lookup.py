"""Looking records up in a table by a key of their own."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(records: DataFrame, table: DataFrame, key: Column, joined: Callable[[Column, Column], Column],
                how: str = "inner", column: str = "value") -> DataFrame:
    """Join each record to the row of ``table(key, value)`` that ``key`` selects.

    ``key`` is an expression over the record. ``joined`` makes the content of
    ``column`` from the record's value and the table's. Records without a row
    are dropped when ``how`` is ``inner``; when it is ``left`` they stay, with a
    null table value. A table value is never null, since a null deletes its key.
    """
    rows = table.select(F.col("key").alias("_table_key"), F.col("value").alias("_table_value"))
    found = records.withColumn("_lookup_key", key).join(rows, F.col("_lookup_key") == F.col("_table_key"), how)
    return (found.withColumn(column, joined(F.col("value"), F.col("_table_value")))
            .drop("_lookup_key", "_table_key", "_table_value"))
