"""Stateless record operators on keyed logs.

They work the same on batch and streaming DataFrames, take Spark ``Column``
expressions (so a vectorised pandas UDF fits wherever a built-in expression
does) and compose with ``DataFrame.transform``.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_records(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep the records that match ``predicate``."""
    return df.filter(predicate)


def map_values(df: DataFrame, value: Column, column: str = "value") -> DataFrame:
    """Replace the value and keep the key."""
    return df.withColumn(column, value)


def select_key(df: DataFrame, key: Column, column: str = "key") -> DataFrame:
    """Replace the key and keep the value."""
    return df.withColumn(column, key)


def flat_map_values(df: DataFrame, values: Column, column: str = "value",
                    position: str = "pos") -> DataFrame:
    """Emit one record per element of the array ``values``, in order.

    The element's index goes to ``position`` (an int) so it can extend the
    record's order columns (records from one input keep their relative
    order). A null or empty array emits nothing. The outer generator plus a
    filter on its output keeps Spark from inferring a "non-empty array"
    filter and evaluating ``values`` a second time below the generator.
    """
    others = [c for c in df.columns if c not in (column, position)]
    return (df.select(*others, F.posexplode_outer(values).alias(position, column))
            .filter(F.col(position).isNotNull())
            .withColumn(position, F.col(position).cast("int")))


def observe_counts(df: DataFrame, name: str, metrics: dict[str, Column]) -> DataFrame:
    """Pass records through while collecting named counts in flight.

    The counts are available from the query's progress (streaming) or from a
    ``pyspark.sql.Observation`` (batch) once an action has run; no extra pass
    over the data is made.
    """
    return df.observe(name, *[m.alias(k) for k, m in metrics.items()])


def audit_lines(df: DataFrame, key: Column, value: Column,
                fmt: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Per-record audit text ``key: <k> value <v>`` for records passing by."""
    if fmt is None:
        line = F.concat(F.lit("key: "), key, F.lit(" value "), value)
    else:
        line = fmt(key, value)
    return df.withColumn("line", line)
