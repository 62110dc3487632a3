"""Reading update logs as tables.

A table log is a sequence of upserts: the latest record of a key holds its
value and a null value (a tombstone) deletes the key. Two views are offered:
the snapshot (one row per live key) and the changelog (one row per change,
with the old and the new value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyspan.operators import ordered

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def latest_per_key(log: DataFrame, keys: list[str], order: str, columns: list[str],
                   drop_deleted: str | None = None) -> DataFrame:
    """The record with the greatest ``order`` per key, as ``keys + columns``.

    Null keys are ignored. With ``drop_deleted`` set to a column name, keys
    whose latest record has that column null are left out. The aggregate is
    combined before the shuffle, so a hot key costs one row per task.
    """
    rec = F.struct(*[F.col(c).alias(c) for c in columns])
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    latest = (log.filter(present)
              .groupBy(*keys).agg(F.max_by(rec, F.col(order)).alias("_latest")))
    out = latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in columns])
    if drop_deleted is not None:
        out = out.filter(F.col(drop_deleted).isNotNull())
    return out


def table_changes(log: DataFrame, key: str, order: str, value: str,
                  rows_per_bucket: int = ordered.ROWS_PER_BUCKET) -> DataFrame:
    """The changelog of a table log: ``order, key, op, old_value, new_value``.

    Before each record a key is live when its previous record exists and has a
    value. A value on a key that is not live is an insert, a value on a live
    key an update (even if unchanged), a null on a live key a delete; a null
    on a key that is not live changes nothing. Null keys are ignored.
    """
    recs = log.filter(F.col(key).isNotNull()).select(order, key, value)
    buckets = ordered.plan_buckets(recs, order, rows_per_bucket=rows_per_bucket)
    return changes_of(ordered.previous_value(recs, buckets, [key], [order], value, "_old"), key, order, "_old", value)


def changes_of(records: DataFrame, key: str, order: str, before: str, value: str) -> DataFrame:
    """``order, key, op, old_value, new_value`` of table records that know the value ``before`` them; see ``table_changes``."""
    old, new = F.col(before), F.col(value)
    op = (F.when(new.isNotNull() & old.isNull(), F.lit(INSERT))
          .when(new.isNotNull(), F.lit(UPDATE))
          .when(old.isNotNull(), F.lit(DELETE)))
    return (records.select(order, key, op.alias("op"), old.alias("old_value"), new.alias("new_value"))
            .filter(F.col("op").isNotNull()))


def signed_deltas(changes: DataFrame, order: str, old: str, new: str, value: str) -> DataFrame:
    """What table changes take from and add to groups of the table: ``order, weight, value``.

    A change retracts the old value (weight -1) and then adds the new one (+1);
    a null is no value. Summing the weights per value counts the keys that hold it.
    """
    sides = F.array(F.struct(F.lit(-1).alias("weight"), F.col(old).alias(value)),
                    F.struct(F.lit(1).alias("weight"), F.col(new).alias(value)))
    return (changes.select(order, F.explode(F.filter(sides, lambda d: d[value].isNotNull())).alias("d"))
            .select(order, F.col("d.weight").alias("weight"), F.col(f"d.{value}").alias(value)))
