"""The user-profile log read as a table: snapshot, changelog and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyspan.operators.merge import StoredTable
from keyspan.operators.selection import lower_median
from keyspan.operators.tables import latest_per_key, table_changes
from keyspan.session import prepare, run_dir
from keyspan.sources.logs import USER_PROFILES, read_log


def profile_snapshot(profiles: DataFrame) -> DataFrame:
    """``key, value, seq`` per live key (latest record wins, null deletes)."""
    return latest_per_key(profiles, ["key"], "seq", ["value", "seq"], drop_deleted="value")


def profile_changes(profiles: DataFrame) -> DataFrame:
    """Inserts, updates and deletes in arrival order: ``seq, key, op, old_value, new_value``."""
    return table_changes(profiles, "key", "seq", "value")


def merge_profiles(table: StoredTable, batch: DataFrame) -> None:
    """Apply a batch of user-log records to a stored user table.

    The latest record of each key wins, whichever batch brings it. The stored
    table keeps deletes as rows without a value, so that an older record which
    arrives after a delete does not bring the key back; ``live_profiles``
    leaves them out.
    """
    def merged(stored: DataFrame | None, fresh: DataFrame) -> DataFrame:
        records = fresh.select("key", "value", "seq")
        records = records if stored is None else stored.unionByName(records)
        return latest_per_key(records, ["key"], "seq", ["value", "seq"])

    table.merge(batch, merged)


def live_profiles(table: StoredTable) -> DataFrame:
    """``key, value, seq`` of the users in a stored user table."""
    return table.read().where("value is not null")


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return read_log(spark, base_dir, USER_PROFILES)


def user_profile_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_snapshot(_log(spark, base_dir))


def user_profile_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_changes(_log(spark, base_dir))


def user_profile_upsert_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored table of the older half of the log, then the newer half applied
    (twice, the second time as a no-op)."""
    log = _log(spark, base_dir)
    split = lower_median(log, "seq")
    table = StoredTable(spark, run_dir(spark, "user-table"))
    merge_profiles(table, log.filter(F.col("seq") < F.lit(split)))
    newer = log.filter(F.col("seq") >= F.lit(split))
    merge_profiles(table, newer)
    merge_profiles(table, newer)
    return live_profiles(table)


# --- SQL statements of the same results (DuckDB dialect, logs as views) -----

USER_PROFILE_SNAPSHOT_SQL = """
SELECT key, value, seq FROM (
  SELECT key, value, seq FROM user_profiles WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1)
WHERE value IS NOT NULL"""

USER_PROFILE_CHANGELOG_SQL = """
WITH c AS (SELECT seq, key, value, lag(value) OVER (PARTITION BY key ORDER BY seq) AS old
           FROM user_profiles WHERE key IS NOT NULL)
SELECT seq, key,
       CASE WHEN value IS NOT NULL AND old IS NULL THEN 'insert'
            WHEN value IS NOT NULL THEN 'update' ELSE 'delete' END AS op,
       old AS old_value, value AS new_value
FROM c WHERE value IS NOT NULL OR old IS NOT NULL"""

USER_PROFILE_UPSERT_MERGE_SQL = USER_PROFILE_SNAPSHOT_SQL
