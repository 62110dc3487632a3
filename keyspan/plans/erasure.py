"""Erasure of deleted users from the user logs.

A null profile deletes a user from the user table, but the logs still hold what
came before. Here both logs are written anew without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyspan.session import materialize, prepare, run_dir
from keyspan.sources.logs import USER_PROFILES, USER_PURCHASES, log_path, read_log


def last_deletions(profiles: DataFrame) -> DataFrame:
    """``key, deleted``: the position of each user's latest deletion."""
    return profiles.filter("key is not null and value is null").groupBy("key").agg(F.max("seq").alias("deleted"))


def without_deleted(log: DataFrame, deletions: DataFrame) -> DataFrame:
    """``log`` without the records of deleted users from before their latest deletion.

    The deletion itself, later records of a user who came back, and records
    without a key stay.
    """
    return (log.join(deletions, "key", "left").filter("deleted is null or seq >= deleted")
            .select("seq", "key", "value", "log_time"))


def run_erasure(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Both user logs without what they held about deleted users, in a folder that every other job can read.

    The user table read from the new logs is that of the old ones, and erasing
    again changes nothing. Purchases delivered twice are written once.
    """
    prepare(spark)
    profiles = read_log(spark, base_dir, USER_PROFILES)
    deletions = materialize(last_deletions(profiles))
    out = {name: log_path(out_dir, name) for name in (USER_PROFILES, USER_PURCHASES)}
    without_deleted(profiles, deletions).write.parquet(out[USER_PROFILES])
    without_deleted(read_log(spark, base_dir, USER_PURCHASES), deletions).distinct().write.parquet(out[USER_PURCHASES])
    return out


def deleted_user_erasure(spark: SparkSession, base_dir: str) -> DataFrame:
    """The records of both rewritten logs, told apart by the column ``log``."""
    out = run_dir(spark, "erased-logs")
    run_erasure(spark, base_dir, out)
    profiles, purchases = (read_log(spark, out, name).select(F.lit(name).alias("log"), "seq", "key", "value", "log_time")
                           for name in (USER_PROFILES, USER_PURCHASES))
    return profiles.unionByName(purchases)


# The same result as a DuckDB statement, with the logs as views.
DELETED_USER_ERASURE_SQL = """
WITH r AS (SELECT 'user_profiles' AS log, seq, key, value, log_time FROM user_profiles
           UNION ALL SELECT DISTINCT 'user_purchases', seq, key, value, log_time FROM user_purchases)
SELECT * FROM r WHERE NOT EXISTS (
  SELECT 1 FROM user_profiles d WHERE d.key = r.key AND d.value IS NULL AND d.seq > r.seq)"""
