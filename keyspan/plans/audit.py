"""Health reports over all landed logs: volumes, nulls, keys and lateness."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyspan.operators import ordered
from keyspan.session import prepare
from keyspan.sources.logs import LOGS, read_log

HOUR_MS = 3_600_000


def late_records(name: str, log: DataFrame, threshold_ms: int = HOUR_MS,
                 rows_per_bucket: int = ordered.ROWS_PER_BUCKET) -> DataFrame:
    """Records whose ``log_time`` trails the log's high mark so far by more than
    ``threshold_ms``.

    The high mark is a running maximum over the whole log in ``seq`` order: a
    range-split scan keeps it parallel (each ``seq`` range is scanned on its
    own and the maxima of earlier ranges are carried in).
    """
    recs = log.select(F.lit(name).alias("table_name"), "seq", "key", "log_time")
    buckets = ordered.plan_buckets(log, "seq", rows_per_bucket=rows_per_bucket)
    run = ordered.running_totals(recs, buckets, ["table_name"], ["seq"],
                                 {"_mark": ("max", "log_time")}, inclusive=False)
    behind = F.unix_millis("_mark") - F.unix_millis("log_time")
    # Copies of a record (same seq) carry the same log_time, so they cannot
    # change a high mark; they are collapsed here, inside the partitioning the
    # scan already made, instead of with a separate shuffle up front.
    late = run.withColumn("behind_ms", behind).filter(F.col("behind_ms") > F.lit(threshold_ms))
    return _one_per_record(late)


def logs_health(logs: dict[str, DataFrame]) -> DataFrame:
    """One row of figures per log, computed in a single aggregation over all
    of them (one scan of each log, one shuffle)."""
    tagged = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("table_name"), "seq", "key", "value", "log_time") for name, df in logs.items()])
    return tagged.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("seq").alias("records"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.count_distinct("key").alias("distinct_keys"),
        F.min("log_time").alias("min_log_time"),
        F.max("log_time").alias("max_log_time"),
    )


def _one_per_record(late: DataFrame) -> DataFrame:
    """Collapse copies of a record (same seq, identical columns) inside the
    partitioning the scan already made (grouping by table, range and seq)."""
    return (late.groupBy("table_name", ordered.BUCKET, "seq")
            .agg(F.max("key").alias("key"), F.max("log_time").alias("log_time"), F.max("behind_ms").alias("behind_ms"))
            .select("table_name", "seq", "key", "log_time", F.col("behind_ms").cast("long").alias("behind_ms")))


def log_audit_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return logs_health({n: read_log(spark, base_dir, n) for n in LOGS})


def late_records_all(logs: dict[str, DataFrame], threshold_ms: int = HOUR_MS,
                     rows_per_bucket: int = ordered.ROWS_PER_BUCKET) -> DataFrame:
    """``late_records`` for several logs in one pass: the logs are tagged and
    unioned, cut into shared ``seq`` ranges, and scanned per (log, range)."""
    recs = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("table_name"), "seq", "key", "log_time") for name, df in logs.items()])
    buckets = ordered.plan_buckets(recs, "seq", rows_per_bucket=rows_per_bucket)
    run = ordered.running_totals(recs, buckets, ["table_name"], ["seq"],
                                 {"_mark": ("max", "log_time")}, inclusive=False)
    behind = F.unix_millis("_mark") - F.unix_millis("log_time")
    late = run.withColumn("behind_ms", behind).filter(F.col("behind_ms") > F.lit(threshold_ms))
    return _one_per_record(late)


def late_record_report(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return late_records_all({n: read_log(spark, base_dir, n) for n in LOGS})


# --- SQL statements of the same results (DuckDB dialect, logs as views) -----

LOG_AUDIT_METRICS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT seq) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE key IS NULL) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_values,
       CAST(count(DISTINCT key) AS BIGINT) AS distinct_keys, min(log_time) AS min_log_time, max(log_time) AS max_log_time
FROM {n}""" for n in LOGS)

LATE_RECORD_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (
  SELECT '{n}' AS table_name, seq, key, log_time,
         CAST(epoch_ms(max(log_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
              - epoch_ms(log_time) AS BIGINT) AS behind_ms
  FROM (SELECT DISTINCT seq, key, log_time FROM {n})) WHERE behind_ms > 3600000""" for n in LOGS)
