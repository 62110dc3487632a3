"""Bank-balance jobs over the transaction log.

Values are JSON transactions, decoded strictly (see
``keyspan.functions.transactions``); records that fail are set aside with a
reason instead of stopping the job. Per account key the job keeps the
transaction count, the balance (a 64-bit sum, never wrapped) and the latest
transaction time, floored at the epoch; late transactions still count but
never move the time back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyspan.functions.instants import EPOCH_MILLIS, instant_text
from keyspan.functions.transactions import decode_transactions
from keyspan.operators import ordered
from keyspan.operators.folds import fold_by_key
from keyspan.operators.merge import StoredTable, merge_additive
from keyspan.operators.selection import lower_median
from keyspan.session import materialize, prepare, run_dir, written
from keyspan.sources.logs import BANK_TRANSACTIONS, read_log

SESSION_GAP_MS = 30 * 60 * 1000


# --- building blocks -------------------------------------------------------

def decoded(log: DataFrame) -> DataFrame:
    """Non-null values with their decoded transaction (or the failure reason)."""
    return decode_transactions(log.filter(F.col("value").isNotNull()).select("seq", "key", "value"))


def parse_transactions(log: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Valid transactions, null keys included:
    ``seq, key, name, amount, time, event_time, millis``.

    With ``on_error="quarantine"`` (the default) invalid values are left out
    here and reported by ``quarantine``; with ``on_error="fail"`` the first
    invalid value stops the job with its reason.
    """
    dec = decoded(log)
    if on_error == "fail":
        message = F.concat(F.lit("invalid transaction at seq "), F.col("seq").cast("string"), F.lit(": "),
                           F.col("reason"))
        dec = dec.filter(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message)))
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    return accepted(dec)


def accepted(dec: DataFrame) -> DataFrame:
    """The valid transactions of a decoded log, in the form of ``parse_transactions``."""
    return (dec.filter(F.col("reason").isNull())
            .select("seq", "key", "name", "amount", "time",
                    F.timestamp_millis(F.col("millis")).alias("event_time"), "millis"))


def rejected(dec: DataFrame) -> DataFrame:
    """The invalid values of a decoded log: ``seq, key, value, reason``."""
    return dec.filter(F.col("reason").isNotNull()).select("seq", "key", "value", "reason")


def quarantine(log: DataFrame) -> DataFrame:
    """Non-null values that fail the strict check: ``seq, key, value, reason``."""
    return rejected(decoded(log))


def account_transactions(log: DataFrame) -> DataFrame:
    """Valid transactions with a key: the input of every per-account job."""
    return parse_transactions(log).filter(F.col("key").isNotNull())


def balance_columns(count: str, balance: str, millis: str) -> list:
    """Output columns of a balance record from its three running values."""
    return [F.col(count).cast("long").alias("count"),
            F.col(balance).cast("long").alias("balance"),
            instant_text(F.greatest(F.col(millis), F.lit(EPOCH_MILLIS))).alias("time")]


def balances(tx: DataFrame) -> DataFrame:
    """``key, count, balance, time`` per account (combined before the shuffle,
    so the house account costs one row per task)."""
    agg = tx.groupBy("key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("amount").cast("long")).alias("_b"),
        F.max("millis").alias("_t"),
    )
    return agg.select("key", *balance_columns("_n", "_b", "_t"))


def balance_records(bal: DataFrame) -> DataFrame:
    """Balances as output records: ``key`` and JSON ``{"count","balance","time"}``."""
    return bal.select("key", F.to_json(F.struct("count", "balance", "time")).alias("value"))


def balance_changes(tx: DataFrame, buckets: ordered.RangeBuckets) -> DataFrame:
    """The balance after every valid transaction, in arrival order:
    ``seq, key, count, balance, time``. Range-split per key, so the house
    account is spread over many tasks."""
    t = tx.select("seq", "key", F.col("amount").cast("long").alias("amount"), "millis")
    run = ordered.running_totals(t, buckets, ["key"], ["seq"], {
        "_n": ("count", "*"), "_b": ("sum", "amount"), "_t": ("max", "millis")})
    return run.select("seq", "key", *balance_columns("_n", "_b", "_t"))


# --- approval of withdrawals: an order-dependent fold, in batch and (keyspan.streaming.jobs) as a stream ---

DECISION = T.StructType([T.StructField("approved", T.BooleanType()), T.StructField("funds", T.LongType())])


def no_funds() -> dict:
    return {"approved": True, "funds": 0}


def decide(last: dict, record: dict) -> dict:
    """Approve what the account's approved money covers; a refused withdrawal leaves the funds as they are."""
    funds = last["funds"] + int(record["amount"])
    approved = record["amount"] >= 0 or funds >= 0
    return {"approved": approved, "funds": funds if approved else last["funds"]}


def decision_columns(decided: DataFrame) -> DataFrame:
    return decided.select("seq", "key", "amount", "acc.approved", "acc.funds")


def withdrawal_approvals(tx: DataFrame) -> DataFrame:
    """``seq, key, amount, approved, funds`` for every transaction of an account, in arrival order."""
    return decision_columns(fold_by_key(tx.select("seq", "key", "amount"), "key", ["seq"], no_funds, decide, DECISION))


def late_transactions(tx: DataFrame, buckets: ordered.RangeBuckets) -> DataFrame:
    """Transactions whose instant is before the time the account already reports."""
    run = ordered.running_totals(tx.select("seq", "key", "millis"), buckets, ["key"], ["seq"], {"_before": ("max", "millis")}, inclusive=False)
    reported = F.greatest(F.coalesce(F.col("_before"), F.lit(EPOCH_MILLIS)), F.lit(EPOCH_MILLIS))
    return (run.withColumn("_rep", reported).filter(F.col("millis") < F.col("_rep"))
            .select("seq", "key",
                    F.timestamp_millis("millis").alias("event_time"),
                    F.timestamp_millis("_rep").alias("reported_time"),
                    (F.col("_rep") - F.col("millis")).cast("long").alias("lateness_ms")))


def overdrawn(tx: DataFrame, buckets: ordered.RangeBuckets) -> DataFrame:
    """Accounts whose running balance (arrival order) went below zero."""
    t = tx.select("seq", "key", F.col("amount").cast("long").alias("amount"))
    run = ordered.running_totals(t, buckets, ["key"], ["seq"], {"_b": ("sum", "amount")})
    agg = run.groupBy("key").agg(
        F.min(F.when(F.col("_b") < 0, F.col("seq"))).alias("first_negative_seq"),
        F.min("_b").alias("min_balance"),
        F.sum("amount").alias("balance"),
    )
    return agg.filter(F.col("first_negative_seq").isNotNull()).select(
        "key", "first_negative_seq", F.col("min_balance").cast("long").alias("min_balance"),
        F.col("balance").cast("long").alias("balance"))


def daily_totals(tx: DataFrame) -> DataFrame:
    """Per account and UTC business day: transactions and net amount."""
    return (tx.groupBy("key", F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum(F.col("amount").cast("long")).alias("net_amount")))


def daily_closing(tx: DataFrame) -> DataFrame:
    """Closing balance per account at the end of every day it had a transaction.

    Days are aggregated first (partial aggregation), so the running sum only
    sees one row per account and day.
    """
    days = daily_totals(tx)
    w = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("key", "day", "transactions",
                       F.sum("net_amount").over(w).cast("long").alias("closing_balance"))


def top_turnover(tx: DataFrame, k: int = 20) -> DataFrame:
    agg = tx.groupBy("key").agg(F.sum(F.abs(F.col("amount").cast("long"))).alias("turnover"),
                                F.count(F.lit(1)).alias("transactions"))
    top = agg.orderBy(F.col("turnover").desc(), F.col("key").asc()).limit(k)
    w = Window.orderBy(F.col("turnover").desc(), F.col("key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "key",
                      F.col("turnover").cast("long").alias("turnover"), "transactions")


def duplicate_payloads(log: DataFrame) -> DataFrame:
    """Records whose exact key and value repeat: likely producer retries."""
    return (log.filter(F.col("key").isNotNull() & F.col("value").isNotNull())
            .groupBy("key", "value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
            .filter(F.col("copies") >= 2))


def name_conflicts(tx: DataFrame) -> DataFrame:
    """Accounts whose valid transactions carry more than one holder name."""
    per_name = tx.groupBy("key", "name").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_name.groupBy("key").agg(F.sort_array(F.collect_list("name")).alias("names"),
                                      F.sum("_n").alias("records"))
    return agg.filter(F.size("names") >= 2).select("key", "names", F.col("records").cast("long").alias("records"))


def activity_sessions(tx: DataFrame, gap_ms: int = SESSION_GAP_MS,
                      rows_per_bucket: int = ordered.ROWS_PER_BUCKET) -> DataFrame:
    """Bursts of activity per account by business time, split at gaps over ``gap_ms``.

    Rows are ordered by ``(millis, seq)``; the previous instant and the
    running session number come from range-split scans, so a busy account is
    spread over many tasks. The session aggregate is then combined per task.
    """
    # Two chained scans read this compact projection: write it once rather
    # than decoding the log for every pass.
    t = materialize(tx.select("seq", "key", "millis", F.col("amount").cast("long").alias("amount")))
    buckets = ordered.plan_buckets(t, "millis", rows_per_bucket=rows_per_bucket)
    prev = ordered.previous_value(t, buckets, ["key"], ["millis", "seq"], "millis", "_prev")
    starts = prev.withColumn("_start", (F.col("_prev").isNull()
                                       | (F.col("millis") - F.col("_prev") > F.lit(gap_ms))).cast("int"))
    numbered = ordered.running_totals(starts, buckets, ["key"], ["millis", "seq"], {"_session": ("sum", "_start")})
    return (numbered.groupBy("key", "_session")
            .agg(F.min("millis").alias("_s"), F.max("millis").alias("_e"),
                 F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("net_amount"))
            .select("key", F.timestamp_millis("_s").alias("session_start"),
                    F.timestamp_millis("_e").alias("session_end"),
                    "transactions", F.col("net_amount").cast("long").alias("net_amount")))


def amount_quantiles(tx: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of amounts in one bounded-memory pass."""
    agg = tx.agg(F.percentile_approx("amount", list(qs), accuracy).alias("a"))
    return agg.select(F.posexplode("a").alias("i", "amount")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("amount").cast("int").alias("amount"))


def daily_active_accounts(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct accounts per business day."""
    return (tx.groupBy(F.to_date("event_time").alias("day"))
            .agg(F.approx_count_distinct("key", rsd=rsd).cast("double").alias("accounts")))


def merge_balances(table: StoredTable, log_batch: DataFrame) -> None:
    """Merge a batch of transaction records into a stored balance table.

    The stored table keeps ``key, count, balance, millis``; records merged
    before are skipped.
    """
    def merged(stored: DataFrame | None, fresh: DataFrame) -> DataFrame:
        delta = (account_transactions(fresh).groupBy("key")
                 .agg(F.count(F.lit(1)).alias("count"), F.sum(F.col("amount").cast("long")).alias("balance"),
                      F.max("millis").alias("millis")))
        return delta if stored is None else merge_additive(stored, delta, ["key"], ["count", "balance"], maxes=("millis",))

    table.merge(log_batch, merged)


# --- queries over a folder of landed logs -----------------------------------

def transaction_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transaction log under ``base_dir``, with the job settings applied."""
    prepare(spark)
    return read_log(spark, base_dir, BANK_TRANSACTIONS)


def bank_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return balances(account_transactions(transaction_log(spark, base_dir)))


def bank_balance_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    log = transaction_log(spark, base_dir)
    return balance_changes(account_transactions(log), ordered.plan_buckets(log, "seq"))


def transactions_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_transactions(transaction_log(spark, base_dir)).drop("millis")


def transaction_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The records that fail the strict check, written to a quarantine table."""
    return written(quarantine(transaction_log(spark, base_dir)), "transaction-quarantine")


def balance_json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The balances as a written log of JSON records."""
    return written(balance_records(bank_balance(spark, base_dir)), "balance-records")


def late_transactions_query(spark: SparkSession, base_dir: str) -> DataFrame:
    log = transaction_log(spark, base_dir)
    return late_transactions(account_transactions(log), ordered.plan_buckets(log, "seq"))


def overdrawn_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    log = transaction_log(spark, base_dir)
    return overdrawn(account_transactions(log), ordered.plan_buckets(log, "seq"))


def account_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_totals(account_transactions(transaction_log(spark, base_dir)))


def account_daily_closing_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_closing(account_transactions(transaction_log(spark, base_dir)))


def top_accounts_by_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_turnover(account_transactions(transaction_log(spark, base_dir)))


def duplicate_transaction_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_payloads(transaction_log(spark, base_dir))


def account_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return name_conflicts(account_transactions(transaction_log(spark, base_dir)))


def account_activity_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity_sessions(account_transactions(transaction_log(spark, base_dir)))


def transaction_amount_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return amount_quantiles(account_transactions(transaction_log(spark, base_dir)))


def daily_active_accounts_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_active_accounts(account_transactions(transaction_log(spark, base_dir)))


def balance_as_of(spark: SparkSession, base_dir: str, cutoff: int | None = None) -> DataFrame:
    """Balances as they stood after arrival position ``cutoff`` (by default the
    median ``seq`` of the log)."""
    log = transaction_log(spark, base_dir)
    if cutoff is None:
        cutoff = lower_median(log, "seq")
    return balances(account_transactions(log.filter(F.col("seq") <= F.lit(cutoff))))


def bank_balance_upsert_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored balances of the older half of the log, then the newer half merged
    in (twice, the second time as a no-op)."""
    log = transaction_log(spark, base_dir)
    split = lower_median(log, "seq")
    table = StoredTable(spark, run_dir(spark, "balance-table"))
    older = log.filter(F.col("seq") < F.lit(split))
    newer = log.filter(F.col("seq") >= F.lit(split))
    merge_balances(table, older)
    merge_balances(table, newer)
    merge_balances(table, newer)
    return table.read().select("key", *balance_columns("count", "balance", "millis"))


# --- SQL statements of the same results (DuckDB dialect, logs as views) -----

# Strict decoding of every non-null value, with the reason it fails (if any).
DECODE_SQL = r"""
WITH r AS (SELECT seq, key, value, CASE WHEN json_valid(value) THEN json_type(value) END AS jt
           FROM bank_transactions WHERE value IS NOT NULL),
f AS (SELECT seq, key, value, jt,
             CASE WHEN jt = 'OBJECT' THEN json_type(value, '$.name') END AS name_t,
             CASE WHEN jt = 'OBJECT' THEN json_type(value, '$.amount') END AS amt_t,
             CASE WHEN jt = 'OBJECT' THEN json_type(value, '$.time') END AS time_t,
             CASE WHEN jt = 'OBJECT' THEN json_extract_string(value, '$.name') END AS name,
             CASE WHEN jt = 'OBJECT' THEN
                  CASE WHEN json_type(value, '$.amount') = 'VARCHAR' THEN json_extract_string(value, '$.amount')
                       ELSE CAST(json_extract(value, '$.amount') AS VARCHAR) END END AS atext,
             CASE WHEN jt = 'OBJECT' THEN json_extract_string(value, '$.time') END AS ttext
      FROM r),
g AS (SELECT *, TRY_CAST(atext AS DOUBLE) AS adbl,
             upper(ttext) AS utext,
             CASE WHEN regexp_full_match(ttext, '[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?([Zz]|[+-][0-9]{2}:[0-9]{2})')
                  THEN CASE WHEN regexp_matches(utext, 'T24:00:00(\.0+)?[Z+-]')
                            THEN TRY_CAST(replace(utext, 'T24', 'T00') AS TIMESTAMPTZ) + INTERVAL 24 HOURS
                            WHEN NOT contains(utext, 'T24')
                            THEN TRY_CAST(replace(utext, 'T23:59:60', 'T23:59:59') AS TIMESTAMPTZ) END END AS ts
      FROM f),
c AS (SELECT seq, key, value, name, adbl, ttext, ts,
             CASE WHEN jt IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                  WHEN name_t IS NULL OR name_t = 'NULL' OR amt_t IS NULL OR amt_t = 'NULL' OR time_t IS NULL OR time_t = 'NULL' THEN 'missing_field'
                  WHEN name_t <> 'VARCHAR'
                       OR NOT (amt_t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
                               OR (amt_t = 'VARCHAR' AND regexp_full_match(atext, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')))
                       OR adbl IS NULL OR adbl <> floor(adbl) OR adbl < -2147483648 OR adbl > 2147483647 THEN 'bad_field'
                  WHEN time_t <> 'VARCHAR' OR ts IS NULL THEN 'bad_time' END AS reason
      FROM g),
tx AS (SELECT seq, key, name, CAST(adbl AS INTEGER) AS amount, ttext AS time,
              CAST(floor(epoch_us(ts) / 1000.0) AS BIGINT) AS ms
       FROM c WHERE reason IS NULL),
ak AS (SELECT * FROM tx WHERE key IS NOT NULL)
"""


def _time_text_sql(ms: str) -> str:
    """DuckDB text of epoch milliseconds ``ms``, floored at the epoch."""
    m = f"greatest({ms}, 0)"
    return (f"(strftime(epoch_ms({m}), '%Y-%m-%dT%H:%M:%S') || "
            f"CASE WHEN {m} % 1000 <> 0 THEN '.' || lpad(CAST({m} % 1000 AS VARCHAR), 3, '0') ELSE '' END || 'Z')")


_BALANCE_SQL = f"""
SELECT key, CAST(count(*) AS BIGINT) AS count, CAST(sum(amount) AS BIGINT) AS balance,
       {_time_text_sql('max(ms)')} AS time
FROM ak GROUP BY key"""

BANK_BALANCE_SQL = DECODE_SQL + _BALANCE_SQL

BANK_BALANCE_CHANGELOG_SQL = DECODE_SQL + f"""
, run AS (SELECT seq, key,
                 count(*) OVER w AS n, sum(amount) OVER w AS b, max(ms) OVER w AS t
          FROM ak WINDOW w AS (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING))
SELECT seq, key, CAST(n AS BIGINT) AS count, CAST(b AS BIGINT) AS balance, {_time_text_sql('t')} AS time FROM run"""

TRANSACTIONS_PARSE_SQL = DECODE_SQL + """
SELECT seq, key, name, amount, time, CAST(epoch_ms(ms) AS TIMESTAMPTZ) AS event_time FROM tx"""

TRANSACTION_QUARANTINE_SQL = DECODE_SQL + "SELECT seq, key, value, reason FROM c WHERE reason IS NOT NULL"

BALANCE_JSON_EXPORT_SQL = DECODE_SQL + f"""
, bal AS ({_BALANCE_SQL})
SELECT key, '{{"count":' || count || ',"balance":' || balance || ',"time":"' || time || '"}}' AS value FROM bal"""

LATE_TRANSACTIONS_SQL = DECODE_SQL + """
, prior AS (SELECT seq, key, ms,
                   greatest(coalesce(max(ms) OVER (PARTITION BY key ORDER BY seq
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS rep
            FROM ak)
SELECT seq, key, CAST(epoch_ms(ms) AS TIMESTAMPTZ) AS event_time, CAST(epoch_ms(rep) AS TIMESTAMPTZ) AS reported_time,
       CAST(rep - ms AS BIGINT) AS lateness_ms
FROM prior WHERE ms < rep"""

OVERDRAWN_ACCOUNTS_SQL = DECODE_SQL + """
, run AS (SELECT seq, key, amount, sum(amount) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS b FROM ak)
SELECT key, min(seq) FILTER (WHERE b < 0) AS first_negative_seq, CAST(min(b) AS BIGINT) AS min_balance,
       CAST(sum(amount) AS BIGINT) AS balance
FROM run GROUP BY key HAVING min(b) < 0"""

_DAYS_SQL = """
, days AS (SELECT key, CAST(epoch_ms(ms) AS DATE) AS day, CAST(count(*) AS BIGINT) AS transactions,
                  CAST(sum(amount) AS BIGINT) AS net_amount FROM ak GROUP BY ALL)
"""

ACCOUNT_DAILY_TOTALS_SQL = DECODE_SQL + _DAYS_SQL + "SELECT key, day, transactions, net_amount FROM days"

ACCOUNT_DAILY_CLOSING_BALANCE_SQL = DECODE_SQL + _DAYS_SQL + """
SELECT key, day, transactions,
       CAST(sum(net_amount) OVER (PARTITION BY key ORDER BY day ROWS UNBOUNDED PRECEDING) AS BIGINT) AS closing_balance
FROM days"""

TOP_ACCOUNTS_BY_TURNOVER_SQL = DECODE_SQL + """
, t AS (SELECT key, CAST(sum(abs(CAST(amount AS BIGINT))) AS BIGINT) AS turnover, CAST(count(*) AS BIGINT) AS transactions
        FROM ak GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY turnover DESC, key) AS INTEGER) AS rank, key, turnover, transactions
FROM t ORDER BY turnover DESC, key LIMIT 20"""

DUPLICATE_TRANSACTION_PAYLOADS_SQL = """
SELECT key, value, CAST(count(*) AS BIGINT) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM bank_transactions WHERE key IS NOT NULL AND value IS NOT NULL
GROUP BY key, value HAVING count(*) >= 2"""

ACCOUNT_NAME_CONFLICTS_SQL = DECODE_SQL + """
SELECT key, list_sort(list(DISTINCT name)) AS names, CAST(count(*) AS BIGINT) AS records
FROM ak GROUP BY key HAVING count(DISTINCT name) >= 2"""

ACCOUNT_ACTIVITY_SESSIONS_SQL = DECODE_SQL + """
, prev AS (SELECT key, ms, amount, seq, lag(ms) OVER (PARTITION BY key ORDER BY ms, seq) AS p FROM ak),
s AS (SELECT *, sum(CASE WHEN p IS NULL OR ms - p > 1800000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY key ORDER BY ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM prev)
SELECT key, CAST(epoch_ms(min(ms)) AS TIMESTAMPTZ) AS session_start, CAST(epoch_ms(max(ms)) AS TIMESTAMPTZ) AS session_end,
       CAST(count(*) AS BIGINT) AS transactions, CAST(sum(amount) AS BIGINT) AS net_amount
FROM s GROUP BY key, sid"""

BALANCE_AS_OF_SQL = DECODE_SQL.replace(
    "FROM bank_transactions WHERE value IS NOT NULL",
    "FROM bank_transactions WHERE value IS NOT NULL"
    " AND seq <= (SELECT quantile_disc(seq, 0.5) FROM bank_transactions)") + _BALANCE_SQL

BANK_BALANCE_UPSERT_MERGE_SQL = BANK_BALANCE_SQL

BALANCE_RECORD_CHANGELOG_SQL = DECODE_SQL + f"""
, run AS (SELECT seq, key,
                 count(*) OVER w AS n, sum(amount) OVER w AS b, max(ms) OVER w AS t
          FROM ak WINDOW w AS (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING))
SELECT seq, key, '{{"count":' || n || ',"balance":' || b || ',"time":"' || {_time_text_sql('t')} || '"}}' AS value
FROM run"""
