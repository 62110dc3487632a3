"""Checks and corrections of published account balances.

The balance job takes the transaction log as it comes: a producer's retry
counts twice, a misspelt key is an account of its own, and a late transaction
changes days that were closed long ago. The reports here find what that does to
balances and statements, which accounts belong together, and which deposits
paid for a withdrawal. All of them take valid transactions with a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyspan.functions.transactions import decode_transactions
from keyspan.operators import ordered
from keyspan.operators.components import components
from keyspan.operators.folds import fold_by_key
from keyspan.plans.balances import DECODE_SQL, account_transactions, decide, no_funds, transaction_log
from keyspan.session import materialize


# --- retries and misspelt keys ---------------------------------------------------

def reconciled_balances(log: DataFrame) -> DataFrame:
    """``account, keys, retries, published_balance, balance`` per account.

    An account is a key without outer spaces, in upper case. Records with equal
    key, value and ``log_time`` are one transaction and its retries.
    ``published_balance`` is what the balance job gives for the key that is
    spelt like the account; ``balance`` counts every transaction of all its
    keys once. Copies are counted before decoding, so each text is decoded once.
    """
    copies = (log.filter(F.col("key").isNotNull() & F.col("value").isNotNull())
              .groupBy("key", "value", "log_time").agg(F.count("*").alias("copies")))
    once = decode_transactions(copies.select("key", "value", "copies")).filter("reason is null")
    amount = F.col("amount").cast("long")
    keys = once.groupBy("key").agg(F.sum(F.col("copies") - 1).alias("retries"), F.sum(amount * F.col("copies")).alias("published"),
                                   F.sum(amount).alias("once"))
    account = F.upper(F.trim("key"))
    return keys.groupBy(account.alias("account")).agg(
        F.sort_array(F.collect_list("key")).alias("keys"), F.sum("retries").alias("retries"),
        F.max(F.when(F.col("key") == account, F.col("published"))).alias("published_balance"), F.sum("once").alias("balance"))


# --- closed days that changed ------------------------------------------------------

def closing_corrections(log: DataFrame, tx: DataFrame) -> DataFrame:
    """``key, day, published_balance, closing_balance, late_transactions`` of closed days whose balance changed.

    A day closes when the log's first record of a later day arrives. Each
    transaction is first seen in the statement of its own day or, if that is
    closed, of the latest day that any record had reached by then; the balances
    of both readings are running sums over one row per account and day. Only the
    first ``seq`` of each calendar day of the log reaches Spark's driver.
    """
    days = (log.groupBy(F.to_date("log_time").alias("day")).agg(F.min("seq").alias("seq"))
            .filter("day is not null").orderBy("seq").collect())
    # For each range of seq the latest day reached before it, then the days reached within it.
    least, ranges, latest = -(1 << 63), [[(-(1 << 63), None)]], None
    for d in days:
        if latest is None or d.day > latest:
            if float(d.seq) != float(ranges[-1][-1][0]):
                ranges.append([(least, latest)])
            ranges[-1].append((d.seq, d.day))
            latest = d.day
    reached = F.array(*(F.array(*(F.struct(F.lit(seq).cast("long").alias("seq"), F.lit(day).cast("date").alias("day")) for seq, day in r))
                        for r in ranges))
    entries = ordered.with_bucket(
        tx.select("seq", "key", F.to_date("event_time").alias("day"), F.col("amount").cast("long").alias("amount")),
        ordered.RangeBuckets(tuple(r[1][0] for r in ranges[1:])), "seq")
    within = F.filter(F.get(reached, F.col(ordered.BUCKET).cast("int")), lambda r: r.seq <= F.col("seq"))
    entries = entries.withColumn("stated", F.greatest("day", F.array_max(within).getField("day")))

    def entry(day, dated, shown, in_time):
        return F.struct(day.alias("day"), *(F.when(c, F.col("amount")).alias(n) for c, n in ((dated, "dated"), (shown, "shown"))),
                        in_time.alias("in_time"))

    yes, no = F.lit(True), F.lit(False)
    day, stated = F.col("day"), F.col("stated")
    entries = entries.select("key", "amount", F.explode(F.array(
        entry(day, yes, no, day == stated), entry(stated, no, yes, no))).alias("e")).select("key", "e.*")
    per_day = entries.groupBy("key", "day").agg(
        F.sum("dated").alias("dated"), F.sum("shown").alias("shown"), F.count("dated").alias("n_dated"),
        F.count("shown").alias("n_shown"), F.max("in_time").alias("in_time"))
    upto = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    run = per_day.select("key", "day", "n_dated", F.when(F.col("in_time"), F.sum("shown").over(upto)).alias("published_balance"),
                         F.sum("dated").over(upto).alias("closing_balance"),
                         (F.sum("n_dated").over(upto) - F.sum("n_shown").over(upto)).alias("late_transactions"))
    closed = F.col("day") < F.lit(latest).cast("date")
    return (run.filter(closed & (F.col("n_dated") > 0) & ~F.col("published_balance").eqNullSafe(F.col("closing_balance")))
            .drop("n_dated"))


# --- accounts that share a holder -----------------------------------------------------

def holder_groups(tx: DataFrame) -> DataFrame:
    """``key, group_key, group_accounts, group_balance`` per account.

    Accounts that carry the same holder name are in one group, and so are those
    linked through other accounts. Every account of a name is linked to the
    name's least account only, so a name that most accounts share costs one
    link each.
    """
    names = materialize(tx.groupBy("key", "name").agg(F.sum(F.col("amount").cast("long")).alias("amount")))
    least = names.groupBy("name").agg(F.min("key").alias("b"))
    groups = components(names.join(least, "name").select(F.col("key").alias("a"), "b")).withColumnRenamed("node", "key")
    accounts = (names.groupBy("key").agg(F.sum("amount").alias("balance")).join(groups, "key", "left")
                .select("key", F.coalesce("component", "key").alias("group_key"), "balance"))
    accounts = materialize(accounts)
    totals = accounts.groupBy("group_key").agg(F.count("*").alias("group_accounts"), F.sum("balance").alias("group_balance"))
    return accounts.drop("balance").join(totals, "group_key").select("key", "group_key", "group_accounts", "group_balance")


# --- which deposits paid for a withdrawal -----------------------------------------------

FUNDING = T.StructType([T.StructField("approved", T.BooleanType()), T.StructField("funds", T.LongType()),
                        T.StructField("received", T.LongType())])


def fund(last: dict, record: dict) -> dict:
    """The decision on a transaction, with all the money that the account has received so far."""
    return {**decide(last, record), "received": last["received"] + max(0, int(record["amount"]))}


def withdrawal_funding(tx: DataFrame, rows_per_range: int = ordered.ROWS_PER_BUCKET) -> DataFrame:
    """``key, withdrawal_seq, deposit_seq, amount``: the deposits that each approved withdrawal spent, oldest money first.

    Number an account's units of money in the order in which they came. A
    deposit brings one stretch of numbers and an approved withdrawal spends the
    next stretch, so where two stretches overlap, the deposit paid for the
    withdrawal. The ends of all stretches, in order, cut the numbers into pieces
    that belong to the next end of either kind. Only the decisions need an
    account's records one after another; the pieces of a busy account are
    found in ranges.
    """
    decided = fold_by_key(tx.select("seq", "key", "amount"), "key", ["seq"], lambda: {**no_funds(), "received": 0}, fund, FUNDING)
    deposit = F.col("amount") > 0
    ends = decided.filter("acc.approved and amount <> 0").select(
        "key", F.when(deposit, F.col("acc.received")).otherwise(F.col("acc.received") - F.col("acc.funds")).alias("upto"),
        F.when(deposit, F.col("seq")).alias("deposit"), F.when(~deposit, F.col("seq")).alias("withdrawal"))
    ends = materialize(ends.groupBy("key", "upto").agg(F.max("deposit").alias("deposit"), F.max("withdrawal").alias("withdrawal")))
    buckets = ordered.plan_buckets(ends, "upto", rows_per_range)
    pieces = ordered.previous_value(ends, buckets, ["key"], ["upto"], "upto", "after")
    for kind in ("deposit", "withdrawal"):
        pieces = ordered.carry_backward(pieces, buckets, ["key"], ["upto"], kind, f"next_{kind}")
    return pieces.select(
        "key", F.coalesce("withdrawal", "next_withdrawal").alias("withdrawal_seq"), F.coalesce("deposit", "next_deposit").alias("deposit_seq"),
        (F.col("upto") - F.coalesce("after", F.lit(0))).alias("amount")).filter("withdrawal_seq is not null")


# --- queries over a folder of landed logs -------------------------------------------------

def balance_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconciled_balances(transaction_log(spark, base_dir))


def closing_balance_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    log = transaction_log(spark, base_dir)
    return closing_corrections(log, account_transactions(log))


def account_holder_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return holder_groups(account_transactions(transaction_log(spark, base_dir)))


def withdrawal_funding_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    return withdrawal_funding(account_transactions(transaction_log(spark, base_dir)))


# --- SQL statements of the same results (DuckDB dialect, logs as views) --------------------

BALANCE_RECONCILIATION_SQL = DECODE_SQL + """
, copies AS (SELECT ak.key, upper(trim(ak.key, ' ')) AS account, amount,
               row_number() OVER (PARTITION BY ak.key, b.value, b.log_time ORDER BY ak.seq) > 1 AS retry
        FROM ak JOIN bank_transactions b USING (seq))
SELECT account, list_sort(list(DISTINCT key)) AS keys, count(*) FILTER (WHERE retry) AS retries,
       CAST(sum(amount) FILTER (WHERE key = account) AS BIGINT) AS published_balance,
       CAST(sum(amount) FILTER (WHERE NOT retry) AS BIGINT) AS balance
FROM copies GROUP BY account"""

CLOSING_BALANCE_CORRECTIONS_SQL = DECODE_SQL + """
, t AS (SELECT seq, key, amount, CAST(epoch_ms(ms) AS DATE) AS day FROM ak),
first AS (SELECT CAST(log_time AS DATE) AS day, min(seq) AS seq FROM bank_transactions GROUP BY ALL),
closed AS (SELECT d.day, min(f.seq) AS seq FROM (SELECT DISTINCT day FROM t) d JOIN first f ON f.day > d.day GROUP BY d.day),
s AS (SELECT k.key, k.day, CASE WHEN bool_or(t.day = k.day AND t.seq < c.seq)
                                THEN CAST(sum(t.amount) FILTER (WHERE t.seq < c.seq) AS BIGINT) END AS published_balance,
             CAST(sum(t.amount) AS BIGINT) AS closing_balance, count(*) FILTER (WHERE t.seq >= c.seq) AS late_transactions
      FROM (SELECT DISTINCT key, day FROM t) k JOIN closed c USING (day) JOIN t ON t.key = k.key AND t.day <= k.day
      GROUP BY k.key, k.day)
SELECT * FROM s WHERE published_balance IS DISTINCT FROM closing_balance"""
