"""The continuously running versions of the jobs.

Each ``*_writers`` function declares the streaming queries of one job over a
folder of landed log files (``source``) and returns their writers; the caller
starts them (``run_until_caught_up`` for a run over everything landed so
far, or ``start()`` for a long-running job). All progress and state lives in
checkpoint folders under ``work``, so a job can be stopped and started again
any number of times without losing or repeating output. The ``*_stream``
functions run one job over a base folder into a fresh working folder and read
the result back.

Stateful steps use ``transformWithStateInPandas`` (one small state value per
key in RocksDB, grouped by key shard); streams of coalesced updates use Spark's own streaming
aggregation in update mode; plain appends use the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from keyspan.functions.text import with_words
from keyspan.functions.votes import OUTCOME_VALID, OUTCOMES
from keyspan.operators.ordered import ROWS_PER_BUCKET, plan_buckets
from keyspan.operators.records import filter_records, map_values, observe_counts, select_key
from keyspan.plans import balances as batch_balances
from keyspan.plans import colours as batch_colours
from keyspan.plans.words import bad_lines, line_tokens
from keyspan.session import prepare, run_dir, written
from keyspan.sources.logs import (BANK_TRANSACTIONS, COLOUR_VOTES, TEXT_LINES, USER_PROFILES,
                                  read_log, read_log_stream)
from keyspan.streaming.folds import fold_stream_by_key, key_shard
from keyspan.streaming.processors import UserColour
from keyspan.streaming.runner import (BATCH_ID, file_sink, read_upserts, run_until_caught_up, state_partitions,
                                      upsert_sink, upsert_writer)
from keyspan.streaming.totals import read_totals, totals_writer, write_running_totals

# Lateness allowance for hourly counts: an hour is final once record time has
# passed its end by this much; later records for it are dropped.
HOURLY_LATENESS = "2 hours"


def _paths(work: str, *names: str) -> dict[str, str]:
    return {n: f"{work}/{n}" for n in names}


def job_shards(spark: SparkSession, work: str, wanted: int | None = None) -> int:
    """The number of key shards of a job's keyed state, fixed at its first start.

    Keyed processors are grouped by ``hash(key) mod shards``; the number is
    stored next to the checkpoints so that a restarted job finds every key's
    state under the same shard.
    """
    path = f"{work}/settings/shards"
    try:
        return int(spark.read.parquet(path).first()["shards"])
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        n = int(wanted or 4 * spark.sparkContext.defaultParallelism)
        spark.createDataFrame([(n,)], "shards int").write.mode("errorifexists").parquet(path)
        return n


def sized_partitions(spark: SparkSession, base_dir: str, *names: str, rows_per_partition: int = 1_000_000) -> int:
    """State partitions for a run over the logs ``names`` in ``base_dir``."""
    rows = sum(read_log(spark, base_dir, n).count() for n in names)
    return state_partitions(spark, rows, rows_per_partition)


# --- word count ---------------------------------------------------------------

def word_count_writers(spark: SparkSession, source: str, work: str,
                       max_files_per_trigger: int | None = None) -> list[DataStreamWriter]:
    """Coalesced word counts upserted into ``counts``; null lines to ``bad``."""
    p = _paths(work, "counts", "bad", "ck_counts", "ck_bad")
    lines = read_log_stream(spark, source, TEXT_LINES, max_files_per_trigger)
    counts = (line_tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    return [upsert_sink(counts, p["counts"], p["ck_counts"], ["word"], [F.col("count")]),
            file_sink(bad_lines(lines), p["bad"], p["ck_bad"])]


def word_count_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    work = run_dir(spark, "word-count-stream")
    run_until_caught_up(word_count_writers(spark, base_dir, work), sized_partitions(spark, base_dir, TEXT_LINES))
    return read_upserts(spark, f"{work}/counts", ["word"], ["count"], [F.col("count")])


def word_count_changelog_writers(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None,
                                 rows_per_range: int = ROWS_PER_BUCKET) -> list[DataStreamWriter]:
    """Every word occurrence with the word's new running count, appended to ``changes``; null lines to ``bad``.

    The counts of all words so far are kept in ``table``.
    """
    p = _paths(work, "changes", "bad", "ck_changes", "ck_bad")
    lines = read_log_stream(spark, source, TEXT_LINES, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_running_totals(line_tokens(batch).select("seq", "pos", "word"), batch_id, plan_buckets(batch, "seq", rows_per_range),
                             "word", ["seq", "pos"], {"count": ("count", "*")}, f"{work}/table", p["changes"])

    return [lines.writeStream.option("checkpointLocation", p["ck_changes"]).foreachBatch(write),
            file_sink(bad_lines(lines), p["bad"], p["ck_bad"])]


def word_count_changelog_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    work = run_dir(spark, "word-changes-stream")
    run_until_caught_up(word_count_changelog_writers(spark, base_dir, work))
    return spark.read.parquet(f"{work}/changes").select("seq", "pos", "word", "count")


def word_count_hourly_writers(spark: SparkSession, source: str, work: str,
                              lateness: str = HOURLY_LATENESS,
                              max_files_per_trigger: int | None = None) -> list[DataStreamWriter]:
    """Hourly counts by record time, each hour appended once it is final."""
    p = _paths(work, "hourly", "ck_hourly")
    lines = read_log_stream(spark, source, TEXT_LINES, max_files_per_trigger)
    split = with_words(lines.filter(F.col("value").isNotNull()).select("log_time", "value"))
    hourly = (split.withWatermark("log_time", lateness)
              .select(F.window("log_time", "1 hour").alias("w"), F.posexplode_outer("words").alias("pos", "word"))
              .filter(F.col("pos").isNotNull())
              .groupBy("w", "word").agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("w.start").alias("window_start"), "word", "count"))
    return [file_sink(hourly, p["hourly"], p["ck_hourly"])]


def word_count_hourly_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    work = run_dir(spark, "word-hourly-stream")
    run_until_caught_up(word_count_hourly_writers(spark, base_dir, work), sized_partitions(spark, base_dir, TEXT_LINES))
    return spark.read.parquet(f"{work}/hourly")


# --- favourite colour -----------------------------------------------------------

def valid_vote_log_writers(spark: SparkSession, source: str, work: str,
                           max_files_per_trigger: int | None = None) -> list[DataStreamWriter]:
    """Valid votes re-keyed by user to the intermediate log; errors to ``quarantine``."""
    p = _paths(work, "user_colours", "quarantine", "ck_user_colours", "ck_quarantine")
    votes = read_log_stream(spark, source, COLOUR_VOTES, max_files_per_trigger)
    parsed = batch_colours.parsed_votes(votes)
    # In-flight audit: per micro-batch counts of each check outcome, reported
    # in the query's progress (no extra pass over the records).
    audited = observe_counts(parsed, "vote_audit", {
        o: F.count(F.when(F.col("outcome") == o, 1)) for o in OUTCOMES})
    valid = filter_records(audited, F.col("outcome") == OUTCOME_VALID)
    keyed = map_values(select_key(valid, F.col("user")), F.col("colour")).select("seq", "key", "value")
    return [file_sink(keyed, p["user_colours"], p["ck_user_colours"]),
            file_sink(batch_colours.vote_quarantine(votes), p["quarantine"], p["ck_quarantine"])]


def _colour_deltas(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None,
                   shards: int | None, emit_unchanged: bool = False) -> DataStreamWriter:
    """What every vote takes from and adds to the colours, to be summed.

    Votes come from the landed log, which keeps their arrival order across micro-batches.
    """
    votes = batch_colours.valid_votes(read_log_stream(spark, source, COLOUR_VOTES, max_files_per_trigger))
    n = job_shards(spark, work, shards)
    return votes.select("*", key_shard("user", n)).groupBy("_shard").transformWithStateInPandas(
        UserColour(emit_unchanged), outputStructType=UserColour.OUTPUT, outputMode="Append", timeMode="None").writeStream


def favourite_colour_writers(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None,
                             shards: int | None = None, emit_unchanged: bool = False,
                             rows_per_range: int = ROWS_PER_BUCKET) -> list[DataStreamWriter]:
    """Every change of a colour's user count to ``counts``, beside the outputs of ``valid_vote_log_writers``."""
    deltas = _colour_deltas(spark, source, work, max_files_per_trigger, shards, emit_unchanged)
    write = totals_writer(f"{work}/table", "colour", "weight", "users", f"{work}/counts", ("seq", "weight"), rows_per_range)
    return [*valid_vote_log_writers(spark, source, work, max_files_per_trigger),
            deltas.option("checkpointLocation", f"{work}/ck_counts").foreachBatch(write)]


def favourite_colour_snapshot_writers(spark: SparkSession, source: str, work: str,
                                      max_files_per_trigger: int | None = None,
                                      shards: int | None = None) -> list[DataStreamWriter]:
    """The colour-count table, renewed in ``table``, beside the outputs of ``valid_vote_log_writers``."""
    deltas = _colour_deltas(spark, source, work, max_files_per_trigger, shards)
    return [*valid_vote_log_writers(spark, source, work, max_files_per_trigger),
            deltas.option("checkpointLocation", f"{work}/ck_table").foreachBatch(
                totals_writer(f"{work}/table", "colour", "weight", "users"))]


def favourite_colour_stream(spark: SparkSession, base_dir: str, emit_unchanged: bool = False) -> DataFrame:
    """Every change of a colour's user count, appended exactly once."""
    prepare(spark)
    work = run_dir(spark, "colour-stream")
    parts = sized_partitions(spark, base_dir, COLOUR_VOTES)
    run_until_caught_up(favourite_colour_writers(
        spark, base_dir, work, shards=4 * parts, emit_unchanged=emit_unchanged), parts)
    return spark.read.parquet(f"{work}/counts").select("seq", "weight", "colour", "users")


def favourite_colour_quarantine_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The error votes that the colour job sets aside while it counts the others."""
    prepare(spark)
    work = run_dir(spark, "colour-stream")
    parts = sized_partitions(spark, base_dir, COLOUR_VOTES)
    run_until_caught_up(favourite_colour_writers(spark, base_dir, work, shards=4 * parts), parts)
    return spark.read.parquet(f"{work}/quarantine")


def favourite_colour_snapshot_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The colour-count table, upserted once per micro-batch with merged updates."""
    prepare(spark)
    work = run_dir(spark, "colour-table-stream")
    parts = sized_partitions(spark, base_dir, COLOUR_VOTES)
    run_until_caught_up(favourite_colour_snapshot_writers(spark, base_dir, work, shards=4 * parts), parts)
    table = read_totals(spark, f"{work}/table")
    return spark.createDataFrame([], "colour string, users long") if table is None else table


# --- bank balance ---------------------------------------------------------------

def bank_balance_writers(spark: SparkSession, source: str, work: str,
                         max_files_per_trigger: int | None = None,
                         rows_per_range: int = ROWS_PER_BUCKET) -> list[DataStreamWriter]:
    """A JSON balance record after every valid transaction, to ``balances``; bad values to ``quarantine``.

    Each micro-batch is decoded once and written for both. What every account
    holds so far is kept in ``table``.
    """
    p = _paths(work, "balances", "quarantine", "table", "ck_balances")
    log = read_log_stream(spark, source, BANK_TRANSACTIONS, max_files_per_trigger)

    def records(running: DataFrame) -> DataFrame:
        return running.select("seq", "key", F.to_json(F.struct(*batch_balances.balance_columns("n", "b", "t"))).alias("value"))

    def write(batch: DataFrame, batch_id: int) -> None:
        dec = written(batch_balances.decoded(batch).select(
            "seq", "key", F.col("amount").cast("long").alias("amount"), "millis", "reason",
            F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")), "decoded-transactions")
        batch_balances.rejected(dec).write.mode("overwrite").parquet(f"{p['quarantine']}/{BATCH_ID}={batch_id}")
        tx = dec.filter("reason is null and key is not null").select("seq", "key", "amount", "millis")
        write_running_totals(tx, batch_id, plan_buckets(tx, "seq", rows_per_range), "key", ["seq"],
                             {"n": ("count", "*"), "b": ("sum", "amount"), "t": ("max", "millis")}, p["table"], p["balances"], records)

    return [log.writeStream.option("checkpointLocation", p["ck_balances"]).foreachBatch(write)]


def bank_balance_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    work = run_dir(spark, "balance-stream")
    run_until_caught_up(bank_balance_writers(spark, base_dir, work))
    return spark.read.parquet(f"{work}/balances").select("seq", "key", "value")


def withdrawal_approval_writers(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None,
                                shards: int | None = None) -> list[DataStreamWriter]:
    """Every valid transaction with its decision, appended to ``decisions``; bad values to ``quarantine``."""
    log = read_log_stream(spark, source, BANK_TRANSACTIONS, max_files_per_trigger)
    decided = fold_stream_by_key(
        batch_balances.account_transactions(log).select("seq", "key", "amount"), "key", ["seq"],
        batch_balances.no_funds, batch_balances.decide, batch_balances.DECISION, job_shards(spark, work, shards))
    return [file_sink(batch_balances.decision_columns(decided), f"{work}/decisions", f"{work}/ck_decisions"),
            file_sink(batch_balances.quarantine(log), f"{work}/quarantine", f"{work}/ck_quarantine")]


def withdrawal_approval_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    work = run_dir(spark, "approvals-stream")
    parts = sized_partitions(spark, base_dir, BANK_TRANSACTIONS)
    run_until_caught_up(withdrawal_approval_writers(spark, base_dir, work, shards=4 * parts), parts)
    return spark.read.parquet(f"{work}/decisions")


def bank_balance_snapshot_writers(spark: SparkSession, source: str, work: str,
                                  max_files_per_trigger: int | None = None) -> list[DataStreamWriter]:
    """Current balances upserted into ``table`` (merged per micro-batch)."""
    p = _paths(work, "table", "quarantine", "ck_table", "ck_quarantine")
    log = read_log_stream(spark, source, BANK_TRANSACTIONS, max_files_per_trigger)
    agg = (batch_balances.account_transactions(log).groupBy("key")
           .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("long")).alias("b"),
                F.max("millis").alias("t")))
    return [upsert_sink(agg, p["table"], p["ck_table"], ["key"], [F.col("n")]),
            file_sink(batch_balances.quarantine(log), p["quarantine"], p["ck_quarantine"])]


def bank_balance_snapshot_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    work = run_dir(spark, "balance-table-stream")
    run_until_caught_up(bank_balance_snapshot_writers(spark, base_dir, work),
                        sized_partitions(spark, base_dir, BANK_TRANSACTIONS))
    cur = read_upserts(spark, f"{work}/table", ["key"], ["n", "b", "t"], [F.col("n")])
    return cur.select("key", *batch_balances.balance_columns("n", "b", "t"))


def transactions_ingest_writers(spark: SparkSession, source: str, work: str,
                                max_files_per_trigger: int | None = None) -> list[DataStreamWriter]:
    """Typed valid transactions to ``transactions``, failures to ``quarantine``.

    One query fans out to both tables: each micro-batch is decoded once
    (kept for the two writes) and written to its own ``batch_id``
    partition in each table, so a replayed micro-batch replaces its earlier
    attempt and every record lands exactly once.
    """
    p = _paths(work, "transactions", "quarantine", "ck_ingest")
    log = read_log_stream(spark, source, BANK_TRANSACTIONS, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        dec = batch_balances.decoded(batch).persist()
        try:
            (dec.filter(F.col("reason").isNull())
             .select("seq", "key", "name", "amount", "time", F.timestamp_millis("millis").alias("event_time"))
             .write.mode("overwrite").parquet(f"{p['transactions']}/{BATCH_ID}={batch_id}"))
            (dec.filter(F.col("reason").isNotNull()).select("seq", "key", "value", "reason")
             .write.mode("overwrite").parquet(f"{p['quarantine']}/{BATCH_ID}={batch_id}"))
        finally:
            dec.unpersist()

    return [log.writeStream.option("checkpointLocation", p["ck_ingest"]).foreachBatch(write)]


def transactions_ingest_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    work = run_dir(spark, "ingest-stream")
    run_until_caught_up(transactions_ingest_writers(spark, base_dir, work))
    return spark.read.parquet(f"{work}/transactions").select(
        "seq", "key", "name", "amount", "time", "event_time")


# --- user table ------------------------------------------------

def _latest_in_batch(batch: DataFrame) -> DataFrame:
    """The last record per key within one micro-batch (null keys ignored)."""
    return (batch.filter(F.col("key").isNotNull())
            .groupBy("key").agg(F.max_by(F.struct("value", "seq"), "seq").alias("r"))
            .select("key", F.col("r.value").alias("value"), F.col("r.seq").alias("seq")))


def user_table_writers(spark: SparkSession, source: str, work: str,
                       max_files_per_trigger: int | None = None) -> list[DataStreamWriter]:
    """The user table kept current in ``table``: one upsert (or tombstone) per
    changed key and micro-batch."""
    log = read_log_stream(spark, source, USER_PROFILES, max_files_per_trigger)
    return [log.writeStream.option("checkpointLocation", f"{work}/ck_table")
            .foreachBatch(upsert_writer(f"{work}/table", ["key"], [F.col("seq")], _latest_in_batch))]


def read_user_table(spark: SparkSession, work: str) -> DataFrame:
    """The live rows of a user table kept by ``user_table_writers``; empty until its first micro-batch is written."""
    try:
        cur = read_upserts(spark, f"{work}/table", ["key"], ["value", "seq"], [F.col("seq")])
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], "key string, value string, seq long")
    return cur.filter(F.col("value").isNotNull())


def user_profile_table_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    work = run_dir(spark, "user-table-stream")
    run_until_caught_up(user_table_writers(spark, base_dir, work))
    return read_user_table(spark, work)
