"""Streams over logs that land in several files, stopped and restarted."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from keyspan.operators.ordered import plan_buckets
from keyspan.plans import balances, colours, profiles, words
from keyspan.sources.logs import LOG_SCHEMA
from keyspan.streaming import jobs
from keyspan.streaming.runner import current_upserts, read_upserts, run_until_caught_up, upsert_writer
from keyspan.streaming.totals import read_totals, totals_writer, write_running_totals

from landing import land, publish, same


def test_streams_resume_and_equal_batch(spark, data_dir):
    src = f"{data_dir}/odd"
    landing = tempfile.mkdtemp(prefix="keyspan-landing-")
    work = tempfile.mkdtemp(prefix="keyspan-streams-")
    staged = {n: land(src, n, landing, 3) for n in ("text_lines", "bank_transactions", "user_profiles", "colour_votes")}
    runs = [
        lambda: jobs.word_count_changelog_writers(spark, landing, f"{work}/wc", max_files_per_trigger=1),
        lambda: jobs.word_count_writers(spark, landing, f"{work}/wcs", max_files_per_trigger=1),
        lambda: jobs.bank_balance_writers(spark, landing, f"{work}/bb", max_files_per_trigger=1),
        lambda: jobs.transactions_ingest_writers(spark, landing, f"{work}/ti", max_files_per_trigger=1),
        lambda: jobs.user_table_writers(spark, landing, f"{work}/ut", max_files_per_trigger=1),
        lambda: jobs.favourite_colour_writers(spark, landing, f"{work}/fc", max_files_per_trigger=1, rows_per_range=50),
    ]
    t = 1_700_000_000
    for i in range(3):
        for files in staged.values():
            publish(files[i], t + i)
        for make in runs:  # a fresh start of every job from its checkpoint
            run_until_caught_up(make())

    assert same(spark.read.parquet(f"{work}/wc/changes").select("seq", "pos", "word", "count"),
                 words.word_count_changelog(spark, src))
    assert same(read_upserts(spark, f"{work}/wcs/counts", ["word"], ["count"]), words.word_count(spark, src))
    assert same(spark.read.parquet(f"{work}/bb/balances").select("seq", "value"),
                 balances.bank_balance_changelog(spark, src).select(
                     "seq", F.to_json(F.struct("count", "balance", "time")).alias("value")))
    assert same(spark.read.parquet(f"{work}/fc/counts").select("seq", "weight", "colour", "users"),
                 colours.favourite_colour_changelog(spark, src))
    assert same(spark.read.parquet(f"{work}/ti/transactions").select(
        "seq", "key", "name", "amount", "time", "event_time"), balances.transactions_parse(spark, src))
    assert same(jobs.read_user_table(spark, f"{work}/ut"), profiles.user_profile_snapshot(spark, src))
    assert same(spark.read.parquet(f"{work}/ti/quarantine").select("seq", "key", "value", "reason"),
                 balances.transaction_quarantine(spark, src))


def test_totals_carry_over_and_replay(spark):
    """Amounts made up for the test; groups are cut into ranges of a few rows."""
    work = tempfile.mkdtemp(prefix="keyspan-totals-")
    write = totals_writer(f"{work}/t", "g", "n", "total", f"{work}/c", rows_per_range=7)
    rows = [(i, "ab"[i % 3 == 0], i % 5 - 1) for i in range(90)]
    for batch_id, (lo, hi) in enumerate([(0, 40), (40, 41), (41, 90)]):
        batch = spark.createDataFrame([r for r in rows if lo <= r[0] < hi], "seq long, g string, n int")
        write(batch, batch_id)
        write(batch, batch_id)
    totals, want = {"a": 0, "b": 0}, []
    for seq, g, n in rows:
        totals[g] += n
        want.append((seq, g, n, totals[g]))
    got = spark.read.parquet(f"{work}/c").select("seq", "g", "n", "total").orderBy("seq").collect()
    assert [tuple(r) for r in got] == want
    assert {r["g"]: r["total"] for r in read_totals(spark, f"{work}/t").collect()} == totals


def test_frequent_keys_are_cut_into_ranges_across_micro_batches(spark):
    """Amounts made up for the test: key a has most rows; a micro-batch is run twice, as after a stop."""
    work = tempfile.mkdtemp(prefix="keyspan-totals-")
    rows = [(i, "ab"[i % 9 == 0], i * 7 % 11 - 4) for i in range(90)]
    measures = {"n": ("count", "*"), "total": ("sum", "amount"), "most": ("max", "amount")}
    for batch_id, (lo, hi) in enumerate([(0, 40), (40, 41), (40, 41), (41, 90)]):
        batch = spark.createDataFrame([r for r in rows if lo <= r[0] < hi], "seq long, key string, amount long")
        ranges = plan_buckets(batch, "seq", 7)
        assert (ranges.count > 1) == (hi - lo > 7)
        write_running_totals(batch, max(0, batch_id - (batch_id > 1)), ranges, "key", ["seq"], measures, f"{work}/t", f"{work}/c")
    held, want = {}, []
    for seq, key, amount in rows:
        n, total, most = held.get(key, (0, 0, amount))
        held[key] = (n + 1, total + amount, max(most, amount))
        want.append((seq, key, amount, *held[key]))
    got = spark.read.parquet(f"{work}/c").select("seq", "key", "amount", *measures).orderBy("seq").collect()
    assert [tuple(r) for r in got] == want


def test_compacted_tables_read_the_same(spark):
    """Rows made up for the test: later micro-batches replace and delete earlier rows."""
    path = tempfile.mkdtemp(prefix="keyspan-upserts-") + "/table"
    write = upsert_writer(path, ["key"], [F.col("seq")], compact_every=3)
    want, schema = {}, "key string, value string, seq long"
    for batch_id in range(8):
        rows = [(f"k{i}", None if (i + batch_id) % 4 == 0 else f"v{batch_id}", batch_id) for i in range(batch_id % 3, 20, 3)]
        write(spark.createDataFrame(rows, schema), batch_id)
        want |= {k: (v, s) for k, v, s in rows}
        if batch_id == 4:  # a compaction that stopped before its files were named
            spark.createDataFrame([("k0", "stale", 99)], schema).write.parquet(f"{path}-compacted/stopped")
        if batch_id in (3, 6):  # stopped after compacting, and run again
            write(spark.createDataFrame(rows, schema), batch_id)
        got = read_upserts(spark, path, ["key"], ["value", "seq"], [F.col("seq")])
        assert {r["key"]: (r["value"], r["seq"]) for r in got.collect()} == want
    assert {r[0] for r in current_upserts(spark, path).where("batch_id > 5").select("batch_id").distinct().collect()} == {6, 7}
    assert current_upserts(spark, path).count() < spark.read.parquet(path).count()


def test_replayed_batch_is_written_once(spark, data_dir):
    """Running a caught-up stream again adds nothing."""
    src = f"{data_dir}/sf0.001"
    work = tempfile.mkdtemp(prefix="keyspan-streams-")
    run_until_caught_up(jobs.word_count_changelog_writers(spark, src, work))
    first = spark.read.parquet(f"{work}/changes").count()
    run_until_caught_up(jobs.word_count_changelog_writers(spark, src, work))
    assert spark.read.parquet(f"{work}/changes").count() == first == words.word_count_changelog(spark, src).count()
    assert same(jobs.favourite_colour_snapshot_stream(spark, src), colours.favourite_colour(spark, src))


def test_vote_stream_reports_outcomes_in_flight(spark, data_dir):
    src = f"{data_dir}/odd"
    work = tempfile.mkdtemp(prefix="keyspan-streams-")
    queries = run_until_caught_up(jobs.valid_vote_log_writers(spark, src, work))
    seen = {}
    for p in queries[0].recentProgress:
        for k, v in p.observedMetrics.get("vote_audit", {}).asDict().items() if "vote_audit" in p.observedMetrics else []:
            seen[k] = seen.get(k, 0) + v
    want = {r["outcome"]: r["records"] for r in colours.vote_audit_metrics(spark, src).collect()}
    assert seen == want


def test_failed_batch_is_replayed_once(spark, data_dir):
    """A micro-batch that fails half-way is replayed on restart; its partition
    is rewritten, so nothing is lost or repeated."""
    from keyspan.sources.logs import read_log_stream
    from keyspan.streaming.runner import batch_partition_writer

    src = f"{data_dir}/odd"
    landing = tempfile.mkdtemp(prefix="keyspan-landing-")
    work = tempfile.mkdtemp(prefix="keyspan-streams-")
    files = land(src, "user_profiles", landing, 3)
    for i, f in enumerate(files):
        publish(f, 1_700_000_000 + i)
    marker = os.path.join(work, "failed-once")
    write = batch_partition_writer(f"{work}/out")

    def flaky(batch, batch_id):
        write(batch, batch_id)
        if batch_id == 1 and not os.path.exists(marker):
            open(marker, "w").close()
            raise RuntimeError("simulated crash after writing batch 1")

    def writers():
        log = read_log_stream(spark, landing, "user_profiles", max_files_per_trigger=1)
        return [log.writeStream.option("checkpointLocation", f"{work}/ck").foreachBatch(flaky)]

    try:
        run_until_caught_up(writers())
        raise AssertionError("the first run should fail")
    except Exception as e:
        assert "simulated crash" in str(e)
    run_until_caught_up(writers())
    out = spark.read.parquet(f"{work}/out")
    want = profiles.read_log(spark, src, "user_profiles")
    assert out.count() == want.count()
    assert same(out.drop("batch_id"), want.select(*[F.col(c) for c in out.drop("batch_id").columns]))


def test_final_hours_equal_the_batch_counts(spark, data_dir):
    """In a log that lands at once no record is late, and every hour but the last ones is final."""
    src = f"{data_dir}/odd"
    got, want = jobs.word_count_hourly_stream(spark, src), words.word_count_hourly(spark, src)
    assert got.count() > 0 and got.exceptAll(want).count() == 0


def test_records_of_final_hours_are_dropped(spark):
    """Lines made up for the test: one for ten o'clock lands after record time has passed noon and the allowance."""
    landing, work = tempfile.mkdtemp(prefix="keyspan-landing-"), tempfile.mkdtemp(prefix="keyspan-streams-")
    files = [[(1, "a b", "10:05"), (2, "a", "10:40")], [(3, "a", "10:50"), (4, "c", "16:00")],
             [(5, "a late", "10:55"), (6, "c", "15:10"), (7, "d", "20:00")], [(8, "e", "20:10")]]
    for i, lines in enumerate(files):
        rows = [(seq, None, text, dt.datetime.fromisoformat(f"2026-03-01T{at}:00+00:00")) for seq, text, at in lines]
        name = f"{landing}/.text_lines-{i}.parquet.tmp"
        table = spark.createDataFrame(rows, LOG_SCHEMA).toArrow()
        pq.write_table(table, name)
        publish(name, 1_700_000_000 + i)
        run_until_caught_up(jobs.word_count_hourly_writers(spark, landing, work, max_files_per_trigger=1))
    got = {(r["window_start"].hour, r["word"]): r["count"] for r in spark.read.parquet(f"{work}/hourly").withColumn(
        "window_start", F.col("window_start").cast("timestamp_ntz")).collect()}
    assert got == {(10, "a"): 3, (10, "b"): 1, (15, "c"): 1, (16, "c"): 1}
