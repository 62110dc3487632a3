"""Streams that follow a changing table, stopped and restarted between files that land in order."""

import random
import tempfile

import pandas as pd
from pyspark.sql import types as T

from keyspan.plans import balances, colours, enrichment, profiles
from keyspan.sources.logs import LOG_SCHEMA, read_log
from keyspan.streaming import jobs, tables
from keyspan.streaming.processors import Fold
from keyspan.streaming.runner import run_until_caught_up

from compare import duck, spark_rows, sql_rows
from landing import land, publish, same


def test_streams_follow_the_user_table(spark, data_dir):
    src = f"{data_dir}/odd"
    landing, work = tempfile.mkdtemp(prefix="keyspan-landing-"), tempfile.mkdtemp(prefix="keyspan-streams-")
    seqs = sorted(r["seq"] for r in read_log(spark, src, "user_profiles").select("seq").collect())
    cuts = [seqs[len(seqs) // 4], seqs[len(seqs) // 2]]
    staged = [land(src, n, landing, 3, cuts) for n in ("user_profiles", "user_purchases")]
    staged += [land(src, n, landing, 3) for n in ("bank_transactions", "colour_votes")]
    runs = [
        lambda: tables.user_profile_changelog_writers(spark, landing, f"{work}/pc", max_files_per_trigger=1),
        lambda: tables.user_segment_writers(spark, landing, f"{work}/us", max_files_per_trigger=1),
        lambda: tables.enrichment_writers(spark, landing, f"{work}/en", max_files_per_trigger=1),
        lambda: jobs.withdrawal_approval_writers(spark, landing, f"{work}/wa", max_files_per_trigger=1),
        lambda: jobs.valid_vote_log_writers(spark, landing, f"{work}/vv", max_files_per_trigger=1),
    ]
    for i in range(3):
        for files in staged:
            publish(files[i], 1_700_000_000 + i)
        for make in runs:  # a fresh start of every job from its checkpoint
            run_until_caught_up(make())

    assert same(spark.read.parquet(f"{work}/pc/changes"), profiles.user_profile_changelog(spark, src))
    segments = tables.read_user_segments(spark, f"{work}/us")
    assert spark_rows(segments) == sql_rows(duck(src), tables.USER_SEGMENT_COUNTS_SQL)
    assert sum(r["users"] for r in segments.collect()) == profiles.user_profile_snapshot(spark, src).count()
    assert same(tables.read_enriched(spark, f"{work}/en"), enrichment.user_purchase_enrichment(spark, src))
    tx = balances.account_transactions(read_log(spark, src, "bank_transactions"))
    assert same(spark.read.parquet(f"{work}/wa/decisions"), balances.withdrawal_approvals(tx))
    assert same(spark.read.parquet(f"{work}/wa/quarantine"), balances.transaction_quarantine(spark, src))
    assert same(spark.read.parquet(f"{work}/vv/quarantine"), colours.vote_quarantine_query(spark, src))


def test_approvals_equal_a_plain_account_book(spark):
    """Amounts made up at random."""
    rng = random.Random(2)
    rows = [(i, rng.choice("abc"), rng.randint(-99, 60)) for i in range(300)]
    rows += [(300 + i, "d", a) for i, a in enumerate((-5, 100, -130, -60))]
    funds, want = {}, []
    for seq, key, amount in rows:
        approved = amount >= 0 or funds.get(key, 0) + amount >= 0
        funds[key] = funds.get(key, 0) + amount * approved
        want.append((seq, key, amount, approved, funds[key]))
    tx = spark.createDataFrame(rows, "seq long, key string, amount int")
    assert sorted(tuple(r) for r in balances.withdrawal_approvals(tx).collect()) == want
    assert [r[3:] for r in want[-4:]] == [(False, 0), (True, 100), (False, 100), (True, 40)]


def test_streamed_folds_hold_few_records_at_once():
    """Records made up for the test: one key has most of them, and its results come in parts."""
    class Store(dict):
        getValue, updateValue = dict.get, dict.__setitem__

    fold = Fold("key", ["seq"], lambda: 0, lambda total, r: total + r["n"], T.LongType(), True)
    fold.acc = Store({("a",): (1000,)})
    n = 3 * fold.ROWS_AT_ONCE
    rows = pd.DataFrame({"seq": range(n), "key": ["ab"[i % 50 == 0] for i in range(n)], "n": 1})
    parts = list(fold.handleInputRows(None, iter([rows[n // 2:], rows[:n // 2]]), None))
    assert max(map(len, parts)) <= fold.ROWS_AT_ONCE
    got = pd.concat(parts)
    totals = rows.groupby("key").cumcount() + 1 + 1000 * (rows["key"] == "a")
    assert got.sort_values("seq")["acc"].tolist() == totals.tolist()
    assert fold.acc == {("a",): (1000 + n * 49 // 50,), ("b",): (n // 50,)}


def test_member_state_is_cut_by_the_number_of_records(spark, data_dir, monkeypatch):
    """More records than ``MEMBER_ROWS`` for each core make more tasks, not longer ones."""
    src, asked = f"{data_dir}/sf0.001", []
    rows = sum(read_log(spark, src, n).count() for n in ("user_profiles", "user_purchases"))
    monkeypatch.setattr(tables, "MEMBER_ROWS", 10)
    monkeypatch.setattr(tables, "run_until_caught_up", lambda writers, partitions: asked.append(partitions))
    monkeypatch.setattr(tables, "read_members", lambda spark, work: None)
    tables.member_spend_stream(spark, src)
    assert asked == [-(-rows // 10)]


def test_member_totals_do_not_depend_on_arrival(spark, tmp_path):
    """Purchases and profiles made up at random, landed in any order and partly twice."""
    rng = random.Random(3)
    records = [(i, rng.choice("abcd"), rng.random() < 0.3, rng.random() < 0.4, rng.randint(1, 9)) for i in range(300)]
    want, bad = {}, set()
    for seq, key, update, odd, n in records:
        if update and odd:
            want.pop(key, None)
        elif update:
            since, _, bought, cents = want.get(key, (seq, None, 0, 0))
            want[key] = (since, f"tier={n}", bought, cents)
        elif odd:
            bad.add(seq)
        elif key in want:
            since, profile, bought, cents = want[key]
            want[key] = (since, profile, bought + 1, cents + 250 * n)
    rng.shuffle(records)
    for i in range(3):
        part = records[i * 100:(i + 1) * 100]
        profile_rows = [(s, k, None if odd else f"tier={n}", None) for s, k, update, odd, n in part if update]
        purchase_rows = [(s, k, "gift" if odd else f"order-{s}: {n} x jam @ 2.50", None)
                         for s, k, update, odd, n in part + records[:i * 100:3] if not update]
        for name, rows in (("user_profiles", profile_rows), ("user_purchases", purchase_rows)):
            spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/{name}-{i}.parquet")
        run_until_caught_up(tables.member_spend_writers(spark, f"{tmp_path}/in", f"{tmp_path}/out", shards=3))
    got = {r.key: tuple(r)[1:] for r in tables.read_members(spark, f"{tmp_path}/out").collect()}
    assert got == want
    assert sorted(r.seq for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()) == sorted(bad)
