from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyspan.operators.folds import fold_by_key, mergeable_fold_by_key, retractable_fold_by_key
from keyspan.operators.tables import signed_deltas
from keyspan.plans import balances as B
from keyspan.plans import colours as C


def test_fold_matches_builtin_running_balance(spark, data_dir):
    log = B.read_log(spark, f"{data_dir}/odd", "bank_transactions")
    tx = B.account_transactions(log).select("seq", "key", "amount")
    folded = fold_by_key(tx, "key", ["seq"], lambda: 0, lambda acc, r: acc + int(r["amount"]), T.LongType(),
                         partitions=3)
    want = B.balance_changes(B.account_transactions(log), B.ordered.plan_buckets(log, "seq"))
    got = folded.select("seq", "key", F.col("acc").alias("balance"))
    assert got.exceptAll(want.select("seq", "key", "balance")).count() == 0
    assert got.count() == want.count()
    final = fold_by_key(tx, "key", ["seq"], lambda: 0, lambda acc, r: acc + int(r["amount"]), T.LongType(),
                        emit_every=False, partitions=3)
    bal = B.balances(B.account_transactions(log)).select("key", F.col("balance").alias("acc"))
    assert final.exceptAll(bal).count() == 0 and bal.exceptAll(final).count() == 0


def test_retractable_fold_gives_colour_lengths(spark, log):
    votes = log([(0, None, "Ana,Blue"), (1, None, "ben,green"), (2, None, "ANA,red"), (3, None, "cy,red"),
                 (4, None, ",green"), (5, None, "ben,blue")])
    b = C.ordered.plan_buckets(votes, "seq")
    prev = C.ordered.previous_value(C.valid_votes(votes), b, ["user"], ["seq"], "colour", "old")
    rows = signed_deltas(prev, "seq", "old", "colour", "colour")
    res = retractable_fold_by_key(rows, "colour", ["seq", "weight"], lambda: 0,
                                  lambda acc, r: acc + len(r["colour"]), lambda acc, r: acc - len(r["colour"]),
                                  T.LongType(), emit_every=False)
    assert {r["colour"]: r["acc"] for r in res.collect()} == {"blue": 4, "green": 5, "red": 6}


def test_mergeable_fold_equals_the_serial_one(spark):
    """Texts joined in order, which depends on every place; one key has most rows."""
    rows = [(i * 7 % 1000, "hot" if i % 10 else f"k{i % 30}", str(i % 10)) for i in range(1000)]
    df = spark.createDataFrame(rows, "seq long, key string, value string")
    fold = ("key", ["seq"], lambda: "", lambda acc, r: acc + r["value"])
    serial = fold_by_key(df, *fold, T.StringType(), emit_every=False)
    for rows_per_range in (40, 5000):
        mergeable = mergeable_fold_by_key(df, *fold, lambda a, b: a + b, T.StringType(), rows_per_range)
        assert sorted(map(tuple, mergeable.collect())) == sorted(map(tuple, serial.collect()))
