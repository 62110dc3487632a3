import random

import pandas as pd
from pyspark.sql import functions as F

from keyspan.operators import ordered
from keyspan.plans import balances as B
from keyspan.plans import segments as G


def test_anomaly_scores_match_brute_force(spark, data_dir):
    log = B.read_log(spark, f"{data_dir}/sf0.001", "bank_transactions")
    tx = B.account_transactions(log)
    got = G.anomaly_scores(tx, ordered.plan_buckets(log, "seq", rows_per_bucket=11)).toPandas().set_index("seq")
    df = tx.select("seq", "key", "amount").toPandas().sort_values("seq")
    for _, g in df.groupby("key"):
        a = g["amount"].astype(float).tolist()
        for i, seq in enumerate(g["seq"]):
            r = got.loc[seq]
            assert r["prior_transactions"] == i
            if i >= 2:
                prev = pd.Series(a[:i])
                std = prev.std(ddof=0)
                if std > 1e-9:
                    assert abs(r["score"] - abs(a[i] - prev.mean()) / std) <= 1e-6 * max(1.0, r["score"])


def test_spread_of_large_amounts_is_exact(spark):
    rows = [(i, "same", 2147483001) for i in range(7)] + [(10 + i, "near", 2_000_000_000 + i) for i in range(6)]
    tx = spark.createDataFrame(rows, "seq long, key string, amount int")
    got = {r["seq"]: r["prior_std"] for r in G.anomaly_scores(tx, ordered.plan_buckets(tx, "seq")).collect()}
    assert got[6] == 0 and abs(got[15] - 2 ** 0.5) < 1e-9


def test_clusters_recover_planted_segments(spark):
    # Accounts made up for the test: three clearly different activity profiles.
    rnd = random.Random(3)
    rows, seq = [], 0
    for acc in range(60):
        kind = acc % 3
        n = [3, 40, 12][kind]
        for _ in range(n):
            amount = {0: rnd.randint(1, 50), 1: rnd.randint(-5000, -1000), 2: rnd.randint(100, 200)}[kind]
            seq += 1
            rows.append((seq, f"acc-{acc}", amount, 1_700_000_000_000 + seq * 1000))
    tx = spark.createDataFrame(rows, "seq long, key string, amount int, millis long")
    profiles = G.activity_profiles(tx, ordered.plan_buckets(tx, "seq", rows_per_bucket=50))
    out = G.cluster_profiles(profiles, k=3).toPandas()
    out["kind"] = out["key"].str.slice(4).astype(int) % 3
    assert out.groupby("kind")["cluster"].nunique().max() == 1
    assert out["cluster"].nunique() == 3
    assert out.filter(items=["transactions"]).sum().iloc[0] == len(rows)


def test_lateness_flags(spark):
    rows = [(1, "a", 5, 2000), (2, "a", 5, 1000), (3, "a", 5, 3000), (4, "b", 5, -10)]
    tx = spark.createDataFrame(rows, "seq long, key string, amount int, millis long")
    late = {r["seq"]: (r["late"], r["lateness_ms"]) for r in
            G.lateness(tx, ordered.plan_buckets(tx, "seq", rows_per_bucket=1)).collect()}
    assert late == {1: (False, 0), 2: (True, 1000), 3: (False, 0), 4: (True, 10)}
    assert G.lateness(tx, ordered.plan_buckets(tx, "seq")).filter(F.col("late")).count() == 2
