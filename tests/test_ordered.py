import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from keyspan.operators import ordered
from keyspan.operators.selection import kth_smallest, lower_median


def _frame(spark, rows):
    return spark.createDataFrame(rows, "k string, s long, v long")


def _brute(rows):
    df = pd.DataFrame(rows, columns=["k", "s", "v"]).sort_values(["k", "s"])
    g = df.groupby("k")
    df["n"] = g.cumcount() + 1
    df["sum"] = g["v"].cumsum()
    df["max_before"] = g["v"].transform(lambda x: x.cummax().shift(1))
    df["prev"] = g["v"].shift(1)
    return df


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "a", "b"]), st.integers(-50, 50)), min_size=1, max_size=60),
       st.integers(1, 20))
def test_running_totals_match_brute_force(spark, rows, per_bucket):
    data = [(k, i * 7 + 3, v) for i, (k, v) in enumerate(rows)]
    df = _frame(spark, data)
    b = ordered.plan_buckets(df, "s", rows_per_bucket=per_bucket)
    got = ordered.running_totals(df, b, ["k"], ["s"],
                                 {"n": ("count", "*"), "sum": ("sum", "v")}).toPandas()
    ex = ordered.running_totals(df, b, ["k"], ["s"], {"mb": ("max", "v")},
                                inclusive=False).toPandas()
    pv = ordered.previous_value(df, b, ["k"], ["s"], "v", "prev").toPandas()
    want = _brute(data).set_index("s")
    for _, r in got.iterrows():
        assert r["n"] == want.loc[r["s"], "n"] and r["sum"] == want.loc[r["s"], "sum"]
    for _, r in ex.iterrows():
        w = want.loc[r["s"], "max_before"]
        assert (pd.isna(w) and pd.isna(r["mb"])) or w == r["mb"]
    for _, r in pv.iterrows():
        w = want.loc[r["s"], "prev"]
        assert (pd.isna(w) and pd.isna(r["prev"])) or w == r["prev"]


def test_carry_forward_skips_nulls_across_ranges(spark):
    rows = [("k", 1, 10), ("k", 2, None), ("k", 3, None), ("k", 4, 40), ("k", 5, None), ("j", 6, None)]
    df = _frame(spark, rows)
    b = ordered.plan_buckets(df, "s", rows_per_bucket=1)
    got = {r["s"]: r["c"] for r in ordered.carry_forward(df, b, ["k"], ["s"], "v", "c").collect()}
    assert got == {1: None, 2: 10, 3: 10, 4: 10, 5: 40, 6: None}


def test_ranges_of_unevenly_spread_values(spark):
    values = [*range(10**12, 10**12 + 3000), *range(0, 500, 5), *[10**6] * 40]
    df = spark.createDataFrame([(v,) for v in values], "x long")
    b = ordered.plan_buckets(df, "x", rows_per_bucket=30)
    sizes = {r["b"]: r["count"] for r in ordered.with_bucket(df, b, "x").groupBy(F.col(ordered.BUCKET).alias("b")).count().collect()}
    assert sorted(sizes.values())[-2:] == [30, 40] and 105 <= b.count == len(sizes) <= 250


def test_exact_selection(spark):
    rnd = random.Random(7)
    vals = [rnd.randrange(-10**15, 10**15) for _ in range(5000)] + [5] * 300
    df = spark.createDataFrame([(v,) for v in vals], "x long")
    s = sorted(vals)
    for k in (1, 17, 2500, 2651, 5300):
        assert kth_smallest(df, "x", k, bins=8, small=64) == s[k - 1]
    assert lower_median(df, "x") == s[(len(s) + 1) // 2 - 1]


def test_late_records_of_several_logs_at_once(spark, data_dir):
    from keyspan.plans import audit
    from keyspan.sources.logs import LOGS, read_log
    logs = {n: read_log(spark, f"{data_dir}/odd", n) for n in LOGS}
    together = audit.late_records_all(logs, rows_per_bucket=500)
    one_by_one = None
    for n, df in logs.items():
        part = audit.late_records(n, df, rows_per_bucket=300)
        one_by_one = part if one_by_one is None else one_by_one.unionByName(part)
    assert together.exceptAll(one_by_one).count() == 0 and one_by_one.exceptAll(together).count() == 0
