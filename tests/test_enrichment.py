from keyspan.operators import ordered
from keyspan.plans import enrichment as E
from keyspan.plans import profiles as P

# Both logs made up for the test, sharing one arrival order.
PROFILES = [(0, "a", "v1"), (3, "b", "late"), (4, "a", "v2"), (6, "a", None), (9, "c", ""), (11, "z", None)]
PURCHASES = [(1, "a", "tea"), (2, "b", "jam"), (5, "a", "pen"), (5, "a", "pen"), (7, "a", "ink"),
             (8, None, "cup"), (10, "c", "mug"), (12, "A", None)]


def test_as_of_lookup(log):
    users, purchases = log(PROFILES), log(PURCHASES)
    for rows_per_bucket in (1, 3, 1000):
        b = ordered.plan_buckets(purchases.select("seq").unionByName(users.select("seq")), "seq",
                                 rows_per_bucket=rows_per_bucket)
        out = {(r["seq"], r["output"]): r["value"] for r in
               E.enrichment_outputs(E.profiles_as_of(purchases, users, b)).collect()}
        assert out == {
            (1, "inner"): "Purchase=tea , UserInfo=[v1]", (1, "left"): "Purchase=tea,UserInfo=[v1]",
            (2, "left"): "Purchase=jam,UserInfo=null",
            (5, "inner"): "Purchase=pen , UserInfo=[v2]", (5, "left"): "Purchase=pen,UserInfo=[v2]",
            (7, "left"): "Purchase=ink,UserInfo=null",
            (10, "inner"): "Purchase=mug , UserInfo=[]", (10, "left"): "Purchase=mug,UserInfo=[]",
        }


def test_repaired_purchases(log):
    """The first profile after the miss counts, whatever became of it, however the logs are split."""
    users = log([*PROFILES, (20, "a", ""), (21, "a", None), (22, "a", "v3"), (23, "z", "new")])
    purchases = log([*PURCHASES, (13, "z", "hat"), (24, "q", "bag")])
    for rows_per_bucket in (1, 3, 1000):
        b = ordered.plan_buckets(purchases.select("seq").unionByName(users.select("seq")), "seq", rows_per_bucket=rows_per_bucket)
        got = sorted(tuple(r) for r in E.repaired_purchases(purchases, users, b).collect())
        assert got == [(2, "b", 3, "Purchase=jam,UserInfo=[late]"), (7, "a", 20, "Purchase=ink,UserInfo=[]"),
                       (13, "z", 23, "Purchase=hat,UserInfo=[new]")]


def test_revenue_by_tier(log):
    """Purchases made up for the test, some without a readable price."""
    users = log([(0, "a", "name=A;tier=gold;tier=x"), (3, "a", "name=tier=no"), (5, "a", "tier="), (8, "a", None)])
    bad = ["", "order-4: 1 x @ 1.00", "order-5: 1 x jam @ 1.0", "order-7: 1 x jam @ 1.00\n", "order-6: 99999999999 x jam @ 99999999999.00"]
    purchases = log([(1, "a", "order-1: 2 x jam-fig @ 3.50"), (2, "a", "order-2: 1 x a @ b x c @ 0.05"),
                     (4, "a", "order-3: 3 x \n @ 1.00"), (9, "a", "order-8: 4 x jam @ 2.25"),
                     *((10 + i, "n", text) for i, text in enumerate(bad))])
    looked = E.profiles_as_of(purchases, users, ordered.plan_buckets(purchases, "seq"))
    got = {r["tier"]: (r["purchases"], r["revenue_cents"]) for r in E.tier_revenue(looked).collect()}
    assert got == {"gold": (2, 705), None: (2, 1200)}
    reasons = {r["seq"]: r["reason"] for r in E.purchase_quarantine(purchases).collect()}
    assert reasons == {10: "unreadable", 11: "unreadable", 12: "unreadable", 13: "unreadable", 14: "too_large"}


def test_latest_lookup_and_reports(log):
    users, purchases = log(PROFILES), log(PURCHASES)
    latest = {r["seq"]: (r["matched"], r["value"]) for r in E.enrich_latest(purchases, users).collect()}
    assert latest == {1: (False, "Purchase=tea,UserInfo=null"), 2: (True, "Purchase=jam,UserInfo=[late]"),
                      5: (False, "Purchase=pen,UserInfo=null"), 7: (False, "Purchase=ink,UserInfo=null"),
                      10: (True, "Purchase=mug,UserInfo=[]")}
    b = ordered.plan_buckets(purchases, "seq", rows_per_bucket=2)
    miss = {r["key"]: tuple(r)[1:] for r in E.unmatched_users(E.profiles_as_of(purchases, users, b), users).collect()}
    assert miss == {"a": (1, 3, False), "b": (1, 1, True)}
    top = [tuple(r) for r in E.top_purchasers(purchases).collect()]
    assert top == [(1, "a", 3), (2, "b", 1), (3, "c", 1)]


def test_user_table_views(log):
    users = log(PROFILES)
    snap = {r["key"]: (r["value"], r["seq"]) for r in P.profile_snapshot(users).collect()}
    assert snap == {"b": ("late", 3), "c": ("", 9)}
    ch = [tuple(r) for r in P.profile_changes(users).orderBy("seq").collect()]
    assert ch == [(0, "a", "insert", None, "v1"), (3, "b", "insert", None, "late"), (4, "a", "update", "v1", "v2"),
                  (6, "a", "delete", "v2", None), (9, "c", "insert", None, "")]


def test_user_table_merge_any_split(spark, data_dir):
    from pyspark.sql import functions as F
    from keyspan.operators.merge import StoredTable
    from keyspan.session import run_dir
    log = P.read_log(spark, f"{data_dir}/odd", "user_profiles")
    full = P.profile_snapshot(log)
    seqs = sorted(r["seq"] for r in log.select("seq").collect())
    for split in (seqs[len(seqs) // 4], seqs[-1]):
        table = StoredTable(spark, run_dir(spark, "test-user-table"))
        P.merge_profiles(table, log.filter(F.col("seq") < split))
        P.merge_profiles(table, log.filter(F.col("seq") >= split))
        P.merge_profiles(table, log.filter(F.col("seq") >= split))
        got = P.live_profiles(table)
        assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_user_table_merge_ignores_batch_order(spark):
    from keyspan.operators.merge import StoredTable
    from keyspan.session import run_dir
    log = spark.createDataFrame([(1, "a", "old"), (2, "a", None), (3, "b", "new"), (4, "c", "x")], "seq long, key string, value string")
    table = StoredTable(spark, run_dir(spark, "test-user-table"))
    for batch in ("seq in (2, 3)", "seq in (1, 4)", "seq < 9"):
        P.merge_profiles(table, log.filter(batch))
    assert sorted(tuple(r) for r in P.live_profiles(table).collect()) == [("b", "new", 3), ("c", "x", 4)]
