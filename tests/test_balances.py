import json

import duckdb
import pytest
from pyspark.sql import functions as F

from keyspan.functions.transactions import decode_transactions
from keyspan.operators import ordered
from keyspan.plans import balances as B

from compare import spark_rows, sql_rows


def tx(name, amount, time):
    return json.dumps({"name": name, "amount": amount, "time": time}, separators=(",", ":"))


# Transactions made up for the test: a late one, a truncated fraction, the
# epoch floor, a sum beyond 32 bits and a null key.
ROWS = [
    (0, "a", tx("ana", 100, "2020-01-02T00:00:00Z")),
    (1, "a", tx("other", -130, "2020-01-01T00:00:00Z")),
    (2, "a", tx("ana", 5, "2020-01-03T00:00:00.123999Z")),
    (3, "b", tx("ben", 2147483647, "1969-12-31T23:59:59Z")),
    (4, "b", tx("ben", 1, "1970-01-01T00:00:01.5Z")),
    (5, None, tx("cy", 1, "2020-01-01T00:00:00Z")),
]

# Values made up for the test, each failing one check.
BAD = [
    (10, "a", "not json", "malformed"), (11, "a", "", "malformed"), (12, "a", "[1]", "malformed"),
    (13, "a", "null", "malformed"), (14, "a", '{"name":"x","amount":1}', "missing_field"),
    (15, "a", '{"name":null,"amount":1,"time":"2020-01-01T00:00:00Z"}', "missing_field"),
    (16, "a", '{"name":5,"amount":1,"time":"2020-01-01T00:00:00Z"}', "bad_field"),
    (17, "a", '{"name":"x","amount":1.5,"time":"2020-01-01T00:00:00Z"}', "bad_field"),
    (18, "a", '{"name":"x","amount":2147483648,"time":"2020-01-01T00:00:00Z"}', "bad_field"),
    (19, "a", '{"name":"x","amount":"1 ","time":"2020-01-01T00:00:00Z"}', "bad_field"),
    (20, "a", '{"name":"x","amount":1,"time":"2020-01-01"}', "bad_time"),
    (21, "a", '{"name":"x","amount":1,"time":"soon"}', "bad_time"),
    (22, "a", '{"name":"x","amount":1,"time":"2020-02-30T00:00:00Z"}', "bad_time"),
    (23, "a", '{"name":"x","amount":1,"time":"2020-02-01T24:00:01Z"}', "bad_time"),
    (24, "a", '{"name":"x","amount":1,"time":"2020-02-01T24:00:00.5Z"}', "bad_time"),
    (25, "a", '{"name":"x","amount":1,"time":"2020-02-01T22:59:60Z"}', "bad_time"),
    (26, "a", '{"name":"x","amount":1,"time":"2020-02-30T24:00:00Z"}', "bad_time"),
]

# Accepted spellings made up for the test.
GOOD = [
    (30, "c", '{"amount":"-36","time":"2020-01-01T09:00:00+09:00","name":"Zoë \\"Q\\""}', -36, 1577836800000),
    (31, "c", '{ "name": "x", "amount": 10.0, "time": "2020-01-01T00:00:00.5Z", "extra": [1] }', 10, 1577836800500),
    (32, "c", '{"name":"x","amount":1e2,"time":"1969-12-31T23:59:59.9995Z"}', 100, -1),
    (33, "c", '{"name":"x","amount":1,"time":"2020-01-01t00:00:00z"}', 1, 1577836800000),
    (34, "c", '{"name":"x","amount":1,"time":"2019-12-31T24:00:00Z"}', 1, 1577836800000),
    (35, "c", '{"name":"x","amount":1,"time":"2019-12-31t24:00:00.000+01:00"}', 1, 1577833200000),
    (36, "c", '{"name":"x","amount":1,"time":"2019-12-31T23:59:60Z"}', 1, 1577836799000),
    (37, "c", '{"name":"x","amount":1,"time":"2019-12-31T23:59:60.25z"}', 1, 1577836799250),
]


def test_balance_changelog_fixture(log):
    t = B.account_transactions(log(ROWS))
    rows = [tuple(r) for r in B.balance_changes(t, ordered.plan_buckets(t, "seq", rows_per_bucket=2))
            .orderBy("seq").collect()]
    assert rows == [
        (0, "a", 1, 100, "2020-01-02T00:00:00Z"),
        (1, "a", 2, -30, "2020-01-02T00:00:00Z"),
        (2, "a", 3, -25, "2020-01-03T00:00:00.123Z"),
        (3, "b", 1, 2147483647, "1970-01-01T00:00:00Z"),
        (4, "b", 2, 2147483648, "1970-01-01T00:00:01.500Z"),
    ]
    snap = {r["key"]: tuple(r)[1:] for r in B.balances(t).collect()}
    assert snap == {"a": (3, -25, "2020-01-03T00:00:00.123Z"), "b": (2, 2147483648, "1970-01-01T00:00:01.500Z")}
    rec = {r["key"]: r["value"] for r in B.balance_records(B.balances(t)).collect()}
    assert rec["a"] == '{"count":3,"balance":-25,"time":"2020-01-03T00:00:00.123Z"}'


def test_strict_decoding(log):
    df = log([(s, k, v) for s, k, v, _ in BAD] + [(s, k, v) for s, k, v, _, _ in GOOD] + [(40, "a", None)])
    q = {r["seq"]: r["reason"] for r in B.quarantine(df).collect()}
    assert q == {s: r for s, _, _, r in BAD}
    parsed = {r["seq"]: (r["amount"], r["millis"]) for r in B.parse_transactions(df).collect()}
    assert parsed == {s: (a, m) for s, _, _, a, m in GOOD}
    name = B.parse_transactions(df).filter("seq = 30").first()["name"]
    assert name == 'Zoë "Q"'
    assert B.parse_transactions(df).filter("seq = 33").first()["time"] == "2020-01-01t00:00:00z"


def test_sql_reads_the_same_times(log, spark):
    """The SQL statement agrees on all values made up above."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = log([(s, k, v) for s, k, v, *_ in BAD + GOOD])
    con.register("bank_transactions", rows.toArrow())
    assert spark_rows(B.parse_transactions(rows).drop("millis")) == sql_rows(con, B.TRANSACTIONS_PARSE_SQL)
    assert spark_rows(B.quarantine(rows)) == sql_rows(con, B.TRANSACTION_QUARANTINE_SQL)


def test_late_overdrawn_and_sessions(log):
    t = B.account_transactions(log(ROWS))
    b = ordered.plan_buckets(t, "seq", rows_per_bucket=1)
    late = [(r["seq"], r["lateness_ms"]) for r in B.late_transactions(t, b).collect()]
    assert sorted(late) == [(1, 86_400_000), (3, 1000)]
    od = [tuple(r) for r in B.overdrawn(t, b).collect()]
    assert od == [("a", 1, -30, -25)]
    sess = B.activity_sessions(t, rows_per_bucket=1).filter("key = 'a'").count()
    assert sess == 3


def test_running_views_split_anyhow(spark, data_dir):
    log = B.read_log(spark, f"{data_dir}/sf0.001", "bank_transactions")
    t = B.account_transactions(log)
    one = B.balance_changes(t, ordered.plan_buckets(log, "seq"))
    many = B.balance_changes(t, ordered.plan_buckets(log, "seq", rows_per_bucket=9))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    last = many.groupBy("key").agg(F.max_by(F.struct("count", "balance", "time"), "seq").alias("r")) \
        .select("key", "r.count", "r.balance", "r.time")
    assert last.exceptAll(B.balances(t)).count() == 0
    s1 = B.activity_sessions(t)
    s2 = B.activity_sessions(t, rows_per_bucket=5)
    assert s1.exceptAll(s2).count() == 0 and s2.exceptAll(s1).count() == 0


def test_approximations_meet_their_bounds(spark, data_dir):
    log = B.read_log(spark, f"{data_dir}/sf0.01", "bank_transactions")
    t = B.account_transactions(log)
    amounts = sorted(r["amount"] for r in t.select("amount").collect())
    n = len(amounts)
    for r in B.amount_quantiles(t).collect():
        ranks = [i + 1 for i, a in enumerate(amounts) if a == r["amount"]]
        assert any(abs(k - r["q"] * n) <= 0.01 * n for k in ranks)
    exact = {r["day"]: r["n"] for r in t.groupBy(F.to_date("event_time").alias("day"))
             .agg(F.count_distinct("key").alias("n")).collect()}
    for r in B.daily_active_accounts(t).collect():
        assert abs(r["accounts"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_fail_mode_stops_on_the_first_bad_value(log):
    import pytest
    df = log([(0, "a", tx("ana", 1, "2020-01-01T00:00:00Z")), (1, "a", "not json")])
    assert B.parse_transactions(df.filter("seq = 0"), on_error="fail").count() == 1
    with pytest.raises(Exception, match="invalid transaction at seq 1"):
        B.parse_transactions(df, on_error="fail").collect()


@pytest.mark.parametrize("value,reason", [
    ('{"name":"a","amount":1,"time":"2026-03-01T00:00:00Z"} trailing', "malformed"),
    ('{"name":"a","amount":1,"time":"2026-03-01T00:00:00Z"}{"a":1}', "malformed"),
    ('{"name":"a","amount":1,"time":"2026-03-01T00:00:00Z"},{"a":1}', "malformed"),
    ('{"name":"a","amount":1,"time":"2026-03-01T00:00:00Z","x":1,"x":2}', None),
    ('{"name":"a","amount":"10\\n","time":"2026-03-01T00:00:00Z"}', "bad_field"),
    ('{"name":"a","amount":1e-20,"time":"2026-03-01T00:00:00Z"}', "bad_field"),
    ('{"name":"a","amount":"1.0000000000000000001","time":"2026-03-01T00:00:00Z"}', "bad_field"),
    ('{"name":"a","amount":"100e-2","time":"2026-03-01T00:00:00Z"}', None),
    ('{"name":"a","amount":1.5e1,"time":"2026-03-01T00:00:00Z"}', None),
    ('{"name":"a","amount":1,"time":"2026-03-01T00:00:00Z\\n"}', "bad_time"),
])
def test_strict_check_of_made_up_values(log, value, reason):
    assert decode_transactions(log([(1, "k", value)])).first()["reason"] == reason
