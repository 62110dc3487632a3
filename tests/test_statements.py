"""Corrections of published balances, against plain versions over small logs."""

import datetime as dt
import json
import random
from collections import defaultdict, deque

import pytest

from keyspan.plans import erasure, profiles, statements
from keyspan.plans.balances import account_daily_closing_balance, account_transactions
from keyspan.sources.logs import USER_PROFILES, USER_PURCHASES, read_log


def transaction(amount, name="Ann", time="2026-03-01T10:00:00Z"):
    return json.dumps({"name": name, "amount": amount, "time": time})


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_oldest_money_is_spent_first(log):
    amounts = [100, 50, -120, -40, -30]
    tx = account_transactions(log([(i, "A", transaction(a)) for i, a in enumerate(amounts)]))
    assert rows(statements.withdrawal_funding(tx)) == [("A", 2, 0, 100), ("A", 2, 1, 20), ("A", 4, 1, 30)]


def plain_funding(records):
    unspent, found = defaultdict(deque), []
    for seq, key, amount in records:
        if amount > 0:
            unspent[key].append([seq, amount])
        elif sum(a for _, a in unspent[key]) >= -amount:
            while amount < 0:
                oldest = unspent[key][0]
                taken = min(oldest[1], -amount)
                found.append((key, seq, oldest[0], taken))
                oldest[1] -= taken
                amount += taken
                if not oldest[1]:
                    unspent[key].popleft()
    return sorted(found)


def test_funding_equals_a_queue_of_deposits_in_any_ranges(log):
    draw = random.Random(5)
    records = [(i, draw.choice("AAAB"), draw.randint(-9, 9)) for i in range(400)]
    tx = account_transactions(log([(i, k, transaction(a)) for i, k, a in records]))
    want = plain_funding(records)
    assert rows(statements.withdrawal_funding(tx)) == want
    assert rows(statements.withdrawal_funding(tx, rows_per_range=20)) == want


def test_accounts_are_grouped_through_others(log):
    names = {"A": "xy", "B": "yz", "C": "z", "D": "w", "E": ["", "v"], "F": [""]}
    records = [(k, n) for k, ns in names.items() for n in ns] * 2
    tx = account_transactions(log([(i, k, transaction(1, n)) for i, (k, n) in enumerate(records)]))
    assert rows(statements.holder_groups(tx)) == [
        ("A", "A", 3, 10), ("B", "A", 3, 10), ("C", "A", 3, 10), ("D", "D", 1, 2), ("E", "E", 2, 6), ("F", "E", 2, 6)]
    assert rows(statements.holder_groups(tx.limit(0))) == []


def test_retries_count_once_and_misspelt_keys_belong_to_their_account(log):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    got = statements.reconciled_balances(log([
        (1, "A", transaction(5), t), (2, "A", transaction(5), t), (3, " a ", transaction(5), t), (4, "b", transaction(7), t),
        (5, "A", transaction(5), t + dt.timedelta(seconds=1)), (6, "A", "no transaction", t), (7, None, transaction(1), t)]))
    assert sorted(map(tuple, got.collect())) == [("A", [" a ", "A"], 1, 15, 15), ("B", ["b"], 0, None, 7)]


@pytest.mark.parametrize("start", [0, 1 << 60])  # above 2^53, neighbouring positions are one double
def test_closed_days_change_by_late_transactions(log, start):
    day = [dt.datetime(2026, 3, d, 12, tzinfo=dt.timezone.utc) for d in range(1, 5)]
    d1, d2 = "2026-03-01T10:00:00Z", "2026-03-02T10:00:00Z"
    records = [(1, "A", transaction(10, time=d1), day[0]), (2, "B", None, day[1]), (3, "A", transaction(5, time=d1), day[0]),
                   (4, "A", transaction(1, time=d2), day[1]), (5, "C", transaction(2, time=d1), day[1]),
                   (6, "D", transaction(3, time=d2), day[1]), (7, "D", transaction(3, time="2026-03-03T00:00:00Z"), day[2])]
    records = log([(start + r[0], *r[1:]) for r in records])
    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    assert rows(statements.closing_corrections(records, account_transactions(records))) == [
        ("A", first, 10, 15, 1), ("C", first, None, 2, 1)]
    # The second day closes with the record of the third, and nothing came late for it.
    assert second not in {r[1] for r in rows(statements.closing_corrections(records, account_transactions(records)))}


def test_corrected_balances_are_the_closing_balances(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    corrected = statements.closing_balance_corrections(spark, base).select("key", "day", "closing_balance")
    assert corrected.count() > 0
    assert corrected.exceptAll(account_daily_closing_balance(spark, base).select("key", "day", "closing_balance")).count() == 0


def test_erasing_keeps_the_user_table_and_changes_nothing_twice(spark, data_dir, tmp_path):
    base, once, twice = f"{data_dir}/odd", str(tmp_path / "once"), str(tmp_path / "twice")
    erasure.run_erasure(spark, base, once)
    erasure.run_erasure(spark, once, twice)
    assert rows(profiles.user_profile_snapshot(spark, once)) == rows(profiles.user_profile_snapshot(spark, base))
    for name in (USER_PROFILES, USER_PURCHASES):
        a, b = read_log(spark, once, name), read_log(spark, twice, name)
        assert a.count() == b.count() and a.exceptAll(b).count() == 0
