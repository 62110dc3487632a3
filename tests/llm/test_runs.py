"""Runs of repeated words against a search of all starts and periods."""

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from keyspan.llm.runs import collapsed_runs, find_runs, run_digests


def plain_runs(words):
    """Every maximal stretch of each period, kept under its smallest period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if length >= max(6, 4 * q):
                found.setdefault((i, length), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def hashed(words):
    return np.array([int.from_bytes(hashlib.sha256(str(w).encode()).digest()[:8], "little") for w in words], np.uint64)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=7), st.integers(1, 9)), max_size=8))
def test_runs_equal_a_plain_search(parts):
    words = [w for part, times in parts for w in part * times]
    assert find_runs(hashed(words)) == plain_runs(words)


def test_long_and_nested_runs():
    rng = random.Random(3)
    inner = ["a", "b"] * 5 + ["c"]
    words = [rng.randint(0, 50) for _ in range(300)] + inner * 9 + ["a"] * 40 + inner[3:] * 4 + list(range(90)) * 5
    assert find_runs(hashed(words)) == plain_runs(words)
    assert find_runs(hashed(["a"] * 200_000)) == [(0, 200_000, 1)]
    # Many short runs with a different word before each, made up to fill one interval of the tree.
    blocks = [w for i in range(20_000) for w in (i, "x", "x", "x", "x", "x", "x")]
    assert len(find_runs(hashed(blocks))) == 20_000


def collapse(text):
    words = [w.decode() for w in (text or "").encode().split()]
    runs = plain_runs(words)
    gone = {k for s, n, q in runs for k in range(s + q, s + n)}
    return runs, " ".join(w for k, w in enumerate(words) if k not in gone)


def test_texts_and_digests(spark):
    texts = [None, "", " \t\n", "one", "no no no no no no", "A a " * 9, "é x " * 7 + "\x0b end ", " go on\ngo  on go on go on",
             "x" * 100_000, "tail " + "to and fro " * 30 + "to and stop", "to and fro " * 500]
    rows = [(i, t, "runs", 1.5) for i, t in enumerate(texts)] + [(None, "b " * 8, "x", None), (3, "one", "runs", 1.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed double").repartition(3)
    got = sorted((str(r[0]), [tuple(x) for x in r[1]], r[2]) for r in collapsed_runs(docs).collect())
    assert got == sorted((str(i), *collapse(t)) for i, t, *_ in rows)
    want = []
    for i, t, *_ in rows:
        runs, kept = collapse(t)
        top = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        digest = hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        want.append((str(i), len(runs), *(top or (None,) * 3), top and 1000 * top[1] // top[2], digest,
                     hashlib.sha256(kept.encode()).hexdigest()))
    assert sorted((str(r[0]), *r[1:]) for r in run_digests(docs).collect()) == sorted(want)


def test_odd_tables(odd_docs, no_docs):
    assert collapsed_runs(odd_docs).count() == odd_docs.count()
    assert run_digests(no_docs).count() == 0
