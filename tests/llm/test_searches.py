import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from keyspan.llm.neighbours import nearest
from keyspan.llm.secrets import RULES, secrets
from keyspan.llm.tiling import contaminated, greedy_tiles
from keyspan.llm.trigrams import trigram_query
from tests.llm.conftest import prose


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 4), max_size=25), st.lists(st.integers(1, 4), max_size=40))
def test_tiles_match_and_do_not_overlap(a, b):
    a, b = np.array(a, np.uint64), np.array(b, np.uint64)
    used = [set(), set()]
    for i, j, n in greedy_tiles(a, b, 3):
        assert n >= 3 and (a[i:i + n] == b[j:j + n]).all()
        for seen, start in zip(used, (i, j), strict=True):
            span = set(range(start, start + n))
            assert not span & seen
            seen |= span
    left = [[i for i in range(len(x) - 2) if not used[k] & {i, i + 1, i + 2}] for k, x in enumerate((a, b))]
    assert not any((a[i:i + 3] == b[j:j + 3]).all() for i in left[0] for j in left[1])


def test_reordered_passage_is_found(spark, odd_docs, no_docs):
    test = prose(77, 40).split()
    rows = [(1, f"{prose(1, 50)} {' '.join(test[20:])} {prose(2, 9)} {' '.join(test[:20])}"), (2, prose(3, 200)), (3, " ".join(test[:12]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([(5, " ".join(test)), (6, None), (7, ""), (8, "the")], "item_id long, text string")
    for block in (1 << 20, 100):
        got = contaminated(docs, tests, block_bytes=block).collect()
        assert [(r.doc_id, r.item_id, r.coverage) for r in got] == [(1, 5, 1.0)]
    assert contaminated(odd_docs, tests).count() == 0 and contaminated(docs, tests.where("false")).count() == 0
    assert contaminated(no_docs, tests).count() == 0


def test_short_test_texts_are_found_whole(spark):
    docs = spark.createDataFrame([(1, "so Who wrote it then"), (2, "who then wrote it"), (3, "who wrote"), (4, "it"), (5, prose(3, 40))],
                                 "doc_id long, text string")
    tests = spark.createDataFrame([(1, "who wrote it"), (2, "wrote"), (3, " "), (4, prose(3, 20))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.coverage, [tuple(t) for t in r.tiles]) for r in contaminated(docs, tests).collect()}
    assert got == {(1, 1): (1.0, [(0, 1, 3)]), (1, 2): (1.0, [(0, 2, 1)]), (2, 2): (1.0, [(0, 2, 1)]), (3, 2): (1.0, [(0, 1, 1)]),
                   (5, 4): (1.0, [(0, 0, 20)])}


def test_secrets(spark, odd_docs):
    # Made-up credentials; a failed match hides what begins inside it.
    text = ('\U0001f600 password = "hunter22" token:token:abcdefgh Api_Key:abc AKIA' + "A1" * 9 + " "
            + hashlib.md5(b"x").hexdigest() + "\nSECRET:'zzzzzz' -----BEGIN RSA PRIVATE KEY-----")
    docs = spark.createDataFrame([(1, text), (2, "AKIA short"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets(docs).collect()}
    want = []
    for n, rule in enumerate(RULES):
        pattern = {"hex": "[0-9a-f]+"}.get(rule.kind, rule.pattern)
        want += [(m.start(), n, rule.kind, m.end()) for m in re.finditer(pattern, text) if len(m[rule.group]) >= rule.least]
    assert got == {1: [(kind, a, b) for a, _, kind, b in sorted(want)], 2: [], 3: []}
    assert len(got[1]) == 5 and secrets(odd_docs).count() == 12


def test_trigram_queries():
    assert trigram_query("[0-9a-f]{24,}") == []
    assert trigram_query("AKIA[A-Z]+") == [frozenset({frozenset({"aki", "kia"})})]
    assert trigram_query("(abc|xyz)+d?") == [frozenset({frozenset({"abc"}), frozenset({"xyz"})})]
    assert trigram_query("abc|x") == []


def test_nearest(spark):
    x = np.random.default_rng(3).normal(size=(600, 16)).astype(np.float32)
    x[100:200] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (1000, [float("nan")] * 16), (1100, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest(vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect()
    hits = 0
    for q in range(0, 600, 100):
        d = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(600), d)) if i != q][:10]
        mine = [r for r in got if r.query_id == q]
        assert [r["rank"] for r in mine] == list(range(1, 11)) and all(abs(r.score - d[r.vec_id]) < 1e-9 for r in mine)
        hits += len({r.vec_id for r in mine} & set(want))
    assert hits >= 54 and {r.query_id for r in got} == set(range(0, 600, 100))
    assert [r.vec_id for r in got if r.query_id == 100] == list(range(101, 111))
    assert nearest(vectors.where("false"), vectors).count() == 0
