import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyspan.llm.katz import (Shared, _discounts, _pair_rows, _shard_rows, _unigrams, _unpack, _weights, _whole_pairs,
                              katz_scores)
from tests.llm.conftest import prose


@pytest.mark.parametrize("power", [0.6, 1.5, 9.0])
def test_probabilities_sum_to_one(power):
    """Over all known words and one unknown word, alone and after a context that was followed by some of them."""
    counts = np.maximum(1, 500 / np.arange(1, 400) ** power).astype(int)
    single = _unigrams(counts.sum(), np.bincount(counts, minlength=7))
    known, unknown = 10 ** single.log10(counts), 10 ** single.log10(np.array([0]))[0]
    assert math.isclose(known.sum() + unknown, 1)
    for followers in ([1, 1, 1, 2, 3, 5, 8], [40], [7, 9]):
        followers = np.array(followers)
        of_count = np.bincount(np.minimum(followers, 7), minlength=8)[1:7]
        sums = np.array([[*of_count, followers[followers > 5].sum(), known[:len(followers)].sum()]], float)
        factors = _discounts([0, 900, 300, 150, 90, 60, 43])
        scale, backoff = _weights(sums, factors)
        seen = scale[0] * np.append(factors, 1)[np.minimum(followers, 6)] * followers
        assert math.isclose(seen.sum() + backoff[0] * (known[len(followers):].sum() + unknown), 1)


def test_shards_and_frequent_words_do_not_matter(spark):
    docs = spark.createDataFrame([(i, prose(i, 30)) for i in range(60)], "doc_id long, text string")
    plain, cut = ({r.doc_id: r.score for r in katz_scores(docs, F.col("doc_id") < 40, *sizes).collect()}
                  for sizes in ((1 << 17, 1_000_000), (20, 50)))
    assert all(math.isclose(plain[d], cut[d], rel_tol=1e-9) for d in plain)


def test_exact_model_of_a_tiny_corpus(spark):
    """Without rare pairs nothing is discounted, but one unseen follower is counted for each context."""
    docs = spark.createDataFrame([(i, "a b") for i in range(10)] + [(99, "b")], "doc_id long, text string")
    got = {r.doc_id: r for r in katz_scores(docs, F.col("doc_id") < 10).collect()}
    assert math.isclose(got[0].score, 3 * math.log10(10 / 11), rel_tol=1e-9)
    single = 10 / 31
    backed_off = (1 / 11) / (1 - single) * single
    assert math.isclose(got[99].score, math.log10(backed_off) + math.log10(10 / 11), rel_tol=1e-9)
    assert math.isclose(got[99].base_score, 2 * math.log10(11 / 34), rel_tol=1e-9)
    assert (got[99].n_tokens, got[99].n_known, got[99].train_tokens, got[99].held_out) == (2, 2, 30, True)


def test_odd_rows(odd_docs, no_docs):
    got = katz_scores(odd_docs, F.col("doc_id") > 3).collect()
    assert {r.doc_id for r in got} == {None, *range(1, 11)}
    assert {r.doc_id: r.n_tokens for r in got if r.doc_id in (1, 2, 3, 7)} == {1: 1, 2: 1, 3: 1, 7: 3}
    assert katz_scores(no_docs, F.lit(True)).count() == 0
    assert katz_scores(odd_docs, F.lit(False)).where("score <> 0").count() == 0


def test_longer_contexts_back_off_level_by_level(spark):
    """The scores are those of a plain recursion over n-gram counts, whatever the order and the sizes of shards."""
    texts = [prose(i % 23, 12 + i % 7).replace("k", "b").replace("g", "d") for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokens = [["<", *t.split(), ">"] for t in texts]
    single = Counter(w for t in tokens[:40] for w in t[1:])
    single_model = _unigrams(single.total(), np.bincount(list(single.values()), minlength=7))

    def level(counts):
        of_count = Counter(counts.values())
        return np.append(_discounts([of_count[r] for r in range(7)]), 1)

    def followers(n):
        grams = Counter(tuple(t[i - n + 1:i + 1]) for t in tokens[:40] for i in range(n - 1, len(t)))
        found = defaultdict(dict)
        for gram, count in grams.items():
            found[gram[:-1]][gram[-1]] = count
        return level(grams), found

    models = {n: followers(n) for n in (2, 3, 4)}

    def probability(context, w):
        if not context:
            return 10 ** single_model.log10(np.array([single[w]]))[0]
        factors, found = models[len(context) + 1]
        after = found.get(context)
        if not after:
            return probability(context[1:], w)
        total, kept = sum(after.values()), sum(factors[min(c, 6)] * c for c in after.values())
        total += total - kept <= 1e-9 * total
        if w in after:
            return factors[min(after[w], 6)] * after[w] / total
        return (1 - kept / total) / (1 - sum(probability(context[1:], x) for x in after)) * probability(context[1:], w)

    found = {}
    for order, sizes in ((2, (20, 50)), (3, (1 << 17, 1_000_000)), (3, (20, 50)), (4, (20, 50))):
        found[order] = {r.doc_id: r.score for r in katz_scores(docs, F.col("doc_id") < 40, *sizes, order=order).collect()}
        for d, t in enumerate(tokens):
            expected = sum(math.log10(probability(tuple(t[max(0, i - order + 1):i]), t[i])) for i in range(1, len(t)))
            assert math.isclose(found[order][d], expected, rel_tol=1e-6), (order, sizes, d)
    assert found[2] != found[3] != found[4]


def test_shards_know_only_their_own_documents():
    """A shard's share of the documents must not grow with the number of documents."""
    n, none = 5_000, np.zeros(0, np.uint64)
    shared = Shared(none, none, np.ones(n + 2, np.int64), np.ones(n + 2, np.uint64), 50)
    token = np.arange(2, n + 2, dtype=np.uint64)
    ids = np.arange(n, dtype=np.uint64) * np.uint64(3)
    rows = _shard_rows(shared, token, np.zeros(n, np.uint64), np.arange(n, dtype=np.uint64), (ids, ids % np.uint64(2)), [token, token])
    found = [_unpack(blob, 7) for blob in rows.column("blob").to_pylist()]
    assert all(len(docs) == len(w) for _, w, _, _, docs, *_ in found)
    told = {(int(w), int(np.cumsum(docs)[d]), int(learns[d])) for _, ws, _, doc, docs, learns, _ in found for w, d in zip(ws, doc.astype(int))}
    assert told == {(i + 2, 3 * i, i % 2) for i in range(n)}


def test_pieces_of_a_frequent_token_know_only_their_own_pairs():
    """What is sent must not grow with the number of pairs times the number of pieces."""
    n, none = 3_000, np.zeros(0, np.uint64)
    shared = Shared(none, none, np.full(n + 3, 5), np.where(np.arange(n + 3) == 2, 40, 1).astype(np.uint64), 60)
    w = np.arange(3, n + 3, dtype=np.uint64)
    v = np.where(w % 3 == 0, 9, 2).astype(np.uint64)
    halves = [_pair_rows(shared, u, v, w, np.ones(n), shared.counts[w.astype(int)]) for u in (w, w + np.uint64(1))]
    blobs = [b for rows in halves for b in rows.column("blob").to_pylist()]
    rows, tokens, sums = _whole_pairs(blobs, _unigrams(5 * n, np.array([0, 0, 0, 0, 0, n, 0])))
    sent = [_unpack(blob, 4) for blob in rows.column("blob").to_pylist()]
    of = {shard: set(words.tolist()) for shard, (_, words, *_) in zip(rows.column("shard").to_pylist(), sent, strict=True)}
    expected = {}
    for u in (w, w + np.uint64(1)):
        for shard, word in zip(shared.shard(u, v, w)[v == 2].tolist(), w[v == 2].tolist(), strict=True):
            expected.setdefault(shard, set()).add(word)
    assert of == expected
    assert all((first == 2).all() and (seen == 2).all() for first, _, seen, _ in sent)
    assert sum(int(own.sum()) for *_, own in sent) == sums[0, 1] == (v == 2).sum() and tokens.tolist() == [2]
