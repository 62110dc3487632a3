"""Log-probabilities of texts under a Katz back-off model of word n-grams.

The model gives each token (a word, or the end of the text) a probability
from the tokens before it, at most ``order - 1`` of them:

* an n-gram seen in the learning texts has its Good-Turing discounted frequency;
* any other token has its probability after the context without its first
  token, times the back-off weight of the context, which spreads exactly what
  the discounts took away;
* the single-token level is discounted too, and leaves the rest to unknown words.

The token counts are a written table. Occurrences are partitioned by the token
before them, which all their contexts share, so that the counts of every
length, the weights of the contexts and the lookups of every text meet in one
task. The occurrences after a very frequent token are cut into pieces by the
token before that; each piece is sent the counts of those pairs that occur in it,
and the sums over all followers of a frequent token are sent to every task. Counts of the most frequent words, a table of fixed size, are
sent to every task; those of other words are joined.
"""

from __future__ import annotations

from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyspan.llm.packing import pack as _pack
from keyspan.llm.packing import steps as _steps
from keyspan.llm.packing import unpack as _unpack
from keyspan.llm.storage import stored
from keyspan.llm.words import folded, mix, slices, words_of

FREQUENT_WORDS = 1 << 19
SHARD_TOKENS = 800_000
PACKED_TOKENS = 1_000_000  # occurrences that a task sorts and packs at once
DISCOUNTED = 5
ORDER = 3

START, END, FIRST = 0, 1, 2  # codes of the text's start and end, and of the most frequent word
RARE = np.uint64(1 << 48)  # marks the codes of all other words, 48 bits of their hashes
SUMS = 4_000_000  # of documents over shards, that one task adds up
SUMS_AT_ONCE = 500_000  # of these that are in memory together
_END_HASH = 0x1F3D5B79


class Shared(NamedTuple):
    """What every task knows: the frequent words and how occurrences are dealt to shards."""

    hashes: np.ndarray      # of the frequent words, ascending
    codes: np.ndarray       # their codes, in the same order
    counts: np.ndarray      # occurrences in the learning texts, by code
    pieces: np.ndarray      # into how many pieces the occurrences after a token are cut, by code
    shards: int

    def code(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return hashes >> np.uint64(16) | RARE
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.codes[at], hashes >> np.uint64(16) | RARE)

    def cuts(self, v: np.ndarray) -> np.ndarray:
        return np.where(v < RARE, self.pieces[np.where(v < RARE, v, np.uint64(START)).astype(np.int64)], np.uint64(1))

    def place(self, v: np.ndarray, piece: np.ndarray) -> np.ndarray:
        return (mix(v + np.uint64(7) + mix(piece)) % np.uint64(self.shards)).astype(np.int64)

    def shard(self, u: np.ndarray, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Where token ``w`` after ``u`` and ``v`` belongs; nothing stands before the start of a text, so there ``w`` decides."""
        return self.place(v, mix(np.where(v == START, w, u) + np.uint64(1)) % self.cuts(v))


def _ranked(x: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of ``x``, which are below ``most``, ascending, and the place of each value among them."""
    if most > 8 * len(x):
        return np.unique(x, return_inverse=True)
    there = np.zeros(most, bool)
    there[x] = True
    return np.flatnonzero(there), np.cumsum(there)[x] - 1


def _by_shard(shard: np.ndarray, pack, known: bool) -> pa.RecordBatch:
    """One row for each shard with what ``pack`` makes of its positions; ``known`` marks counts of pairs, null sums of texts."""
    order = np.argsort(shard, kind="stable")
    edges = np.append(np.flatnonzero(np.diff(shard[order], prepend=-1)), len(shard))
    blobs = [pack(order[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return pa.record_batch([pa.array(shard[order[edges[:-1]]].astype(np.int32)), pa.array(blobs, pa.binary()),
                            pa.array([known] * len(blobs), pa.bool_())], names=["shard", "blob", "known"])


def _shard_rows(shared: Shared, w, count, doc, docs, before) -> pa.RecordBatch:
    """Occurrences of ``w`` after the tokens ``before`` (the nearest first), packed by shard.

    ``doc`` counts into ``docs``, an array of (id, learns). Each shard is told only of the documents it has tokens of.
    """
    order = np.argsort(before[0], kind="stable")
    w, count, doc, (v, *far) = w[order], count[order], doc[order], [b[order] for b in before]

    def pack(at: np.ndarray) -> bytes:
        of, place = _ranked(doc[at].astype(np.int64), len(docs[0]))
        return _pack([_steps(v[at]), w[at], count[at][w[at] >= RARE], place.astype(np.uint64), _steps(docs[0][of]), docs[1][of],
                      *(f[at] for f in far)])

    return _by_shard(shared.shard(far[0], v, w), pack, False)


def _pair_rows(shared: Shared, u, v, w, learnt, count) -> pa.RecordBatch:
    """The pairs ``v w`` that begin with a token cut into pieces, packed so that equal pairs meet.

    Each comes with the shard it occurs in, how often it is learnt from there, and the count of ``w``.
    """
    on = shared.cuts(v) > 1
    u, v, w, learnt, count = (x[on] for x in (u, v, w, learnt, count))
    shard, pair = shared.shard(u, v, w).astype(np.uint64), _joined(v, w)
    one, kind = _types(_joined(pair, shard))
    columns = [v[one], w[one], shard[one], np.bincount(kind, learnt, len(one)).astype(np.uint64), count[one].astype(np.uint64)]
    return _by_shard((pair[one] % np.uint64(shared.shards)).astype(np.int64), lambda at: _pack([c[at] for c in columns]), True)


def _whole_pairs(blobs: list[bytes], unigrams: Unigrams) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Add up packed pairs: their counts for the shards they occur in, and the first tokens with the sums over these pairs.

    One of its shards owns a pair, so that it is counted once over all of them.
    """
    v, w, shard, learnt, count = (np.concatenate(x) for x in zip(*(_unpack(b, 5) for b in blobs), strict=True))
    pair = _joined(v, w)
    one, kind = _types(pair)
    seen = np.bincount(kind, learnt, len(one)).astype(np.int64)
    there = _types(_joined(pair, shard))[0]
    own = np.zeros(len(there), np.uint64)
    own[np.unique(kind[there], return_index=True)[1]] = 1
    columns = [v[there], w[there], seen[kind[there]].astype(np.uint64), own]
    tokens, context = np.unique(v[one], return_inverse=True)
    return (_by_shard(shard[there].astype(np.int64), lambda at: _pack([c[at] for c in columns]), True),
            tokens, _sums(context, seen, unigrams.log10(count[one].astype(np.int64)), len(tokens)))


def _text_sums(shared: Shared, w, doc, ids, learns) -> pa.RecordBatch:
    """What needs no context, for each text: its tokens, and of the frequent ones those known and the logarithms of their counts."""
    frequent = w < RARE
    count = shared.counts[w[frequent].astype(np.int64)]
    sums = [np.bincount(doc.astype(np.int64), minlength=len(ids)).astype(np.uint64),
            np.bincount(doc[frequent].astype(np.int64), count > 0, len(ids)).astype(np.uint64),
            np.bincount(doc[frequent].astype(np.int64), np.log10(count + 1), len(ids)).view(np.uint64)]
    return pa.record_batch([pa.array([int(mix(ids[:1])[0] % np.uint64(shared.shards))], pa.int32()),
                            pa.array([_pack([ids, learns, *sums])], pa.binary()), pa.array([None], pa.bool_())],
                           names=["shard", "blob", "known"])


def _tokens(batches, shared: Shared, reach: int):
    """``(token, text index, (ids, learns), the tokens 1 to reach places before)`` of the texts of each slice."""
    for batch in slices(batches):
        words = words_of(folded(batch.column("text")))
        ends = words.at[1:]
        w = np.insert(shared.code(words.hashes), ends, np.uint64(END))
        doc = np.repeat(np.arange(len(batch), dtype=np.uint64), np.diff(words.at) + 1)
        starts = np.flatnonzero(np.diff(doc.view(np.int64), prepend=-1))
        before = [w]
        for _ in range(reach):
            before.append(np.roll(before[-1], 1))
            before[-1][starts] = START
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        yield w, doc, (ids, batch.column("learn").to_numpy(zero_copy_only=False).astype(np.uint64)), before[1:]


def _gathered(pieces):
    """Join pieces, tuples of arrays, until their first arrays have enough rows."""
    kept, rows = [], 0
    for piece in pieces:
        kept.append(piece)
        rows += len(piece[0])
        if rows >= PACKED_TOKENS:
            yield [np.concatenate(x) for x in zip(*kept, strict=True)]
            kept, rows = [], 0
    if rows:
        yield [np.concatenate(x) for x in zip(*kept, strict=True)]


def _discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Good-Turing factors for counts 0 to 5; ``counts_of_counts[r]`` is how many types occur r times.

    Where the counts of counts are too irregular for a factor between 0 and 1,
    absolute discounting by their first two takes its place.
    """
    n = np.asarray(counts_of_counts, float)
    out = np.ones(DISCOUNTED + 1)
    k = DISCOUNTED + 1
    share = k * n[k] / n[1] if n[1] else 1.0
    flat = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
    for r in range(1, k):
        good = ((r + 1) * n[r + 1] / (r * n[r]) - share) / (1 - share) if n[r] and share < 1 else 0.0
        out[r] = good if 0 < good < 1 else (r - flat) / r
    return out


class Unigrams(NamedTuple):
    """Single-token probabilities: discounted frequencies, the rest for unknown words."""

    total: int
    factors: np.ndarray
    unknown: float

    def log10(self, count: np.ndarray) -> np.ndarray:
        if not self.total:
            return np.zeros(len(count))
        known = self.factors[np.minimum(count, len(self.factors) - 1)] * count / self.total
        return np.log10(np.where(count > 0, known, self.unknown))


def _unigrams(total: int, counts_of_counts: np.ndarray) -> Unigrams:
    factors = np.append(_discounts(counts_of_counts), 1.0)
    r = np.arange(1, DISCOUNTED + 1)
    unknown = float(((1 - factors[r]) * r * np.asarray(counts_of_counts)[r]).sum()) / max(total, 1)
    if unknown <= 0:  # every token is frequent: count one unknown word
        return Unigrams(total, np.full(len(factors), total / (total + 1)), 1 / (total + 1))
    return Unigrams(total, factors, unknown)


def _types(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of one row of each distinct key, and for every row which of them it has."""
    order = np.argsort(key)
    new = np.diff(key[order], prepend=~key[order[:1]]) != 0
    kind = np.empty(len(key), np.int64)
    kind[order] = np.cumsum(new) - 1
    return order[new], kind


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + mix(b))


def _sums(context: np.ndarray, seen: np.ndarray, lower: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` contexts: how many n-grams occur 1 to 6 times, the total of counts over 5, the followers' lower probability."""
    on, more = seen > 0, seen > DISCOUNTED
    sums = np.zeros((n, DISCOUNTED + 3))
    for r in range(1, DISCOUNTED + 2):
        sums[:, r - 1] = np.bincount(context[seen == r], minlength=n)
    sums[:, -2] = np.bincount(context[more], seen[more], minlength=n)
    sums[:, -1] = np.bincount(context[on], 10 ** lower[on], minlength=n)
    return sums


class _Level(NamedTuple):
    """The n-grams of one length in a shard."""

    rows: np.ndarray     # occurrences that have so many tokens before them
    gram: np.ndarray     # the n-gram of each of these
    seen: np.ndarray     # how often each n-gram occurs in the learning texts
    context: np.ndarray  # the context of each n-gram
    lower: np.ndarray    # each n-gram without its first token, in the level below
    own: np.ndarray      # whether this shard is the one to count the n-gram

    def counts_of_counts(self) -> np.ndarray:
        return np.bincount(np.minimum(self.seen[self.own], DISCOUNTED + 2), minlength=DISCOUNTED + 3)[:-1]

    def log10(self, lower: np.ndarray, factors: np.ndarray, known: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        """The probability of each n-gram's last token, given those of the level below.

        ``known`` has contexts that go on in other shards, and their sums over all shards.
        """
        on = self.seen > 0
        sums = _sums(self.context, self.seen, lower[self.lower], int(self.context.max(initial=-1)) + 1)
        if known:
            sums[known[0]] = known[1]
        scale, backoff = _weights(sums, factors)
        factor = np.append(factors, 1.0)[np.minimum(self.seen, DISCOUNTED + 1)]
        with np.errstate(divide="ignore"):
            return np.where(on, np.log10(scale[self.context] * factor * self.seen),
                            np.log10(backoff[self.context]) + lower[self.lower])


class _Grams:
    """The occurrences of one shard and the counts of their n-grams of 2 to ``order`` tokens."""

    def __init__(self, batches, shared: Shared, order: int):
        reach = max(2, order - 1)
        none = np.zeros(0, np.uint64)
        parts, known, texts, base, shard = [[none] * (5 + reach)], [[none] * 4], [[none] * 5], 0, -1
        for batch in batches:
            for shard, blob, counts in zip(*(batch.column(c).to_pylist() for c in ("shard", "blob", "known")), strict=True):
                if counts is None:
                    texts.append(_unpack(blob, 5))
                    continue
                if counts:
                    known.append(_unpack(blob, 4))
                    continue
                v, w, rare, doc, ids, learns, *far = _unpack(blob, 5 + reach)
                count = np.zeros(len(w), np.uint64)
                count[w >= RARE] = rare
                parts.append([w, count, doc + np.uint64(base), np.cumsum(ids, dtype=np.uint64), learns,
                              np.cumsum(v, dtype=np.uint64), *far])
                base += len(ids)
        w, count, doc, ids, learns, *before = (np.concatenate(x) for x in zip(*parts, strict=True))
        pair_v, pair_w, pair_learnt, pair_own = (np.concatenate(x) for x in zip(*known, strict=True))
        self.texts = [np.concatenate(x) for x in zip(*texts, strict=True)]
        self.doc, self.ids, self.learns = doc.astype(np.int64), ids.view(np.int64), learns.astype(bool)
        self.rare = w >= RARE
        learnt = self.learns[self.doc]

        v, self.count = before[0], count.astype(np.int64)
        self.count[~self.rare] = shared.counts[w[~self.rare].astype(np.int64)]
        key = _joined(v, w)
        one, gram = _types(key)
        # Pairs that begin with a token cut into pieces have the counts that were sent, the others those found here.
        own = shared.cuts(v[one]) == 1
        seen = np.bincount(gram, learnt & own[gram], minlength=len(one)).astype(np.int64)
        sent = np.searchsorted(key[one], _joined(pair_v, pair_w))
        seen[sent], own[sent] = pair_learnt, pair_own
        first, context = _types(v[one])
        self.contexts = v[one][first]
        self.follower = self.count[one]
        rows = np.arange(len(doc))
        self.levels = [_Level(rows, gram, seen, context, np.arange(len(one)), own)]
        for k in range(1, order - 1):
            # A context that begins with the start of the text has no longer one.
            on = before[k - 1][rows] != START
            rows, shorter = rows[on], gram[on]
            one, gram = _types(_joined(shorter, before[k][rows]))
            context = before[0][rows[one]]
            for b in before[1:k + 1]:
                context = _joined(context, b[rows[one]])
            seen = np.bincount(gram, learnt[rows], minlength=len(one)).astype(np.int64)
            self.levels.append(_Level(rows, gram, seen, _types(context)[1], shorter[one], np.ones(len(one), bool)))

    def log10(self, unigrams: Unigrams, factors: list[np.ndarray], tokens: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """The probability of every occurrence; ``tokens`` are those cut into pieces, with the sums over their followers."""
        _, here, at = np.intersect1d(self.contexts, tokens, assume_unique=True, return_indices=True)
        known = [(here, sums[at])] + [None] * (len(self.levels) - 1)
        value, lower = np.zeros(len(self.doc)), unigrams.log10(self.follower)
        for level, f, k in zip(self.levels, factors, known, strict=True):
            lower = level.log10(lower, f, k)
            value[level.rows] = lower[level.gram]
        return value


def _weights(sums: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(scale, back-off weight)`` of contexts: a seen n-gram has probability scale * factor * count."""
    r = np.arange(1, DISCOUNTED + 1)
    total = sums[:, :DISCOUNTED] @ r + sums[:, -2]
    kept = sums[:, :DISCOUNTED] @ (r * factors[r]) + sums[:, -2]
    # A context whose n-grams are all frequent lost nothing to discounts: it counts one unseen follower.
    total = np.where(total - kept > 1e-9 * total, total, total + 1)
    unseen = np.maximum(1 - sums[:, -1], 1e-12)
    return 1 / total, np.where(kept > 0, (1 - kept / total) / unseen, 1.0)


def katz_scores(docs: DataFrame, learn: Column, frequent_words: int = FREQUENT_WORDS,
                shard_tokens: int = SHARD_TOKENS, order: int = ORDER) -> DataFrame:
    """Score every row of ``docs(doc_id, text)``, learning from the rows where ``learn`` holds.

    Returns ``doc_id``, ``held_out`` (not learnt from), ``n_tokens``,
    ``n_known`` (tokens that occur in the learning texts), ``train_tokens``,
    ``base_score`` (add-one single-token log10 probability, for comparison)
    and ``score`` (log10 probability under the model of n-grams of up to
    ``order`` tokens, at least 2).

    A null, empty or blank text is its end token alone. Rows with the same
    ``doc_id`` are parts of one document and give one row; rows without an id
    share the id null. Other columns are ignored. Without any learning text
    every token has probability one.
    """
    if order < 2:
        raise ValueError(f"order must be at least 2, not {order}")
    reach = max(2, order - 1)
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"), "text",
                       F.coalesce(learn, F.lit(False)).alias("learn"))

    def count_words(batches):
        kept = []

        def merged():
            words, at = np.unique(np.concatenate([k[0] for k in kept]), return_inverse=True)
            return words, *(np.bincount(at, np.concatenate([k[i] for k in kept])).astype(np.int64) for i in (1, 2))

        def batch(words, learnt, occurrences):
            return pa.record_batch([pa.array(words.view(np.int64)), pa.array(learnt), pa.array(occurrences)],
                                   names=["word", "learnt", "occurrences"])

        for part in slices(batches):
            words = words_of(folded(part.column("text")))
            learns = part.column("learn").to_numpy(zero_copy_only=False).astype(float)
            hashes = np.append(words.hashes, np.full(len(part), _END_HASH, np.uint64))
            kept.append((hashes, np.append(np.repeat(learns, np.diff(words.at)), learns), np.ones(len(hashes))))
            if sum(len(k[0]) for k in kept) > 2_000_000:
                kept[:] = [merged()]
                if len(kept[0][0]) > 1_000_000:
                    yield batch(*kept.pop())
        if kept:
            yield batch(*merged())

    unigrams = stored(docs.mapInArrow(count_words, "word long, learnt long, occurrences long")
                      .groupBy("word").agg(F.sum("learnt").alias("learnt"), F.sum("occurrences").alias("occurrences")),
                      "word-counts")
    of_count = [F.count_if(F.col("learnt") == r).alias(f"n{r}") for r in range(DISCOUNTED + 2)]
    totals = unigrams.agg(F.sum("learnt").alias("learnt"), F.sum("occurrences").alias("all"),
                          F.count_if(F.col("learnt") > 0).alias("types"), *of_count).first()
    total, types = int(totals["learnt"] or 0), int(totals["types"])
    single = _unigrams(total, np.array([totals[f"n{r}"] for r in range(DISCOUNTED + 2)]))

    end = np.uint64(_END_HASH)
    top = unigrams.orderBy(F.desc("occurrences"), "word").limit(frequent_words).toArrow()
    hashes = top.column("word").to_numpy().view(np.uint64)
    counts = top.column("learnt").to_numpy()
    texts, learnt = (int(top.column(c).to_numpy()[hashes == end].sum()) for c in ("occurrences", "learnt"))
    counts, hashes = np.concatenate([[learnt, learnt], counts[hashes != end]]), hashes[hashes != end]
    by_hash = np.argsort(hashes)
    shared = Shared(hashes[by_hash], (by_hash + FIRST).astype(np.uint64), counts, np.maximum(1, -(-3 * counts // shard_tokens)).astype(np.uint64),
                    max(1, -(-int(totals["all"] or 0) // shard_tokens)))
    document_parts = -(-min(texts * shared.shards, int(totals["all"] or 0)) // SUMS) or 1
    known = spark.sparkContext.broadcast(tuple(shared))
    cut = bool((shared.pieces > 1).any())

    def frequent_tokens(batches):
        def pieces():
            base = 0
            for w, doc, (ids, learns), before in _tokens(batches, Shared(*known.value), reach):
                yield w, doc + np.uint64(base), ids, learns, *before
                base += len(ids)

        base = 0
        for w, doc, ids, learns, *before in _gathered(pieces()):
            doc, on = doc - np.uint64(base), w < RARE
            yield _text_sums(Shared(*known.value), w, doc, ids, learns)
            yield _shard_rows(Shared(*known.value), w[on], np.zeros(on.sum(), np.uint64), doc[on], (ids, learns), [b[on] for b in before])
            base += len(ids)

    far = [f"before{k}" for k in range(1, reach + 1)]

    def rare_tokens(batches):
        for w, doc, (ids, learns), before in _tokens(batches, Shared(*known.value), reach):
            on = w >= RARE
            doc = doc[on].astype(np.int64)
            yield pa.record_batch([pa.array(x.view(np.int64)) for x in (w[on], ids[doc], *(b[on] for b in before))]
                                  + [pa.array(learns[doc].astype(bool))], names=["w", "doc_id", *far, "learn"])

    def columns(batches, *names):
        return ([b.column(c).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for c in names] for b in batches)

    def pack_rare(batches):
        for w, count, ids, learns, *before in _gathered(columns(batches, "w", "learnt", "doc_id", "learn", *far)):
            if cut:
                yield _pair_rows(Shared(*known.value), before[1], before[0], w, learns, count)
            ids, at, doc = np.unique(ids, return_index=True, return_inverse=True)
            yield _shard_rows(Shared(*known.value), w, count, doc.astype(np.uint64), (ids, learns[at]), before)

    def cut_pairs(batches):
        shared = Shared(*known.value)

        def pieces():
            for w, doc, (_, learns), (v, u) in _tokens(batches, shared, 2):
                on = (w < RARE) & (shared.cuts(v) > 1)
                yield u[on], v[on], w[on], learns[doc[on].astype(np.int64)]

        for u, v, w, learnt in _gathered(pieces()):
            yield _pair_rows(shared, u, v, w, learnt, shared.counts[w.astype(np.int64)])

    def whole_pairs(batches):
        blobs = [blob.as_py() for batch in batches for blob in batch.column("blob")]
        if blobs:
            rows, tokens, sums = _whole_pairs(blobs, single)
            yield pa.record_batch([*rows.columns, pa.nulls(len(rows), pa.int64()), pa.nulls(len(rows), pa.list_(pa.float64()))],
                                  names=["shard", "blob", "known", "token", "sums"])
            n = len(tokens)
            yield pa.record_batch([pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()), pa.nulls(n, pa.bool_()),
                                   pa.array(tokens.view(np.int64)), pa.array(list(sums), pa.list_(pa.float64()))],
                                  names=["shard", "blob", "known", "token", "sums"])

    rare_counts = unigrams.select(F.shiftrightunsigned("word", 16).bitwiseOR(F.lit(1 << 48)).alias("w"), "learnt").groupBy("w").agg(
        F.max("learnt").alias("learnt"))
    packed = "shard int, blob binary, known boolean"
    rare = stored(docs.mapInArrow(rare_tokens, ", ".join(f"{c} long" for c in ("w", "doc_id", *far)) + ", learn boolean")
                  .join(rare_counts, "w").mapInArrow(pack_rare, packed), "rare-tokens")
    sharded = docs.mapInArrow(frequent_tokens, packed).unionByName(rare.where("not known"))
    followed = np.zeros(0, np.uint64), np.zeros((0, DISCOUNTED + 3))
    if cut:
        pairs = docs.mapInArrow(cut_pairs, packed).unionByName(rare.where("known")).repartitionById(shared.shards, "shard")
        pairs = stored(pairs.mapInArrow(whole_pairs, f"{packed}, token long, sums array<double>"), "cut-pairs")
        sharded = sharded.unionByName(pairs.where("known").select("shard", "blob", "known"))
        sums = (pairs.where("token is not null").groupBy("token")
                .agg(*(F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(DISCOUNTED + 3))).orderBy("token").toArrow())
        token, *sums = (c.to_numpy() for c in sums.columns)
        followed = token.view(np.uint64), np.stack(sums, axis=1)
    followed = spark.sparkContext.broadcast(followed)
    sharded = sharded.repartitionById(shared.shards, "shard")

    names = [f"n{r}" for r in range(DISCOUNTED + 2)]

    def counts_of_counts(batches):
        first = next(batches, None)
        if first is not None:
            found = np.array([level.counts_of_counts() for level in _Grams(chain([first], batches), Shared(*known.value), order).levels])
            yield pa.record_batch([pa.array(range(len(found)), pa.int32()), *(pa.array(np.ascontiguousarray(c)) for c in found.T)],
                                  names=["level", *names])

    summed = (sharded.mapInArrow(counts_of_counts, "level int, " + ", ".join(f"{n} long" for n in names))
              .groupBy("level").agg(F.array(*(F.sum(n) for n in names)).alias("counts"))
              .agg(F.sort_array(F.collect_list(F.struct("level", "counts"))).alias("all")))

    def score(batches):
        first = next(batches, None)
        if first is None or not len(first):
            return
        factors = [_discounts(level["counts"]) for level in first.column("all")[0].as_py()]
        grams = _Grams(chain([first], batches), Shared(*known.value), order)
        value = grams.log10(single, factors, *followed.value) if total else np.zeros(len(grams.doc))
        own, own_learns, n, frequent, logs = grams.texts
        ids, at = np.unique(np.append(grams.ids, own.view(np.int64)), return_inverse=True)
        learns = np.zeros(len(ids), np.uint64)
        learns[at] = np.append(grams.learns, own_learns)
        doc, own = at[:len(grams.ids)][grams.doc[grams.rare]], at[len(grams.ids):]
        count = grams.count[grams.rare]
        columns = [learns, np.bincount(own, n, len(ids)).astype(np.uint64),
                   (np.bincount(own, frequent, len(ids)) + np.bincount(doc, count > 0, len(ids))).astype(np.uint64),
                   (np.bincount(own, logs.view(float), len(ids)) + np.bincount(doc, np.log10(count + 1), len(ids))).view(np.uint64),
                   np.bincount(at[:len(grams.ids)][grams.doc], value, len(ids)).view(np.uint64)]
        part = (mix(ids.view(np.uint64)) % np.uint64(document_parts)).astype(np.int64)
        parts = np.split(np.argsort(part, kind="stable"), np.cumsum(np.bincount(part, minlength=document_parts))[:-1])
        yield pa.record_batch([pa.array(range(document_parts), pa.int32()),
                               pa.array([_pack([_steps(ids[p].view(np.uint64)), *(c[p] for c in columns)]) for p in parts],
                                        pa.binary())], names=["shard", "blob"])

    def merged(sums):
        ids, learns, *sums = (np.concatenate(x) for x in zip(*sums, strict=True))
        ids, first, at = np.unique(ids, return_index=True, return_inverse=True)
        return ids, learns[first], *(np.bincount(at, x, len(ids)) for x in sums)

    def add_up(batches):
        held, rows = [], 0
        for batch in batches:
            for blob in batch.column("blob"):
                ids, learns, *whole, logs, value = _unpack(blob.as_py(), 6)
                held.append((np.cumsum(ids, dtype=np.uint64).view(np.int64), learns, *(x.astype(float) for x in whole),
                             logs.view(float), value.view(float)))
                rows += len(ids)
                if rows > SUMS_AT_ONCE:
                    held, rows = [merged(held)], 0
        if held:
            ids, learns, *sums = merged(held)
            base = sums[2] - sums[0] * np.log10(total + types + 1)
            yield pa.record_batch([pa.array(ids), pa.array(learns == 0), *(pa.array(x.astype(np.int64)) for x in sums[:2]),
                                   pa.array(np.full(len(ids), total)), pa.array(base), pa.array(sums[3])],
                                  names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    # Both passes over the occurrences are one query, so that they read the same shuffled blocks.
    return (sharded.select("*", summed.scalar().alias("all")).mapInArrow(score, "shard int, blob binary")
            .repartitionById(document_parts, "shard")
            .mapInArrow(add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                "base_score double, score double")
            .withColumn("doc_id", F.expr(f"nullif(doc_id, {-(1 << 63) + 1} - 1)")))


def text_scores(spark, base_dir: str) -> DataFrame:
    """Scores of all documents; one in seven, by a checksum of its id, is held out from learning."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return katz_scores(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
