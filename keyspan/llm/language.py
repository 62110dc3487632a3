"""Language identification with a linear-chain conditional random field over words.

Every word of a text gets a distribution over the learnt languages. Its
features are the beginnings and ends of the word, the character n-grams in it
and, if it is in the lexicon of words met in several learning texts, the word
itself. Learnt transitions tie neighbouring words together, so that passages in
different languages within one text keep their own labels. The labels come from
exact forward-backward sums.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyspan.llm.words import Texts, Words, folded, mix, slices, span_hashes, words_of

BUCKETS = 1 << 16
TEXTS_PER_LANGUAGE = 500
PASSAGES = 8          # passages drawn from each learning text
PASSAGE_WORDS = 12
BLOCK = 64            # words of a text that are summed in step with other blocks
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Languages, the hashes of lexicon words, feature weights and transition log-weights."""

    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def _features(texts: Texts, words: Words, one: np.ndarray, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(word, feature)`` pairs for the words at positions ``one``."""
    a, b = words.starts[one], words.ends[one]
    index = np.arange(len(one))
    spans = [(index, a, np.minimum(a + k, b), k) for k in (1, 2, 3, 4)]
    spans += [(index, np.maximum(b - k, a), b, 4 + k) for k in (1, 2, 3, 4)]
    for n in (2, 3):
        count = np.maximum(b - a - n + 1, 0)
        word = np.repeat(index, count)
        start = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count) + a[word]
        spans.append((word, start, start + n, 8 + n))
    word, start, end = (np.concatenate([s[k] for s in spans]) for k in range(3))
    kind = np.repeat(np.array([s[3] for s in spans], np.uint64), [len(s[0]) for s in spans])
    feature = (mix(span_hashes(texts.data, start, end) + kind) & np.uint64(BUCKETS - 1)).astype(np.int64)
    if len(lexicon):
        at = np.minimum(np.searchsorted(lexicon, words.hashes[one]), len(lexicon) - 1)
        on = np.flatnonzero(lexicon[at] == words.hashes[one])
        word, feature = np.append(word, on), np.append(feature, BUCKETS + at[on])
    return word, feature


def _emissions(word: np.ndarray, feature: np.ndarray, n: int, weights: np.ndarray) -> np.ndarray:
    score = np.stack([np.bincount(word, weights[feature, k], minlength=n) for k in range(weights.shape[1])], axis=1)
    return np.exp(score - score.max(axis=1, keepdims=True))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def _marginals(emit: np.ndarray, at: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Label probabilities of the words of texts ``emit[at[i]:at[i + 1]]``.

    Texts are cut into blocks that advance together. The first sweep finds how
    each block turns any label before it into labels at its end; these maps,
    chained along each text, give the exact sums that enter every block.
    """
    labels = emit.shape[1]
    size = np.diff(at)
    blocks = -(-size // BLOCK)
    if not blocks.sum():
        return emit
    text = np.repeat(np.arange(len(size)), blocks)
    first = np.cumsum(blocks) - blocks
    number = np.arange(len(text)) - first[text]
    begin = at[text] + number * BLOCK
    length = np.minimum(BLOCK, at[text + 1] - begin)
    order = np.argsort(-length, kind="stable")
    alive = np.searchsorted(-length[order], -np.arange(BLOCK), side="left")  # blocks with a word at each step
    step = np.exp(transitions - transitions.max())

    maps = np.broadcast_to(np.eye(labels), (len(text), labels, labels)).copy()
    for t in range(BLOCK):
        on = order[:alive[t]]
        x = (maps[on] @ step) * emit[begin[on] + t, None, :]
        maps[on] = x / x.sum(axis=(1, 2), keepdims=True)
    enter = np.full((len(text), labels), 1 / labels)    # sums before each block
    leave = np.full((len(text), labels), 1 / labels)    # sums after each block
    for k in range(1, int(blocks.max())):
        here = first[blocks > k] + k
        enter[here] = _unit(np.einsum("bi,bij->bj", enter[here - 1], maps[here - 1]))
        back = first[blocks > k] + blocks[blocks > k] - 1 - k
        leave[back] = _unit(np.einsum("bij,bj->bi", maps[back + 1], leave[back + 1]))

    ahead = np.empty_like(emit)
    for t in range(BLOCK):
        on = order[:alive[t]]
        enter[on] = _unit((enter[on] @ step) * emit[begin[on] + t])
        ahead[begin[on] + t] = enter[on]
    for t in reversed(range(BLOCK)):
        on = order[:alive[t]]
        ahead[begin[on] + t] *= leave[on]
        leave[on] = _unit((leave[on] * emit[begin[on] + t]) @ step.T)
    return _unit(ahead)


def train_languages(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, seed: int = 7) -> LanguageModel:
    """Learn from ``docs(doc_id, text, lang)``.

    About ``per_language`` texts of each language take part, chosen by a hash
    of their id, with a few passages from all over each text. Passages of
    different languages are joined into sequences, from which the transitions
    learn how languages follow each other. Rows without text or language are
    left out.
    """
    docs = docs.where("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0, np.uint64), np.zeros((BUCKETS, 0)), np.zeros((0, 0)))
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, per_language / sizes[lang])))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def passages(batches):
        for batch in slices(batches):
            texts = folded(batch.column("text"))
            words = words_of(texts)
            found, langs = [], []
            for i, lang in enumerate(batch.column("lang").to_pylist()):
                a, b = int(words.at[i]), int(words.at[i + 1])
                for start in np.unique(np.linspace(a, max(a, b - PASSAGE_WORDS), PASSAGES).astype(int)) if b > a else []:
                    end = min(start + PASSAGE_WORDS, b)
                    found.append(texts.data[words.starts[start]:words.ends[end - 1]].tobytes())
                    langs.append(lang)
            yield pa.record_batch([pa.array(found, pa.binary()), pa.array(langs, pa.string())], names=["passage", "lang"])

    rows = chosen.select("doc_id", "text", "lang").mapInArrow(passages, "passage binary, lang string").toArrow()
    rows = rows.take(pa.array(np.random.default_rng(seed).permutation(len(rows))))
    passage = rows.column("passage").combine_chunks()
    joined = b" ".join(x.as_py() for x in passage)
    sizes = np.array([len(x.as_buffer()) + 1 for x in passage])
    texts = Texts(np.frombuffer(joined, np.uint8), np.append(0, np.cumsum(sizes)) - np.append(np.zeros(len(sizes), int), 1))
    words = words_of(texts)
    label = np.repeat([languages.index(x) for x in rows.column("lang").to_pylist()], np.diff(words.at))

    hashes, count = np.unique(words.hashes, return_counts=True)
    lexicon = hashes[count >= 3]
    word, feature = _features(texts, words, np.arange(len(words.hashes)), lexicon)
    order = np.argsort(word, kind="stable")
    word, feature = word[order], feature[order]
    weights = np.zeros((BUCKETS + len(lexicon), len(languages)))
    transitions = np.zeros((len(languages),) * 2)
    slow, slow_t = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    cuts = words.at[np.append(np.arange(0, len(sizes), 3), len(sizes))]  # three passages make a sequence
    ends = np.searchsorted(word, cuts)
    for epoch in range(4):
        for a in range(0, len(cuts) - 1, 200):
            b = min(a + 200, len(cuts) - 1)
            w, f = word[ends[a]:ends[b]] - cuts[a], feature[ends[a]:ends[b]]
            at, y = cuts[a:b + 1] - cuts[a], label[cuts[a]:cuts[b]]
            emit = _emissions(w, f, len(y), weights)
            p = _marginals(emit, at, transitions)
            gap = p.copy()
            gap[np.arange(len(y)), y] -= 1
            used, place = np.unique(f, return_inverse=True)
            grad = np.stack([np.bincount(place, gap[w, k]) for k in range(len(languages))], axis=1) / len(at)
            slow[used] += grad ** 2
            weights[used] -= 0.3 * grad / np.sqrt(slow[used])
            grad = _transition_gaps(emit, p, y, at, transitions) / len(at)
            slow_t += grad ** 2
            transitions -= 0.1 * grad / np.sqrt(slow_t)
    return LanguageModel(languages, lexicon, weights, transitions)


def _transition_gaps(emit, p, y, at, transitions) -> np.ndarray:
    """Expected minus observed transitions inside the texts.

    A neighbouring pair's joint distribution follows from the forward sums
    before it and the marginals after it.
    """
    labels = emit.shape[1]
    inner = np.ones(len(y), bool)
    inner[at[:-1][at[:-1] < len(y)]] = False
    step = np.exp(transitions - transitions.max())
    ahead = np.empty_like(emit)
    now = np.full((len(at) - 1, labels), 1 / labels)
    size = np.diff(at)
    for t in range(int(size.max(initial=0))):
        on = np.flatnonzero(size > t)
        now[on] = _unit((now[on] @ step) * emit[at[on] + t])
        ahead[at[on] + t] = now[on]
    second = np.flatnonzero(inner)
    came = ahead[second - 1][:, :, None] * step
    joint = came / came.sum(axis=1, keepdims=True) * p[second][:, None, :]
    seen = np.bincount(y[second - 1] * labels + y[second], minlength=labels * labels).reshape(labels, labels)
    return joint.sum(axis=0) - seen


def word_languages(texts: Texts, words: Words, model: LanguageModel) -> np.ndarray:
    """The probability of each language for each word."""
    _, one, same = np.unique(words.hashes, return_index=True, return_inverse=True)
    word, feature = _features(texts, words, one, model.lexicon)
    return _marginals(_emissions(word, feature, len(one), model.weights)[same], words.at, model.transitions)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score, shares)`` for every row of ``docs(doc_id, text)``.

    ``shares`` holds each language's expected share of the words that have a
    letter, ``lang_pred`` the language with the largest (ties go to the first
    by name) and ``score`` that share. A text that is null or has no letter is
    ``und`` with score 0, as is every text when no language was learnt.
    """
    known = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(batches):
        model = LanguageModel(*known.value)
        names = np.array([*model.languages, UNKNOWN])
        for batch in slices(batches):
            texts = folded(batch.column("text"))
            words = words_of(texts)
            share = np.zeros((len(batch), len(model.languages)))
            on = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            if on.any():
                p = word_languages(texts, words, model)
                letter = np.append(0, np.cumsum((texts.data >= 97) & (texts.data <= 122) | (texts.data >= 128)))
                p *= (letter[words.ends] > letter[words.starts])[:, None]
                total = np.vstack([np.zeros(p.shape[1]), np.cumsum(p, axis=0)])
                share = total[words.at[1:]] - total[words.at[:-1]]
                share /= np.maximum(share.sum(axis=1, keepdims=True), 1e-9)
            best = np.where(on, share.argmax(axis=1) if model.languages else 0, len(names) - 1)
            score = np.where(on, share.max(axis=1, initial=0), 0).clip(0, 1)
            shares = pa.FixedSizeListArray.from_arrays(pa.array(share.ravel()), share.shape[1]).cast(
                pa.list_(pa.float64())) if model.languages else pa.array([[]] * len(batch), pa.list_(pa.float64()))
            yield pa.record_batch([batch.column("doc_id"), pa.array(names[best].tolist(), pa.string()), pa.array(score),
                                   shares], names=["doc_id", "lang_pred", "score", "shares"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col("doc_id").cast("long"), "text", has_letter.alias("has_letter")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, shares array<double>")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark, base_dir: str) -> DataFrame:
    """The language of all documents; one in four, by a checksum of its id, is held out from learning."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = train_languages(docs.where(~_held_out()))
    return predict_languages(docs, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")
