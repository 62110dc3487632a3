"""Counts the tokens of whole texts without encoding them.

A byte-pair tokenizer cuts a text into pre-tokens and encodes each on its own,
so a text's token count is the sum of its pre-tokens' counts. Most pre-tokens
of a corpus are few in kind. Their token counts are learned once and sent to
all tasks as a compact hash table; the others are encoded where they occur and
remembered by the worker that met them. No pre-token is ever shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyspan.llm.words import Texts, plain, slices, span_hashes

FREQUENT_BITS = 17   # slots of the table sent to all tasks
CACHE_BITS = 20      # slots of each worker's own table
SAMPLED_TASKS = 16   # partitions that the frequent pre-tokens are learned from,
SAMPLED_BYTES = 2 << 20  # and about how much text of each

# Kinds of bytes. A piece ends where white space follows, and between the kinds
# that no pre-token spans. The apostrophe may start a contraction, and special
# tokens are written with <, | and >, so these stay with the letters after them.
_OTHER, _SPACE, _LETTER, _DIGIT, _MARK, _APOSTROPHE = range(6)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[[c for c in range(33, 127) if chr(c) not in "<|>"]] = _MARK
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_KIND[[c for c in range(128) if chr(c).isalpha()]] = _LETTER
_KIND[48:58] = _DIGIT
_KIND[ord("'")] = _APOSTROPHE
_BORDER = np.zeros((6, 6), bool)
_BORDER[_SPACE, :] = _BORDER[:, _SPACE] = True
for _a, _b in ((_LETTER, _DIGIT), (_LETTER, _MARK), (_DIGIT, _MARK), (_DIGIT, _APOSTROPHE)):
    _BORDER[_a, _b] = _BORDER[_b, _a] = True
_BORDER[_LETTER, _APOSTROPHE] = _BORDER[_DIGIT, _DIGIT] = True


class Lengths:
    """Token counts by 64-bit hash; a slot holds one entry, so a newer one may displace an older."""

    def __init__(self, bits: int):
        self.mask = np.uint64((1 << bits) - 1)
        # An empty slot holds a hash that belongs elsewhere.
        self.hashes = np.arange(1 << bits, dtype=np.uint64) ^ np.uint64(1)
        self.tokens = np.zeros(1 << bits, np.int32)

    def put(self, hashes: np.ndarray, tokens: np.ndarray) -> None:
        """Keep the first of several entries that fall into one slot."""
        slots, first = np.unique(hashes & self.mask, return_index=True)
        self.hashes[slots], self.tokens[slots] = hashes[first], tokens[first]

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Token counts, -1 where unknown."""
        slots = (hashes & self.mask).astype(np.int64)
        return np.where(self.hashes[slots] == hashes, self.tokens[slots], -1)


class Counter:
    """A tokenizer's definition with the frequent lengths; a worker adds its cache and keeps both for later tasks."""

    def __init__(self, definition: str, frequent: Lengths):
        self.definition = definition
        self.frequent = frequent
        self.tokenizer = self.cache = None

    def encoded(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if self.tokenizer is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
            self.tokenizer = whole_text_tokenizer(self.definition)
        raw = data.tobytes()
        texts = [raw[s:e].decode("utf-8", "replace") for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]
        return np.array([len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)], np.int32)

    def tokens(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hash and the token count of each piece ``data[start:end]``."""
        hashes = span_hashes(data, starts, ends)
        tokens = self.frequent.get(hashes)
        missed = np.flatnonzero(tokens < 0)
        if len(missed):
            if self.cache is None:
                self.cache = Lengths(CACHE_BITS)
            kinds, first, which = np.unique(hashes[missed], return_index=True, return_inverse=True)
            known = self.cache.get(kinds)
            new = np.flatnonzero(known < 0)
            if len(new):
                at = missed[first[new]]
                known[new] = self.encoded(data, starts[at], ends[at])
                self.cache.put(kinds[new], known[new])
            tokens[missed] = known[which]
        return hashes, tokens


def pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each pre-token, or of a few in a row where their border is not plain from two bytes."""
    data, at = texts
    kind = _KIND[data]
    border = np.ones(len(data) + 1, bool)
    border[1:-1] = _BORDER[kind[:-1], kind[1:]]
    border[at] = True
    edges = np.flatnonzero(border)
    starts, ends = edges[:-1], edges[1:]
    word = kind[starts] != _SPACE
    return starts[word], ends[word]


def whole_text_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON ``definition``, set to encode texts in full."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _check(definition: str) -> None:
    """Refuse tokenizers whose pre-tokens span the borders that ``pieces`` cuts at."""
    tokenizer = whole_text_tokenizer(definition)
    probe = "Some words, 12 of them (it's so);\n\tandé more-- a1b2 x.y"
    data = np.frombuffer(probe.encode(), np.uint8)
    parts = [bytes(data[s:e]).decode() for s, e in zip(*pieces(Texts(data, np.array([0, len(data)]))), strict=True)]
    ids = [i for p in parts for i in tokenizer.encode(p, add_special_tokens=False).ids]
    if ids != tokenizer.encode(probe, add_special_tokens=False).ids:
        raise ValueError("the tokenizer's pre-tokens keep white space or span letters and punctuation")


def frequent_lengths(docs: DataFrame, definition: str, text: str = "text") -> Lengths:
    """Token counts of the most frequent pre-tokens in about ``SAMPLED_BYTES`` from each of ``SAMPLED_TASKS`` partitions.

    They only save work: a pre-token that is missing here is encoded where it occurs.
    """
    most = 1 << (FREQUENT_BITS - 2)
    texts = docs.select(F.col(f"`{text}`").alias("text"))
    step = -(-texts.rdd.getNumPartitions() // SAMPLED_TASKS) or 1
    known = docs.sparkSession.sparkContext.broadcast(Counter(definition, Lengths(1)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if TaskContext.get().partitionId() % step:
            return
        hashes, tokens, read = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)], 0
        for batch in slices(batches):
            part = plain(batch.column("text"))
            for all_, found in zip((hashes, tokens), known.value.tokens(part.data, *pieces(part)), strict=True):
                all_.append(found)
            read += len(part.data)
            if read >= SAMPLED_BYTES:
                break
        kinds, first, times = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
        top = np.argsort(-times, kind="stable")[:most]
        yield pa.record_batch([pa.array(kinds[top].view(np.int64)), pa.array(times[top]),
                               pa.array(np.concatenate(tokens)[first[top]])], names=["hash", "times", "tokens"])

    found = texts.mapInArrow(count, "hash long, times long, tokens int").toArrow()
    known.destroy()
    hashes, times, tokens = (found.column(c).to_numpy() for c in ("hash", "times", "tokens"))
    kinds, first, which = np.unique(hashes.astype(np.int64).view(np.uint64), return_index=True, return_inverse=True)
    order = np.argsort(-np.bincount(which, times, minlength=len(kinds)), kind="stable")[:2 * most]
    frequent = Lengths(FREQUENT_BITS)
    frequent.put(kinds[order], tokens[first[order]])
    return frequent


def token_counts(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id_column, n_bytes, n_tokens)`` of every row of ``docs``: UTF-8 bytes and tokens of the whole text.

    ``tokenizer_path`` is a ``tokenizers`` JSON file, read on the driver, whose
    pre-tokens drop white space and end between letters, digits and
    punctuation; others are refused. No special tokens are added; those written
    in a text count as the tokenizer reads them.

    A null or empty text has 0 of both. Rows are neither merged nor dropped,
    whatever their id, and an empty table gives an empty result. Other columns
    are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    _check(definition)
    known = docs.sparkSession.sparkContext.broadcast(Counter(definition, frequent_lengths(docs, definition, text)))
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            part = plain(batch.column("text"))
            starts, ends = pieces(part)
            total = np.append(0, np.cumsum(known.value.tokens(part.data, starts, ends)[1], dtype=np.int64))
            yield pa.record_batch([batch.column("id"), pa.array(np.diff(part.at)),
                                   pa.array(np.diff(total[np.searchsorted(starts, part.at)]))],
                                  names=["id", "n_bytes", "n_tokens"])

    schema = rows.select("id", F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_tokens")).schema
    return rows.mapInArrow(count, schema).withColumnRenamed("id", id_column)


TOKEN_LIMIT = 2048


def document_tokens(spark, base_dir: str) -> DataFrame:
    """Bytes and tokens of all documents, and whether a text exceeds ``TOKEN_LIMIT`` tokens.

    The vocabulary file lies in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    counts = token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
