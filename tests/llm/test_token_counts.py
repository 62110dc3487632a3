"""Token counts against the tokenizer library itself."""

import os
import random

import pytest

from keyspan.llm.token_counts import document_tokens, token_counts, whole_text_tokenizer

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def plain_count():
    tokenizer = whole_text_tokenizer(open(VOCABULARY, encoding="utf-8").read())
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_counts_equal_the_library(spark, plain_count):
    """Texts put together at random from pieces that tokenizers treat in special ways."""
    parts = ["the", "Don't", "'s", "'", "'ll", ",", "...", "12", "3.5", "é", "é", "İ", " ", " ", "\x0b", "\x1c", "\x85",
             " ", "\n", "\t", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>", "<", "̸", "=", "漢字", "\U0001f600", "١", "x",
             "STRAßE", "Σ", "_", "--", "\x00", "‍", "a" * 300]
    rng = random.Random(5)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(3000)]
    texts += [None, "", " \n", "word " * 5000, "x" * 100_000, "é" * 50_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts(rows, VOCABULARY).collect()}
    wrong = [t for i, t in enumerate(texts) if got[i] != (len((t or "").encode()), plain_count(t))]
    assert len(got) == len(texts) and not wrong, wrong[:3]


def test_odd_tables(odd_docs, no_docs, plain_count):
    clashing = odd_docs.withColumn("id", odd_docs.score).withColumn("n_tokens", odd_docs.score).withColumn("a.b", odd_docs.text)
    got = sorted((str(r["doc_id"]), r["n_tokens"]) for r in token_counts(clashing, VOCABULARY).collect())
    assert got == sorted((str(r["doc_id"]), plain_count(r["text"])) for r in odd_docs.collect())
    assert token_counts(no_docs, VOCABULARY).count() == 0
    assert token_counts(clashing, VOCABULARY, id_column="a.b").columns == ["a.b", "n_bytes", "n_tokens"]


def test_other_tokenizers_are_refused(odd_docs):
    with pytest.raises(ValueError, match="white space"):
        token_counts(odd_docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_all_documents(spark, data_dir, plain_count):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    rows = document_tokens(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == len(docs)
    for r in rows:
        n = plain_count(docs[r["doc_id"]])
        assert tuple(r)[1:] == (len((docs[r["doc_id"]] or "").encode()), n, n > 2048)
