from collections import Counter

from pyspark.sql import functions as F

from keyspan.functions.text import words
from keyspan.operators.merge import merge_additive
from keyspan.plans import words as W


def tokens_of(spark, line):
    return spark.createDataFrame([(line,)], "v string").select(words(F.col("v")).alias("w")).first()["w"]


def test_tokenizer_edge_cases(spark):
    cases = {
        "": [""],
        "!!!": [],
        " a": ["", "a"],
        "a b.": ["a", "b"],
        "don't": ["don", "t"],
        "Café x_1": ["caf", "x_1"],
        "¿Qué?": ["", "qu"],
        "tab\tsep  double\r\n": ["tab", "sep", "double"],
        "ONE,two;;THREE": ["one", "two", "three"],
    }
    for line, expected in cases.items():
        assert tokens_of(spark, line) == expected, line
    assert tokens_of(spark, None) is None


def test_golden_changelog(log):
    lines = log([(0, None, "testing Kafka Stream"), (1, None, "kafka kafka KAFKA")])
    rows = [tuple(r) for r in W.word_count_changes(lines).orderBy("seq", "pos").collect()]
    assert rows == [(0, 0, "testing", 1), (0, 1, "kafka", 1), (0, 2, "stream", 1),
                    (1, 0, "kafka", 2), (1, 1, "kafka", 3), (1, 2, "kafka", 4)]
    snap = {r["word"]: r["count"] for r in W.count_words(W.line_tokens(lines)).collect()}
    assert snap == {"testing": 1, "kafka": 4, "stream": 1}


def _brute_counts(lines):
    import re
    c = Counter()
    for v in lines:
        if v is None:
            continue
        low = v.lower()
        if re.search(r"[^A-Za-z0-9_]", low) is None:
            parts = [low]
        else:
            parts = re.split(r"[^A-Za-z0-9_]+", low)
            while parts and parts[-1] == "":
                parts.pop()
        c.update(parts)
    return c


def test_counts_match_brute_force_and_laws(log):
    # Odd lines made up for the test: nulls, repeats, delimiters only, empty.
    texts = ["The cat, the DOG", None, "", "...", " lead", "the the", "The cat, the DOG", "naïve über x_y 42", "end."]
    lines = log([(i, None, t) for i, t in enumerate(texts)])
    got = {r["word"]: r["count"] for r in W.count_words(W.line_tokens(lines)).collect()}
    assert got == dict(_brute_counts(texts))
    upper = log([(i, None, None if t is None else t.upper()) for i, t in enumerate(texts)])
    assert {r["word"]: r["count"] for r in W.count_words(W.line_tokens(upper)).collect()} == got
    bad = W.bad_lines(lines).collect()
    assert [(r["seq"], r["reason"]) for r in bad] == [(1, "null_value")]


def test_changelog_is_the_same_for_any_range_split(spark, data_dir):
    lines = W.read_log(spark, f"{data_dir}/sf0.001", "text_lines")
    one = W.word_count_changes(lines)
    many = W.word_count_changes(lines, rows_per_bucket=7)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    last = many.groupBy("word").agg(F.max_by("count", F.struct("seq", "pos")).alias("count"))
    assert last.exceptAll(W.count_words(W.line_tokens(lines))).count() == 0


def test_top_k_ties_and_hourly(log):
    lines = log([(0, None, "b a"), (1, None, "a b c"), (2, None, "")])
    top = [tuple(r) for r in W.top_words(W.count_words(W.line_tokens(lines)), 2).collect()]
    assert top == [(1, "a", 2), (2, "b", 2)]
    hourly = W.hourly_counts(lines)
    assert hourly.agg(F.sum("count")).first()[0] == 6


def test_sketches_meet_their_bounds(spark, data_dir):
    lines = W.read_log(spark, f"{data_dir}/sf0.01", "text_lines")
    toks = W.line_tokens(lines)
    exact = {r["word"]: r["count"] for r in W.count_words(toks).collect()}
    n = sum(exact.values())
    est = W.distinct_words_estimate(toks).first()[0]
    assert abs(est - len(exact)) <= 0.05 * len(exact)
    hh = {r["word"]: r["est_count"] for r in W.heavy_hitters(toks).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in hh
            assert abs(hh[w] - c) <= 0.1 * c
        if c < 0.0009 * n:
            assert w not in hh


def test_count_records_round_trip(spark, log):
    lines = log([(0, None, "héllo héllo"), (1, None, ""), (2, None, "x")])
    counts = W.count_words(W.line_tokens(lines))
    recs = W.encode_count_records(counts, "word", "count")
    by_key = {bytes(r["key"]): bytes(r["value"]) for r in recs.collect()}
    assert by_key[b""] == (1).to_bytes(8, "big")
    assert by_key[b"h"] == (2).to_bytes(8, "big")
    back = W.decode_count_records(recs, "word", "count")
    assert back.exceptAll(counts).count() == 0 and counts.exceptAll(back).count() == 0


def test_upsert_merge_is_idempotent_for_any_split(spark, data_dir):
    from keyspan.operators.merge import StoredTable
    from keyspan.session import run_dir
    lines = W.read_log(spark, f"{data_dir}/sf0.001", "text_lines")
    full = W.count_words(W.line_tokens(lines))
    seqs = sorted(r["seq"] for r in lines.select("seq").collect())
    for split in (seqs[0], seqs[len(seqs) // 3], seqs[-1] + 1):
        table = StoredTable(spark, run_dir(spark, "test-word-table"))
        W.merge_word_counts(table, lines.filter(F.col("seq") < split))
        W.merge_word_counts(table, lines.filter(F.col("seq") >= split))
        W.merge_word_counts(table, lines.filter(F.col("seq") >= split))
        got = table.read()
        assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_count_codec_is_signed_and_exact(spark):
    from keyspan.sources.codecs import bytes_to_long, long_to_bytes
    vals = [0, 1, -1, 2**31, -(2**63), 2**63 - 1, 123456789012]
    df = spark.createDataFrame([(v,) for v in vals], "n long")
    rows = df.select("n", long_to_bytes(F.col("n")).alias("b")).select("n", "b", bytes_to_long(F.col("b")).alias("back")).collect()
    for r in rows:
        assert bytes(r["b"]) == r["n"].to_bytes(8, "big", signed=True)
        assert r["back"] == r["n"]


def test_stored_counts_take_batches_in_any_order_and_survive_stopped_merges(spark, data_dir):
    from keyspan.operators.merge import StoredTable
    from keyspan.session import run_dir
    lines = W.read_log(spark, f"{data_dir}/sf0.001", "text_lines")
    table = StoredTable(spark, run_dir(spark, "test-word-table"))
    W.merge_word_counts(table, lines.filter("seq % 3 = 1"))
    # A merge that stopped before its commit leaves data behind, which counts for nothing.
    W.count_words(W.line_tokens(lines)).write.parquet(f"{table.path}/stopped/table")
    W.merge_word_counts(table, lines.filter("seq % 3 <> 2"))
    W.merge_word_counts(table, lines)
    got, full = table.read(), W.count_words(W.line_tokens(lines))
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_merges_that_overlap_in_time_both_count(spark, data_dir):
    from keyspan.operators.merge import StoredTable
    from keyspan.session import run_dir
    lines = W.read_log(spark, f"{data_dir}/odd", "text_lines")
    table = StoredTable(spark, run_dir(spark, "test-word-table"))
    W.merge_word_counts(table, lines.filter("seq % 3 = 0"))
    other = iter([lines.filter("seq % 3 = 1")])

    def merged(stored, fresh):
        for batch in other:  # another merge begins and ends while this one is at work
            W.merge_word_counts(table, batch)
        return merge_additive(stored, W.count_words(W.line_tokens(fresh)), ["word"], ["count"])

    table.merge(lines.filter("seq % 3 = 2"), merged)
    got, full = table.read(), W.count_words(W.line_tokens(lines))
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
