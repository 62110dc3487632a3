"""Word-count jobs over the text log.

The core job lower-cases each line, splits it into words (see
``keyspan.functions.text``) and counts every word over all lines ever
received. The other jobs here are views of the same count: the per-occurrence
changelog the job emits with output buffering off, the flat-mapped token
stream, hourly counts, a top-k report, sketches, the binary output records
and an incrementally merged stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyspan.functions.text import with_words
from keyspan.operators import ordered
from keyspan.operators.records import flat_map_values
from keyspan.operators.merge import StoredTable, merge_additive
from keyspan.operators.selection import lower_median
from keyspan.session import materialize, prepare, run_dir, written
from keyspan.sources.codecs import decode_count_records, encode_count_records
from keyspan.sources.logs import TEXT_LINES, read_log

NULL_VALUE = "null_value"


# --- building blocks -------------------------------------------------------

def line_tokens(lines: DataFrame) -> DataFrame:
    """One row per word occurrence: ``seq``, ``pos`` (0-based in its line), ``word``.

    Null lines give no rows.
    """
    split = with_words(lines.filter(F.col("value").isNotNull()).select("seq", "value"))
    return flat_map_values(split.select("seq", "words"), F.col("words"), column="word").select("seq", "pos", "word")


def bad_lines(lines: DataFrame) -> DataFrame:
    """Lines the job cannot read (null values), with a reason."""
    return (lines.filter(F.col("value").isNull())
            .select("seq", "key", "value", F.lit(NULL_VALUE).alias("reason")))


def count_words(tokens: DataFrame) -> DataFrame:
    """``word, count`` over all occurrences (partial counts are combined
    before the shuffle, so hot words cost no more than others)."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_changes(lines: DataFrame, rows_per_bucket: int = ordered.ROWS_PER_BUCKET) -> DataFrame:
    """Every intermediate count: one row per occurrence, in ``(seq, pos)`` order.

    ``count`` is the number of occurrences of the word up to and including
    this one. Hot words are spread over ``seq`` ranges (see
    ``keyspan.operators.ordered``).
    """
    buckets = ordered.plan_buckets(lines, "seq", rows_per_bucket=rows_per_bucket)
    res = ordered.running_totals(line_tokens(lines), buckets, ["word"], ["seq", "pos"], {"count": ("count", "*")})
    return res.select("seq", "pos", "word", F.col("count").cast("long").alias("count"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words: count descending, then word in byte order."""
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    # The ranking window sees at most k rows.
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def hourly_counts(lines: DataFrame) -> DataFrame:
    """Counts per UTC hour of record time and word."""
    split = with_words(lines.filter(F.col("value").isNotNull()).select("log_time", "value"))
    toks = (split.select(F.date_trunc("hour", "log_time").alias("window_start"),
                         F.posexplode_outer("words").alias("pos", "word"))
            .filter(F.col("pos").isNotNull()))
    return toks.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count"))


def trending_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words of each day that stand out most against all earlier days:
    ``day, rank, word, count, earlier_count, score``.

    A word trends when its share of the day's words is above its share of all
    earlier ones; ``score`` is the log-likelihood ratio of the two shares. Days are
    UTC days of record time, and the first one has nothing to compare with. The
    running sums see one row per word and day, and the ranking keeps ``k`` words of
    each task before it shuffles.
    """
    split = with_words(lines.filter(F.col("value").isNotNull()).select("log_time", "value"))
    daily = (split.select(F.to_date("log_time").alias("day"), F.explode("words").alias("word")).filter("word <> ''")
             .groupBy("day", "word").agg(F.count(F.lit(1)).alias("count")))
    daily = materialize(daily)
    before = (Window.unboundedPreceding, -1)
    # One row per calendar day, so this order fits one task.
    totals = daily.groupBy("day").agg(F.sum("count").alias("_n")).select(
        "day", "_n", F.sum("_n").over(Window.orderBy("day").rowsBetween(*before)).alias("_m"))
    earlier = F.coalesce(F.sum("count").over(Window.partitionBy("word").orderBy("day").rowsBetween(*before)), F.lit(0))
    words = daily.withColumn("earlier_count", earlier).join(totals.filter("_m > 0"), "day")
    a, b, n, m = (F.col(c) for c in ("count", "earlier_count", "_n", "_m"))
    exact = [c.cast("decimal(19,0)") for c in (a, b, n, m)]

    def part(seen: Column, of: Column) -> Column:
        return seen * F.ln(seen / (of * (a + b).cast("double") / (n + m)))

    score = 2 * (part(a, n) + F.when(b > 0, part(b, m)).otherwise(0.0))
    ranked = words.filter(exact[0] * exact[3] > exact[1] * exact[2]).select("day", "word", "count", "earlier_count", score.alias("score"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("score"), "word"))
    return ranked.withColumn("rank", rank).filter(F.col("rank") <= k).select("day", "rank", "word", "count", "earlier_count", "score")


def distinct_words_estimate(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words (fixed memory)."""
    return tokens.agg(F.approx_count_distinct("word", rsd=rsd).cast("double").alias("distinct_words"))


def heavy_hitters(tokens: DataFrame, share: float = 0.001, slack: float = 0.0001,
                  max_items_tracked: int = 200_000) -> DataFrame:
    """Words making up at least ``share`` of all occurrences, with estimates.

    One pass with a frequent-items sketch of fixed size (``approx_top_k``):
    its count error is a small fraction of the total, far below ``slack``.
    Words are reported when their estimate reaches ``share - slack / 2`` of
    the total, so every word at ``share`` is found and none below
    ``share - slack``.
    """
    k = int(1.0 / max(share - slack, 1e-9)) + 1
    agg = tokens.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(word, {k}, {max_items_tracked})").alias("top"),
    )
    cut = share - slack / 2.0
    return (agg.select("n", F.explode("top").alias("t"))
            .select(F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("est_count"), "n")
            .filter(F.col("est_count") >= F.col("n") * F.lit(cut))
            .select("word", "est_count"))


# --- queries over a folder of landed logs -----------------------------------

def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return count_words(line_tokens(read_log(spark, base_dir, TEXT_LINES)))


def word_count_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return word_count_changes(read_log(spark, base_dir, TEXT_LINES))


def line_tokens_query(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return line_tokens(read_log(spark, base_dir, TEXT_LINES))


def word_count_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_words(word_count(spark, base_dir), 100)


def word_count_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return hourly_counts(read_log(spark, base_dir, TEXT_LINES))


def trending_words_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return trending_words(read_log(spark, base_dir, TEXT_LINES))


def word_distinct_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return distinct_words_estimate(line_tokens(read_log(spark, base_dir, TEXT_LINES)))


def word_heavy_hitters_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return heavy_hitters(line_tokens(read_log(spark, base_dir, TEXT_LINES)))


def word_count_topic_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The word counts as a written log of binary records (UTF-8 word, 8-byte big-endian count)."""
    return written(encode_count_records(word_count(spark, base_dir), "word", "count"), "word-count-records")


def word_count_topic_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """The written log of binary count records, read back typed."""
    return decode_count_records(word_count_topic_export(spark, base_dir), "word", "count")


def merge_word_counts(table: StoredTable, lines: DataFrame) -> None:
    """Merge the counts of new lines into a stored word-count table; lines merged before are skipped."""
    def merged(stored: DataFrame | None, fresh: DataFrame) -> DataFrame:
        delta = count_words(line_tokens(fresh))
        return delta if stored is None else merge_additive(stored, delta, ["word"], ["count"])

    table.merge(lines, merged)


def word_count_upsert_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored counts of the older half of the log, then the newer half merged
    in (twice, the second time as a no-op)."""
    prepare(spark)
    lines = read_log(spark, base_dir, TEXT_LINES)
    split = lower_median(lines, "seq")
    table = StoredTable(spark, run_dir(spark, "word-count-table"))
    merge_word_counts(table, lines.filter(F.col("seq") < F.lit(split)))
    batch = lines.filter(F.col("seq") >= F.lit(split))
    merge_word_counts(table, batch)
    merge_word_counts(table, batch)
    return table.read()


# --- SQL statements of the same results (DuckDB dialect, logs as views) -----

_WORDS_SQL = r"""
WITH l AS (SELECT seq, log_time, lower(value) AS lv FROM text_lines WHERE value IS NOT NULL),
t AS (SELECT seq, log_time, lv, regexp_replace(lv, '[^a-zA-Z0-9_]+$', '') AS tv FROM l),
a AS (SELECT seq, log_time,
             CASE WHEN tv = '' AND lv <> '' THEN []::VARCHAR[]
                  ELSE regexp_split_to_array(tv, '[^a-zA-Z0-9_]+') END AS arr FROM t),
w AS (SELECT seq, log_time, unnest(arr) AS word, CAST(unnest(range(len(arr))) AS INTEGER) AS pos FROM a),
wc AS (SELECT word, CAST(count(*) AS BIGINT) AS count FROM w GROUP BY word)
"""

WORD_COUNT_SQL = _WORDS_SQL + "SELECT word, count FROM wc"

WORD_COUNT_CHANGELOG_SQL = _WORDS_SQL + """
SELECT seq, pos, word,
       CAST(count(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS BIGINT) AS count
FROM w"""

LINE_TOKENS_SQL = _WORDS_SQL + "SELECT seq, pos, word FROM w"

WORD_COUNT_TOP_K_SQL = _WORDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM wc ORDER BY count DESC, word LIMIT 100"""

WORD_COUNT_HOURLY_SQL = _WORDS_SQL + """
SELECT date_trunc('hour', log_time) AS window_start, word, CAST(count(*) AS BIGINT) AS count
FROM w GROUP BY ALL"""

TRENDING_WORDS_DAILY_SQL = _WORDS_SQL + """
, d AS (SELECT CAST(log_time AS DATE) AS day, word, count(*) AS a FROM w WHERE word <> '' GROUP BY ALL),
totals AS (SELECT day, sum(a) AS n, sum(sum(a)) OVER (ORDER BY day) - sum(a) AS m FROM d GROUP BY day),
x AS (SELECT day, word, a, sum(a) OVER (PARTITION BY word ORDER BY day) - a AS b, n, m FROM d JOIN totals USING (day)),
s AS (SELECT day, word, CAST(a AS BIGINT) AS count, CAST(b AS BIGINT) AS earlier_count,
             2 * (a * ln(a / (n * CAST(a + b AS DOUBLE) / (n + m)))
                  + CASE WHEN b > 0 THEN b * ln(b / (m * CAST(a + b AS DOUBLE) / (n + m))) ELSE 0 END) AS score
      FROM x WHERE m > 0 AND a * m > b * n)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, word) AS INTEGER) AS rank, word, count, earlier_count, score
FROM s QUALIFY rank <= 20"""

WORD_COUNT_TOPIC_EXPORT_SQL = _WORDS_SQL + """
SELECT encode(word) AS key, unhex(lpad(printf('%x', count), 16, '0')) AS value FROM wc"""
