"""Purchase enrichment: looking purchases up in the user-profile table.

The user log is a table log (upserts, null-value deletes). A purchase sees
the table as it stood when the purchase arrived: the profile record of the
same key with the greatest ``seq`` below the purchase's ``seq``; the profile
is live when that record has a value. Later profile changes never revise an
earlier output.

In batch this is an as-of lookup: both logs share one arrival order, so the
two logs are merged per key and each purchase takes the last profile record
before it (range-split per key, so a hot guest user does not become one
task). The same profiles are also offered as the final table for a plain
lookup join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyspan.functions.profiles import profile_field
from keyspan.functions.purchases import purchase_cents, purchase_problem
from keyspan.operators import ordered
from keyspan.operators.lookup import lookup_join
from keyspan.operators.tables import latest_per_key
from keyspan.session import materialize, prepare, written
from keyspan.sources.logs import USER_PROFILES, USER_PURCHASES, read_log

INNER = "inner"
LEFT = "left"


# --- output formats ---------------------------------------------------------

def inner_text(purchase: Column, profile: Column) -> Column:
    """``Purchase=<p> , UserInfo=[<u>]`` (a space before the comma)."""
    return F.concat(F.lit("Purchase="), purchase, F.lit(" , UserInfo=["), profile, F.lit("]"))


def left_text(purchase: Column, profile: Column, live: Column) -> Column:
    """``Purchase=<p>,UserInfo=[<u>]``, or ``Purchase=<p>,UserInfo=null`` on a miss."""
    return F.when(live, F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo=["), profile, F.lit("]"))) \
        .otherwise(F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo=null")))


# --- building blocks ----------------------------------------------------------

def purchases_once(purchases: DataFrame) -> DataFrame:
    """Purchases a lookup can use (key and value present), one row per ``seq``.

    Re-delivered copies repeat the whole record, so collapsing identical rows
    leaves one row per log position.
    """
    return (purchases.filter(F.col("key").isNotNull() & F.col("value").isNotNull())
            .select("seq", "key", "value", "log_time").distinct())


def profiles_as_of(purchases: DataFrame, profiles: DataFrame,
                   buckets: ordered.RangeBuckets) -> DataFrame:
    """Each purchase with the profile live for its key when it arrived.

    Returns ``seq, key, value, log_time, live, profile``. Purchase copies
    (same ``seq``) are collapsed after the lookup, inside the partitioning
    the lookup already made, so they cost no extra shuffle.
    """
    p = (purchases.filter(F.col("key").isNotNull() & F.col("value").isNotNull())
         .select("seq", "key", "value", "log_time", F.lit(None).cast("struct<v:string>").alias("_prof")))
    u = (profiles.filter(F.col("key").isNotNull())
         .select("seq", "key", F.lit(None).cast("string").alias("value"),
                 F.lit(None).cast("timestamp").alias("log_time"),
                 F.struct(F.col("value").alias("v")).alias("_prof")))
    seen = ordered.carry_forward(p.unionByName(u), buckets, ["key"], ["seq"], "_prof", "_seen")
    # Copies repeat the whole purchase (and see the same profile): one group
    # per (key, range, seq) keeps one of them without a new shuffle.
    out = (seen.filter(F.col("_prof").isNull())
           .groupBy("key", ordered.BUCKET, "seq")
           .agg(F.max("value").alias("value"), F.max("log_time").alias("log_time"), F.max("_seen").alias("_seen")))
    return out.select("seq", "key", "value", "log_time",
                      F.coalesce(F.col("_seen.v").isNotNull(), F.lit(False)).alias("live"),
                      F.col("_seen.v").alias("profile"))


def final_profiles(profiles: DataFrame) -> DataFrame:
    """The user table after the whole log: ``key, value, seq`` per live key."""
    return latest_per_key(profiles, ["key"], "seq", ["value", "seq"], drop_deleted="value")


def enrichment_outputs(looked_up: DataFrame) -> DataFrame:
    """Both outputs of the job: ``seq, output, key, value``.

    One pass over the lookup result emits the inner row (when the profile is
    live) and the left row of each purchase.
    """
    inner = F.when(F.col("live"), F.struct(F.lit(INNER).alias("output"),
                                            inner_text(F.col("value"), F.col("profile")).alias("value")))
    left = F.struct(F.lit(LEFT).alias("output"),
                    left_text(F.col("value"), F.col("profile"), F.col("live")).alias("value"))
    rows = looked_up.select("seq", "key", F.explode(F.filter(F.array(inner, left), lambda r: r.isNotNull())).alias("r"))
    return rows.select("seq", F.col("r.output").alias("output"), "key", F.col("r.value").alias("value"))


def enrich_latest(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Purchases joined to the final user table (whatever it was at purchase time).

    The table is written before the join: adaptive execution then broadcasts
    it when its real size is small, and otherwise sort-merges and can split a
    hot key's partition, which it cannot do right above an aggregate.
    """
    table = materialize(final_profiles(profiles))
    j = lookup_join(purchases_once(purchases), table, F.col("key"), lambda _, profile: profile, "left", "profile")
    live = F.col("profile").isNotNull()
    return j.select("seq", "key", live.alias("matched"), left_text(F.col("value"), F.col("profile"), live).alias("value"))


def repaired_purchases(purchases: DataFrame, profiles: DataFrame, buckets: ordered.RangeBuckets) -> DataFrame:
    """Purchases that found no live profile, with the first one that their user got afterwards.

    Returns ``seq, key, profile_seq, value``, the value in the form of the left
    output. Purchases whose user never got a profile later are left out.
    """
    p = purchases_once(purchases).select("seq", "key", "value", F.lit(None).cast("struct<seq:bigint,v:string>").alias("_prof"))
    u = (profiles.filter(F.col("key").isNotNull())
         .select("seq", "key", F.lit(None).cast("string").alias("value"), F.struct("seq", F.col("value").alias("v")).alias("_prof")))
    seen = ordered.carry_forward(p.unionByName(u), buckets, ["key"], ["seq"], "_prof", "_seen")
    live = seen.withColumn("_live", F.when(F.col("_prof.v").isNotNull(), F.col("_prof")))
    later = ordered.carry_backward(live, buckets, ["key"], ["seq"], "_live", "_next")
    return (later.filter(F.col("_prof").isNull() & F.col("_seen.v").isNull() & F.col("_next").isNotNull())
            .select("seq", "key", F.col("_next.seq").alias("profile_seq"),
                    left_text(F.col("value"), F.col("_next.v"), F.lit(True)).alias("value")))


def tier_revenue(looked_up: DataFrame) -> DataFrame:
    """``day, tier, purchases, revenue_cents`` of readable purchases, by the tier that each buyer held when buying."""
    priced = looked_up.select(F.to_date("log_time").alias("day"), profile_field(F.col("profile"), "tier").alias("tier"),
                              purchase_cents(F.col("value")).alias("cents"))
    return (priced.filter(F.col("cents").isNotNull()).groupBy("day", "tier")
            .agg(F.count(F.lit(1)).alias("purchases"), F.sum("cents").alias("revenue_cents")))


def purchase_quarantine(purchases: DataFrame) -> DataFrame:
    """Purchases without a readable price: ``seq, key, value, reason``."""
    return (purchases_once(purchases).select("seq", "key", "value", purchase_problem(F.col("value")).alias("reason"))
            .filter(F.col("reason").isNotNull()))


def match_rate_daily(looked_up: DataFrame) -> DataFrame:
    agg = looked_up.groupBy(F.to_date("log_time").alias("day")).agg(
        F.count(F.lit(1)).alias("purchases"), F.count(F.when(F.col("live"), 1)).alias("matched"))
    return agg.select("day", "purchases", "matched",
                      (F.col("matched") / F.col("purchases")).cast("double").alias("match_rate"))


def unmatched_users(looked_up: DataFrame, profiles: DataFrame) -> DataFrame:
    per_key = looked_up.groupBy("key").agg(
        F.count(F.when(~F.col("live"), 1)).alias("misses"), F.count(F.lit(1)).alias("purchases"))
    missed = per_key.filter(F.col("misses") > 0)
    now = final_profiles(profiles).select("key", F.lit(True).alias("_now"))
    return missed.join(now, "key", "left").select(
        "key", "misses", "purchases", F.coalesce("_now", F.lit(False)).alias("has_profile_now"))


def top_purchasers(purchases: DataFrame, k: int = 20) -> DataFrame:
    counts = purchases_once(purchases).groupBy("key").agg(F.count(F.lit(1)).alias("purchases"))
    top = counts.orderBy(F.col("purchases").desc(), F.col("key").asc()).limit(k)
    w = Window.orderBy(F.col("purchases").desc(), F.col("key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "key", "purchases")


# --- queries over a folder of landed logs -----------------------------------

def _logs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, ordered.RangeBuckets]:
    prepare(spark)
    purchases = read_log(spark, base_dir, USER_PURCHASES)
    profiles = read_log(spark, base_dir, USER_PROFILES)
    both = purchases.select("seq").unionByName(profiles.select("seq"))
    return purchases, profiles, ordered.plan_buckets(both, "seq")


def user_purchase_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    purchases, profiles, buckets = _logs(spark, base_dir)
    return enrichment_outputs(profiles_as_of(purchases, profiles, buckets))


def enrich_purchases_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    purchases, profiles, buckets = _logs(spark, base_dir)
    looked = profiles_as_of(purchases, profiles, buckets)
    return looked.filter("live").select("seq", "key", inner_text(F.col("value"), F.col("profile")).alias("value"))


def enrich_purchases_left(spark: SparkSession, base_dir: str) -> DataFrame:
    purchases, profiles, buckets = _logs(spark, base_dir)
    looked = profiles_as_of(purchases, profiles, buckets)
    return looked.select("seq", "key", left_text(F.col("value"), F.col("profile"), F.col("live")).alias("value"))


def enrich_purchases_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return enrich_latest(read_log(spark, base_dir, USER_PURCHASES), read_log(spark, base_dir, USER_PROFILES))


def purchase_match_rate_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    purchases, profiles, buckets = _logs(spark, base_dir)
    return match_rate_daily(profiles_as_of(purchases, profiles, buckets))


def purchase_enrichment_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The purchases to re-issue, written to a log of their own."""
    return written(repaired_purchases(*_logs(spark, base_dir)), "repaired-purchases")


def unmatched_purchase_users(spark: SparkSession, base_dir: str) -> DataFrame:
    purchases, profiles, buckets = _logs(spark, base_dir)
    return unmatched_users(profiles_as_of(purchases, profiles, buckets), profiles)


def top_purchasers_query(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return top_purchasers(read_log(spark, base_dir, USER_PURCHASES))


def purchase_redelivery_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """The purchase log with one row per log position, written to a log of its own."""
    prepare(spark)
    # Copies share every column, so one row per distinct record is one per seq.
    return written(read_log(spark, base_dir, USER_PURCHASES).select("seq", "key", "value", "log_time").distinct(),
                   "purchases-once")


# --- SQL statements of the same results (DuckDB dialect, logs as views) -----

_AS_OF_SQL = """
WITH p AS (SELECT DISTINCT seq, key, value, log_time FROM user_purchases WHERE key IS NOT NULL AND value IS NOT NULL),
m AS (SELECT p.seq, p.key, p.value, p.log_time, u.seq IS NOT NULL AND u.value IS NOT NULL AS live, u.value AS profile
      FROM p ASOF LEFT JOIN user_profiles u ON p.key = u.key AND p.seq > u.seq),
fin AS (SELECT key, value FROM user_profiles WHERE key IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1)
"""

ENRICH_PURCHASES_INNER_SQL = _AS_OF_SQL + """
SELECT seq, key, 'Purchase=' || value || ' , UserInfo=[' || profile || ']' AS value FROM m WHERE live"""

ENRICH_PURCHASES_LEFT_SQL = _AS_OF_SQL + """
SELECT seq, key, CASE WHEN live THEN 'Purchase=' || value || ',UserInfo=[' || profile || ']'
                      ELSE 'Purchase=' || value || ',UserInfo=null' END AS value FROM m"""

USER_PURCHASE_ENRICHMENT_SQL = _AS_OF_SQL + """
SELECT seq, 'inner' AS output, key, 'Purchase=' || value || ' , UserInfo=[' || profile || ']' AS value FROM m WHERE live
UNION ALL
SELECT seq, 'left' AS output, key, CASE WHEN live THEN 'Purchase=' || value || ',UserInfo=[' || profile || ']'
                                       ELSE 'Purchase=' || value || ',UserInfo=null' END FROM m"""

ENRICH_PURCHASES_LATEST_SQL = _AS_OF_SQL + """
SELECT p.seq, p.key, f.value IS NOT NULL AS matched,
       CASE WHEN f.value IS NOT NULL THEN 'Purchase=' || p.value || ',UserInfo=[' || f.value || ']'
            ELSE 'Purchase=' || p.value || ',UserInfo=null' END AS value
FROM p LEFT JOIN fin f ON f.key = p.key"""

PURCHASE_MATCH_RATE_DAILY_SQL = _AS_OF_SQL + """
SELECT CAST(log_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS purchases,
       CAST(count(*) FILTER (WHERE live) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE live) AS DOUBLE) / count(*) AS match_rate
FROM m GROUP BY ALL"""

UNMATCHED_PURCHASE_USERS_SQL = _AS_OF_SQL + """
SELECT m.key, CAST(count(*) FILTER (WHERE NOT live) AS BIGINT) AS misses, CAST(count(*) AS BIGINT) AS purchases,
       coalesce(bool_or(f.value IS NOT NULL), false) AS has_profile_now
FROM m LEFT JOIN fin f ON f.key = m.key GROUP BY m.key HAVING count(*) FILTER (WHERE NOT live) > 0"""

TOP_PURCHASERS_SQL = _AS_OF_SQL + """
, c AS (SELECT key, CAST(count(*) AS BIGINT) AS purchases FROM p GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY purchases DESC, key) AS INTEGER) AS rank, key, purchases
FROM c ORDER BY purchases DESC, key LIMIT 20"""

PURCHASE_REDELIVERY_DEDUPE_SQL = "SELECT DISTINCT seq, key, value, log_time FROM user_purchases"

PURCHASE_ENRICHMENT_REPAIR_SQL = _AS_OF_SQL + """
SELECT m.seq, m.key, u.seq AS profile_seq, 'Purchase=' || m.value || ',UserInfo=[' || u.value || ']' AS value
FROM m ASOF JOIN (SELECT * FROM user_profiles WHERE value IS NOT NULL) u ON m.key = u.key AND m.seq < u.seq
WHERE NOT m.live"""

TIER_REVENUE_DAILY_SQL = _AS_OF_SQL + """
, r AS (SELECT log_time, regexp_extract(value, '(?s)^order-[0-9]+: ([0-9]+) x .+ @ ([0-9]+)\\.([0-9]{2})$', ['q', 'p', 'c']) AS x,
               list_filter(string_split(profile, ';'), lambda f: starts_with(f, 'tier='))[1][6:] AS tier FROM m)
SELECT CAST(log_time AS DATE) AS day, tier, count(*) AS purchases,
       CAST(sum(CAST(x.q AS BIGINT) * CAST(x.p || x.c AS BIGINT)) AS BIGINT) AS revenue_cents
FROM r WHERE x.q <> '' GROUP BY ALL"""
