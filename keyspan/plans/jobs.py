"""The four jobs as batch runs that write their outputs.

Each run reads the landed logs with explicit schemas, sets aside the records
it cannot read (with a reason) and writes its tables as Parquet to new folders
under ``out_dir``. They are what a scheduled batch job calls; the streaming
versions live in ``keyspan.streaming.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyspan.operators.tables import latest_per_key
from keyspan.plans import balances, colours, enrichment, words
from keyspan.plans.erasure import run_erasure
from keyspan.session import materialize, prepare, run_dir
from keyspan.sources.logs import (BANK_TRANSACTIONS, COLOUR_VOTES, LOG_SCHEMA, TEXT_LINES, USER_PROFILES,
                                  USER_PURCHASES, read_log)


def run_word_count(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Word counts keyed by word, and the null lines set aside."""
    prepare(spark)
    lines = read_log(spark, base_dir, TEXT_LINES)
    out = {"bad_records": f"{out_dir}/bad_records", "word_counts": f"{out_dir}/word_counts"}
    words.bad_lines(lines).write.parquet(out["bad_records"])
    words.count_words(words.line_tokens(lines)).write.parquet(out["word_counts"])
    return out


def run_favourite_colour(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Error votes set aside; valid votes written re-keyed by user to an
    intermediate log, read back as the user table; colour counts written."""
    prepare(spark)
    votes = read_log(spark, base_dir, COLOUR_VOTES)
    out = {"quarantine": f"{out_dir}/quarantine", "user_colours": f"{out_dir}/user_colours",
           "colour_counts": f"{out_dir}/colour_counts"}
    colours.vote_quarantine(votes).write.parquet(out["quarantine"])
    (colours.valid_votes(votes)
     .select("seq", F.col("user").alias("key"), F.col("colour").alias("value"), F.lit(None).cast("timestamp").alias("log_time"))
     .write.parquet(out["user_colours"]))
    log = spark.read.schema(LOG_SCHEMA).parquet(out["user_colours"])
    table = latest_per_key(log, ["key"], "seq", ["value", "seq"])
    current = table.groupBy(F.col("value").alias("colour")).agg(F.count(F.lit(1)).alias("users"))
    named = log.select(F.col("value").alias("colour")).distinct()
    counts = named.join(current, "colour", "left").select(
        "colour", F.coalesce("users", F.lit(0)).cast("long").alias("users"))
    counts.write.parquet(out["colour_counts"])
    return out


def run_colour_aggregates(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Error votes set aside; user counts and both length totals per colour, each written to a table of its own."""
    prepare(spark)
    votes = read_log(spark, base_dir, COLOUR_VOTES)
    out = {n: f"{out_dir}/{n}" for n in ("quarantine", "users", "length_aggregate", "length_reduce")}
    colours.vote_quarantine(votes).write.parquet(out["quarantine"])
    tallies = materialize(colours.colour_tallies(colours.valid_votes(votes)))
    for name in ("users", "length_aggregate", "length_reduce"):
        tallies.select("colour", name).write.parquet(out[name])
    return out


def run_bank_balance(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Bad transactions set aside; the balance table and its JSON records (key, value) written.

    The log is decoded once, into a written copy that both outputs read; it keeps
    the text only of values that are set aside.
    """
    prepare(spark)
    dec = balances.decoded(read_log(spark, base_dir, BANK_TRANSACTIONS))
    dec = materialize(dec.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))))
    out = {"quarantine": f"{out_dir}/quarantine", "table": f"{out_dir}/table", "balances": f"{out_dir}/balances"}
    balances.rejected(dec).write.parquet(out["quarantine"])
    balances.balances(balances.accepted(dec).filter(F.col("key").isNotNull())).write.parquet(out["table"])
    balances.balance_records(spark.read.parquet(out["table"])).write.parquet(out["balances"])
    return out


def run_enrichment(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Both enrichment outputs, each keyed by user."""
    prepare(spark)
    purchases = read_log(spark, base_dir, USER_PURCHASES)
    profiles = read_log(spark, base_dir, USER_PROFILES)
    both = purchases.select("seq").unionByName(profiles.select("seq"))
    looked = enrichment.profiles_as_of(purchases, profiles, enrichment.ordered.plan_buckets(both, "seq"))
    outputs = materialize(enrichment.enrichment_outputs(looked))
    out = {"inner": f"{out_dir}/enriched_inner", "left": f"{out_dir}/enriched_left"}
    for name in ("inner", "left"):
        (outputs.filter(F.col("output") == name).select("seq", "key", "value")
         .write.parquet(out[name]))
    return out


def run_tier_revenue(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Daily revenue by membership tier, and the purchases without a readable price set aside."""
    prepare(spark)
    purchases = read_log(spark, base_dir, USER_PURCHASES)
    profiles = read_log(spark, base_dir, USER_PROFILES)
    both = purchases.select("seq").unionByName(profiles.select("seq"))
    out = {"quarantine": f"{out_dir}/quarantine", "revenue": f"{out_dir}/revenue"}
    enrichment.purchase_quarantine(purchases).write.parquet(out["quarantine"])
    looked = enrichment.profiles_as_of(purchases, profiles, enrichment.ordered.plan_buckets(both, "seq"))
    enrichment.tier_revenue(looked).write.parquet(out["revenue"])
    return out


# --- the jobs run into a new folder under the shared one, returning what they wrote ---

def word_count_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(run_word_count(spark, base_dir, run_dir(spark, "word-count"))["word_counts"])


def colour_count_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(run_favourite_colour(spark, base_dir, run_dir(spark, "colours"))["colour_counts"])


def colour_aggregate_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three tables, side by side."""
    out = run_colour_aggregates(spark, base_dir, run_dir(spark, "colour-aggregates"))
    users, total, reduced = (spark.read.parquet(out[n]) for n in ("users", "length_aggregate", "length_reduce"))
    return users.join(total, "colour").join(reduced, "colour")


def balance_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(run_bank_balance(spark, base_dir, run_dir(spark, "balances"))["table"])


def enriched_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both outputs, told apart by the column ``output``."""
    out = run_enrichment(spark, base_dir, run_dir(spark, "enrichment"))
    inner, left = (spark.read.parquet(out[n]).select("seq", F.lit(n).alias("output"), "key", "value")
                   for n in ("inner", "left"))
    return inner.unionByName(left)


def tier_revenue_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(run_tier_revenue(spark, base_dir, run_dir(spark, "tier-revenue"))["revenue"])


JOBS = {
    "word_count": run_word_count,
    "favourite_colour": run_favourite_colour,
    "colour_aggregates": run_colour_aggregates,
    "bank_balance": run_bank_balance,
    "enrichment": run_enrichment,
    "tier_revenue": run_tier_revenue,
    "erasure": run_erasure,
}
