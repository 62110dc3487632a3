"""Streaming jobs over the user table while it changes.

The live value of every key is kept in the state store (``LiveTable``), so the
jobs follow the table log record by record and resume where they stopped. The
``*_writers`` and ``*_stream`` functions are used like those of
``keyspan.streaming.jobs``. Results depend on the order of ``seq`` within a
micro-batch and on the order of the micro-batches, not on where they are cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from keyspan.functions.profiles import profile_field
from keyspan.functions.purchases import purchase_cents, purchase_problem
from keyspan.operators.lookup import lookup_join
from keyspan.operators.tables import changes_of, signed_deltas
from keyspan.plans.enrichment import enrichment_outputs
from keyspan.session import prepare, run_dir
from keyspan.sources.logs import USER_PROFILES, USER_PURCHASES, log_path, read_log_stream
from keyspan.streaming.folds import key_shard, retractable_fold_stream_by_key
from keyspan.streaming.jobs import job_shards, sized_partitions
from keyspan.streaming.processors import LiveTable, MemberSpend
from keyspan.streaming.runner import (BATCH_ID, batch_partition_writer, file_sink, read_upserts, run_until_caught_up,
                                      upsert_sink)

# Each group's count is kept in this many parts, so that a group of many users is no single task.
COUNT_PARTS = 16

# Every user's purchases are several reads and writes of state, so a task gets fewer records than in other jobs.
MEMBER_ROWS = 250_000


def with_live_value(records: DataFrame, shards: int) -> DataFrame:
    """``records(seq, key, value, update)``, table updates and others, with the key's live value ``before`` each."""
    return (records.filter(F.col("key").isNotNull()).select("seq", "key", "value", "update", key_shard("key", shards))
            .groupBy("_shard").transformWithStateInPandas(
                LiveTable(), outputStructType=LiveTable.OUTPUT, outputMode="Append", timeMode="None"))


def table_changes_stream(log: DataFrame, shards: int) -> DataFrame:
    """The changelog of a streamed table log, as ``keyspan.operators.tables.table_changes`` gives it for a whole one."""
    return changes_of(with_live_value(log.withColumn("update", F.lit(True)), shards), "key", "seq", "before", "value")


# --- the changelog of the user table ------------------------------------------

def user_profile_changelog_writers(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None,
                                   shards: int | None = None) -> list[DataStreamWriter]:
    """Every insert, update and delete of the user table, appended to ``changes``."""
    log = read_log_stream(spark, source, USER_PROFILES, max_files_per_trigger)
    return [file_sink(table_changes_stream(log, job_shards(spark, work, shards)), f"{work}/changes", f"{work}/ck_changes")]


def user_profile_changelog_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    work = run_dir(spark, "user-changes-stream")
    parts = sized_partitions(spark, base_dir, USER_PROFILES)
    run_until_caught_up(user_profile_changelog_writers(spark, base_dir, work, shards=4 * parts), parts)
    return spark.read.parquet(f"{work}/changes")


# --- live users by segment -----------------------------------------------------

def user_segment_writers(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None,
                         shards: int | None = None) -> list[DataStreamWriter]:
    """How many live users each (tier, city) has, upserted in parts into ``segments``; see ``read_user_segments``.

    A user who moves leaves the old segment and joins the new one; one who is deleted only leaves.
    """
    n = job_shards(spark, work, shards)
    changes = table_changes_stream(read_log_stream(spark, source, USER_PROFILES, max_files_per_trigger), n)
    segment = F.struct(profile_field(F.col("profile"), "tier").alias("tier"), profile_field(F.col("profile"), "city").alias("city"),
                       F.pmod(F.xxhash64("seq"), F.lit(COUNT_PARTS)).alias("part"))
    deltas = signed_deltas(changes, "seq", "old_value", "new_value", "profile").select("seq", "weight", segment.alias("s"))
    counts = retractable_fold_stream_by_key(
        deltas.select("seq", "weight", F.to_json("s").alias("segment"), "s.*"), "segment", ["seq", "weight"],
        lambda: 0, lambda users, _: users + 1, lambda users, _: users - 1, T.LongType(), n, emit_every=False)
    return [upsert_sink(counts, f"{work}/segments", f"{work}/ck_segments", ["tier", "city", "part"], output_mode="append")]


def read_user_segments(spark: SparkSession, work: str) -> DataFrame:
    """``tier, city, users`` of a table kept by ``user_segment_writers``; segments that all users left stay with 0."""
    parts = read_upserts(spark, f"{work}/segments", ["tier", "city", "part"], ["acc"])
    return parts.groupBy("tier", "city").agg(F.sum("acc").alias("users"))


def user_segment_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    work = run_dir(spark, "user-segments-stream")
    parts = sized_partitions(spark, base_dir, USER_PROFILES)
    run_until_caught_up(user_segment_writers(spark, base_dir, work, shards=4 * parts), parts)
    return read_user_segments(spark, work)


# --- purchases looked up in the changing user table -----------------------------

def enrichment_writers(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None,
                       shards: int | None = None) -> list[DataStreamWriter]:
    """Both outputs of the enrichment job, in ``enriched``, each purchase with the profile live at its place in the order.

    One stateful step reads both logs. A profile that arrives in a later
    micro-batch than a purchase never changes that purchase's output.
    """
    purchases = read_log_stream(spark, source, USER_PURCHASES, max_files_per_trigger).filter("value is not null")
    profiles = read_log_stream(spark, source, USER_PROFILES, max_files_per_trigger)
    both = purchases.withColumn("update", F.lit(False)).unionByName(profiles.withColumn("update", F.lit(True)))
    looked = with_live_value(both, job_shards(spark, work, shards)).filter(~F.col("update"))

    def outputs(batch: DataFrame) -> DataFrame:
        found = batch.select("seq", "key", "value", F.col("before").alias("profile")).distinct()
        return enrichment_outputs(found.withColumn("live", F.col("profile").isNotNull()))

    return [looked.writeStream.option("checkpointLocation", f"{work}/ck_enriched")
            .foreachBatch(batch_partition_writer(f"{work}/enriched", outputs))]


def read_enriched(spark: SparkSession, work: str) -> DataFrame:
    """``seq, output, key, value``; a purchase delivered again in a later micro-batch keeps its first output."""
    first = (spark.read.parquet(f"{work}/enriched").groupBy("seq", "output")
             .agg(F.min_by(F.struct("key", "value"), BATCH_ID).alias("r")))
    return first.select("seq", "output", "r.key", "r.value")


def user_purchase_enrichment_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    work = run_dir(spark, "enrichment-stream")
    parts = sized_partitions(spark, base_dir, USER_PROFILES, USER_PURCHASES)
    run_until_caught_up(enrichment_writers(spark, base_dir, work, shards=4 * parts), parts)
    return read_enriched(spark, work)


# --- what current members have spent ------------------------------------------------

def member_spend_writers(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None,
                         shards: int | None = None) -> list[DataStreamWriter]:
    """Members with their purchases since joining, upserted into ``members`` (see ``read_members``); unreadable purchases to
    ``quarantine``.

    Only the order of ``seq`` counts: a profile or purchase that arrives late
    changes the totals as if it had come in its place. A purchase that is
    delivered again counts once.
    """
    purchases = read_log_stream(spark, source, USER_PURCHASES, max_files_per_trigger).filter("value is not null")
    profiles = read_log_stream(spark, source, USER_PROFILES, max_files_per_trigger)
    bad = purchases.select("seq", "key", "value", purchase_problem(F.col("value")).alias("reason")).filter("reason is not null")
    priced = (purchases.select("seq", "key", F.lit(None).cast("string").alias("value"), F.lit(False).alias("update"),
                               purchase_cents(F.col("value")).alias("cents"))
              .filter("key is not null and cents is not null").dropDuplicates(["seq"]))
    changes = profiles.filter("key is not null").select("seq", "key", "value", F.lit(True).alias("update"), F.lit(0).cast("long").alias("cents"))
    spent = (priced.unionByName(changes).select("*", key_shard("key", job_shards(spark, work, shards))).groupBy("_shard")
             .transformWithStateInPandas(MemberSpend(), outputStructType=MemberSpend.OUTPUT, outputMode="Append", timeMode="None"))
    return [upsert_sink(spent, f"{work}/members", f"{work}/ck_members", ["key"], output_mode="append"),
            file_sink(bad.dropDuplicates(["seq"]), f"{work}/quarantine", f"{work}/ck_quarantine")]


def read_members(spark: SparkSession, work: str) -> DataFrame:
    """``key, since_seq, profile, purchases, spent_cents`` of the users who are members now."""
    users = read_upserts(spark, f"{work}/members", ["key"], ["since_seq", "profile", "purchases", "spent_cents"])
    return users.filter("since_seq is not null")


def member_spend_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    work = run_dir(spark, "member-spend-stream")
    parts = sized_partitions(spark, base_dir, USER_PROFILES, USER_PURCHASES, rows_per_partition=MEMBER_ROWS)
    run_until_caught_up(member_spend_writers(spark, base_dir, work, shards=4 * parts), parts)
    return read_members(spark, work)


# --- orders looked up by an id inside the record --------------------------------

def order_enrichment_writers(spark: SparkSession, source: str, tables: str, work: str,
                             max_files_per_trigger: int | None = None) -> list[DataStreamWriter]:
    """Orders with their customer and the customer's nation, appended to ``orders``.

    ``tables`` holds the finished tables ``customer`` and ``nation``. Orders
    whose customer is not found stay, with nulls.
    """
    nations = spark.read.parquet(log_path(tables, "nation")).select(F.col("n_nationkey").alias("key"), F.col("n_name").alias("value"))
    customers = spark.read.parquet(log_path(tables, "customer")).select(
        F.col("c_custkey").alias("key"), F.struct("c_name", "c_mktsegment", "c_nationkey").alias("value"))
    customers = lookup_join(customers.withColumnRenamed("key", "id"), nations, F.col("value.c_nationkey"), lambda customer, nation: F.struct(
        customer.c_name.alias("customer"), customer.c_mktsegment.alias("segment"), nation.alias("nation")), "left")
    reader = spark.readStream.schema(spark.read.parquet(f"{source}/orders*.parquet").schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    orders = reader.parquet(f"{source}/orders*.parquet").select("o_orderkey", "o_custkey", "o_totalprice", F.lit(None).alias("value"))
    found = lookup_join(orders, customers.withColumnRenamed("id", "key"), F.col("o_custkey"), lambda _, customer: customer, "left")
    return [file_sink(found.select("o_orderkey", "o_custkey", "o_totalprice", F.col("value").isNotNull().alias("known_customer"),
                                   "value.customer", "value.segment", "value.nation"), f"{work}/orders", f"{work}/ck_orders")]


def order_enrichment_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    work = run_dir(spark, "orders-stream")
    run_until_caught_up(order_enrichment_writers(spark, base_dir, base_dir, work))
    return spark.read.parquet(f"{work}/orders")


# --- SQL statements of the same results (DuckDB dialect, logs as views) ----------

USER_SEGMENT_COUNTS_SQL = """
WITH s AS (SELECT seq, key, value IS NOT NULL AS live,
                  list_filter(string_split(value, ';'), lambda f: starts_with(f, 'tier='))[1][6:] AS tier,
                  list_filter(string_split(value, ';'), lambda f: starts_with(f, 'city='))[1][6:] AS city
           FROM user_profiles WHERE key IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1 AS latest FROM s)
SELECT tier, city, count(*) FILTER (WHERE latest) AS users FROM l WHERE live GROUP BY ALL"""

MEMBER_SPEND_SQL = r"""
WITH u AS (SELECT key, coalesce(max(seq) FILTER (WHERE value IS NULL), -1) AS deleted FROM user_profiles WHERE key IS NOT NULL GROUP BY key),
m AS (SELECT p.key, min(p.seq) AS since_seq, arg_max(p.value, p.seq) AS profile
      FROM user_profiles p JOIN u ON u.key = p.key AND p.seq > u.deleted GROUP BY p.key),
b AS (SELECT DISTINCT seq, key, regexp_extract(value, '(?s)^order-[0-9]+: ([0-9]+) x .+ @ ([0-9]+)\.([0-9]{2})$', ['q', 'p', 'c']) AS x
      FROM user_purchases WHERE value IS NOT NULL)
SELECT m.key, since_seq, profile, count(b.seq) AS purchases,
       CAST(coalesce(sum(CAST(x.q AS HUGEINT) * CAST(x.p || x.c AS HUGEINT)), 0) AS BIGINT) AS spent_cents
FROM m LEFT JOIN b ON b.key = m.key AND b.seq > since_seq AND x.q <> '' GROUP BY ALL"""

ORDER_ENRICHMENT_SQL = """
SELECT o_orderkey, o_custkey, o_totalprice, c_custkey IS NOT NULL AS known_customer, c_name AS customer,
       c_mktsegment AS segment, n_name AS nation
FROM orders LEFT JOIN customer ON c_custkey = o_custkey LEFT JOIN nation ON n_nationkey = c_nationkey"""
