"""Account segmentation and per-transaction anomaly scores.

Both learn from the valid transactions of the balance job. Segmentation
describes every account by its activity profile and clusters the profiles
with Spark MLlib's distributed k-means. Anomaly scores compare each
transaction with the account's own earlier transactions (arrival order),
using running moments from the range-split scan, so a busy account does not
end up in a single task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyspan.functions.instants import EPOCH_MILLIS
from keyspan.operators import ordered
from keyspan.plans.balances import account_transactions, transaction_log
from keyspan.session import materialize

CLUSTERS = 4
SEED = 42
# A transaction is flagged when its amount is this many standard deviations
# from the account's earlier mean, with at least MIN_HISTORY earlier ones.
Z_FLAG = 3.0
MIN_HISTORY = 5


def lateness(tx: DataFrame, buckets: ordered.RangeBuckets) -> DataFrame:
    """Each transaction with ``late`` and ``lateness_ms``: how far its instant is
    behind the time the account already reported (arrival order)."""
    t = tx.select("seq", "key", "amount", "millis")
    run = ordered.running_totals(t, buckets, ["key"], ["seq"], {"_before": ("max", "millis")}, inclusive=False)
    reported = F.greatest(F.coalesce(F.col("_before"), F.lit(EPOCH_MILLIS)), F.lit(EPOCH_MILLIS))
    behind = F.greatest(reported - F.col("millis"), F.lit(0))
    return run.select("seq", "key", "amount", "millis", (behind > 0).alias("late"),
                      behind.cast("long").alias("lateness_ms"))


def activity_profiles(tx: DataFrame, buckets: ordered.RangeBuckets) -> DataFrame:
    """Per account: transactions, turnover, share of withdrawals, share of late records."""
    late = lateness(tx, buckets)
    return late.groupBy("key").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.abs(F.col("amount").cast("long"))).alias("turnover"),
        F.avg((F.col("amount") < 0).cast("double")).alias("withdrawal_share"),
        F.avg(F.col("late").cast("double")).alias("late_share"),
    )


def cluster_profiles(profiles: DataFrame, k: int = CLUSTERS, seed: int = SEED, max_iter: int = 30) -> DataFrame:
    """Assign every profile to one of ``k`` clusters (standardised log-scaled
    counts and turnover, withdrawal and late shares)."""
    feats = profiles.select(
        "*",
        F.log1p(F.col("transactions").cast("double")).alias("_f_n"),
        F.log1p(F.col("turnover").cast("double")).alias("_f_t"),
    )
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["_f_n", "_f_t", "withdrawal_share", "late_share"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed, maxIter=max_iter),
    ])
    model = pipe.fit(feats)
    return model.transform(feats).select(
        "key", F.col("_cluster").cast("int").alias("cluster"), "transactions",
        F.col("turnover").cast("long").alias("turnover"), "withdrawal_share", "late_share")


def anomaly_scores(tx: DataFrame, buckets: ordered.RangeBuckets,
                   z_flag: float = Z_FLAG, min_history: int = MIN_HISTORY) -> DataFrame:
    """Score each transaction against the account's earlier ones.

    ``score`` is ``|amount - mean| / std`` over the earlier amounts (population
    standard deviation), null with fewer than two earlier transactions or no
    spread; ``flagged`` marks scores of at least ``z_flag`` with at least
    ``min_history`` earlier transactions.
    """
    a = F.col("amount").cast("long")
    t = tx.select("seq", "key", a.alias("_a"), (a * a).cast("decimal(19,0)").alias("_a2"), "amount")
    run = ordered.running_totals(t, buckets, ["key"], ["seq"], {
        "_n": ("count", "*"), "_s": ("sum", "_a"), "_q": ("sum", "_a2")}, inclusive=False)
    mean = F.col("_s").cast("double") / F.col("_n")
    # Whole numbers up to the division, so that equal amounts have no spread at all.
    n, s, q = (F.col(c).cast("decimal(38,0)") for c in ("_n", "_s", "_q"))
    std = F.sqrt((n * q - s * s).cast("double")) / F.col("_n")
    scored = run.select(
        "seq", "key", "amount", F.col("_n").cast("long").alias("prior_transactions"),
        F.when(F.col("_n") > 0, mean).alias("prior_mean"),
        F.when(F.col("_n") > 0, std).alias("prior_std"),
    )
    score = F.when((F.col("prior_transactions") >= 2) & (F.col("prior_std") > 0),
                   F.abs(F.col("amount") - F.col("prior_mean")) / F.col("prior_std"))
    return scored.withColumn("score", score).withColumn(
        "flagged", F.coalesce((F.col("score") >= z_flag) & (F.col("prior_transactions") >= min_history),
                              F.lit(False)))


def account_activity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    log = transaction_log(spark, base_dir)
    # One row per account: written once, then read by every k-means pass.
    profiles = materialize(activity_profiles(account_transactions(log), ordered.plan_buckets(log, "seq")))
    return cluster_profiles(profiles)


def transaction_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    log = transaction_log(spark, base_dir)
    return anomaly_scores(account_transactions(log), ordered.plan_buckets(log, "seq"))
