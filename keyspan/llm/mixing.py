"""Mixing sources to target weights by Poisson replication.

Each document is repeated a random number of times. The number has a Poisson
distribution whose mean is the rate its source needs to reach its weight; it is
read off the inverted distribution at a number made from a hash of the
document's id, so a run can be repeated. The copies are then shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyspan.llm.storage import sent_if_small, stored

FLATTENING = 0.7
SEED = 17


def mixed(docs: DataFrame, weights: DataFrame | None = None, size: float = 1.0, flattening: float = FLATTENING,
          seed: int = SEED) -> DataFrame:
    """Repeat and shuffle the rows of ``docs(doc_id, source, ...)``.

    ``weights(source, weight)`` gives the share of documents that each source
    should have, up to a common factor; a source that it lacks or gives a null
    or negative weight gets no copies. By default a source weighs its number of
    documents to the power of ``flattening``. The result has about ``size``
    times the documents of ``docs`` and the same columns.

    Documents without a source form a source of their own. Text is not looked
    at, and rows with equal ids get equal numbers of copies; rows without an id
    are told apart by all their values. An empty table gives an empty result.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        rates = counts.withColumn("weight", F.pow("n", F.lit(flattening)))
    else:
        w = weights.groupBy(F.col("source").alias("of")).agg(F.sum("weight").cast("double").alias("weight"))
        rates = counts.join(w, F.col("source").eqNullSafe(F.col("of"))).where("weight > 0")
    rates = stored(rates.select("source", "n", F.col("weight").cast("double").alias("weight")), "source-weights")
    total = counts.agg(F.sum("n").alias("n")).first()["n"] or 0
    weight = rates.agg(F.sum("weight")).first()[0] or 1.0
    # P(0), P(0) + P(1), ... far into the tail, where the rest is below the hash's resolution.
    rates = rates.withColumn("rate", F.col("weight") / weight * total * size / F.col("n")).select(
        F.col("source").alias("of"), F.expr("""
            aggregate(sequence(1, cast(rate + 12 * sqrt(rate) + 20 as int)),
                      named_struct('log', -rate, 'sum', exp(-rate), 'sums', array(exp(-rate))),
                      (s, k) -> named_struct('log', s.log + ln(rate / k), 'sum', s.sum + exp(s.log + ln(rate / k)),
                                             'sums', concat(s.sums, array(s.sum + exp(s.log + ln(rate / k))))),
                      s -> s.sums)""").alias("sums"))
    # A hash passes over nulls, so only one of the two columns counts.
    name = ("row.doc_id", "unnamed")
    place = F.shiftrightunsigned(F.xxhash64(*name, F.lit(seed)), 11) / F.lit(float(1 << 53))
    copies = F.size(F.filter("sums", lambda s: s <= F.col("place")))
    rows = (docs.select(F.struct("*").alias("row"), F.when(F.col("doc_id").isNull(), F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns))).alias("unnamed"))
            .join(sent_if_small(rates, 10_000), F.col("row.source").eqNullSafe(F.col("of")))
            .withColumn("place", place).withColumn("copies", copies).where("copies > 0")
            .select("row", "unnamed", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .withColumn("order", F.xxhash64(*name, "copy", F.lit(seed + 1))))
    return rows.repartition("order").sortWithinPartitions("order").select("row.*")


def mixed_documents(spark, base_dir: str) -> DataFrame:
    """All documents, mixed so that large sources lose part of their lead."""
    return mixed(spark.read.parquet(f"{base_dir}/documents.parquet"))
