"""Prepares a corpus of documents for training, stage by stage.

Toxic documents, near duplicates and documents that hold benchmark texts go;
what remains is mixed to balanced source weights and dealt to shards of bounded
size. ``run`` writes every stage before the next one reads it.

Documents with a null or blank text are neither toxic nor similar to others, so
they stay. Empty tables pass through every stage. Columns that no stage knows
keep their values.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyspan.llm.mixing import mixed
from keyspan.llm.sharding import sharded
from keyspan.llm.signature_join import similar_documents
from keyspan.llm.storage import sent_if_small, stored
from keyspan.llm.tiling import contaminated
from keyspan.llm.toxicity import labelled_texts, toxicity_scores, train_toxicity


def keeping_columns(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``stage``, which keeps every column of its documents even if it has a column of that name itself."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = [c if c in ("doc_id", "text", "source") else f"column_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), sf_dir).toDF(*docs.columns)

    return run


@keeping_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled documents of ``sf_dir``, finds likelier clean than toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    labelled = labelled_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels, F.lit(True))
    return toxicity_scores(docs, train_toxicity(labelled)).where("score < 0.5").select(*docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``key`` that tells documents apart: the id or, without one, a large number made from the whole row."""
    unnamed = F.xxhash64(*docs.columns).bitwiseAND((1 << 62) - 1).bitwiseOR(F.lit(1 << 62))
    return docs.withColumn("key", F.coalesce(F.col("doc_id").cast("long"), unnamed))


@keeping_columns
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; repeated rows count as duplicates."""
    docs = _keyed(docs)
    first = similar_documents(docs.select(F.col("key").alias("doc_id"), "text")).where("doc_id = component_id")
    first = first.groupBy(F.col("doc_id").alias("of")).count()
    first = stored(first, "first-documents")
    kept = docs.join(sent_if_small(first), F.col("key") == F.col("of"), "left_semi")
    return (kept if first.where("count > 1").isEmpty() else kept.dropDuplicates(["key"])).drop("key")


@keeping_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no text of the benchmark in ``sf_dir``."""
    docs = _keyed(docs)
    found = contaminated(docs.select(F.col("key").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found = stored(found.select(F.col("doc_id").alias("of")).distinct(), "contaminated-documents")
    return docs.join(sent_if_small(found), F.col("key") == F.col("of"), "left_anti").drop("key")


@keeping_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated by Poisson counts so that sources approach their target weights, in random order."""
    return mixed(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the shard each belongs to."""
    return sharded(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written to the shared folder and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
