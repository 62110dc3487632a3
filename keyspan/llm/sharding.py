"""Shards of bounded size by extendible hashing.

A shard holds the rows whose hash begins with certain bits. The directory
starts with one shard; a shard over the byte limit is split by one more bit,
and only such shards are, until all fit. The sizes are summed once for all
prefixes, so the directory comes from one aggregation instead of one per split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyspan.llm.storage import sent_if_small, stored

SHARD_BYTES = 64 << 20


def _prefix(bits: int):
    return F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")


def directory(sizes: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """``(cell, shard)`` for ``sizes(hash, bytes)``, one row for each hash, and the bits of a cell.

    ``cell`` is the hash's first bits, ``shard`` the shortest part of them, as
    text, whose rows fit the limit. A prefix that still exceeds it holds a
    single hash.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    bits = min(64, max(1, total // limit).bit_length() + 4)
    while True:
        cells = stored(sizes.groupBy(_prefix(bits).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.min("hash").alias("lo"), F.max("hash").alias("hi")), "shard-cells")
        if bits == 64 or cells.where((F.col("bytes") > limit) & (F.col("lo") < F.col("hi"))).isEmpty():
            break
        bits = min(64, bits + 8)
    depth = F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")
    sums = (cells.select("cell", "bytes", "lo", "hi", depth)
            .withColumn("prefix", F.expr(f"if(depth = 0, 0, shiftrightunsigned(cell, {bits} - depth))")))
    large = (sums.groupBy("depth", "prefix").agg(F.sum("bytes").alias("all"), F.min("lo").alias("first"),
                                                 F.max("hi").alias("last"))
             .where((F.col("all") > limit) & (F.col("first") < F.col("last"))).select("depth", "prefix"))
    split = sums.join(large, ["depth", "prefix"]).groupBy("cell").agg((F.max("depth") + 1).alias("split"))
    name = F.expr(f"substr(lpad(bin(cell), {bits}, '0'), 1, coalesce(split, 0))")
    return stored(cells.select("cell").join(split, "cell", "left").select("cell", name.alias("shard")), "shards"), bits


def sharded(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard`` to the rows of ``docs(doc_id, text, ...)``; a shard's texts have at most ``limit`` UTF-8 bytes.

    ``shard`` is the hash prefix that names the shard, empty while everything
    fits into one. Rows with equal ids have equal hashes, which no bit can
    tell apart; if they exceed the limit together, pages ``-1``, ``-2`` and so
    on follow the prefix. Only a text over the limit by itself makes a larger
    shard, which it has alone. Null texts have no bytes. A column ``shard`` of
    ``docs`` is replaced.
    """
    docs = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "shard")).alias("row"))
    docs = docs.withColumn("hash", F.xxhash64("row.doc_id"))
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    sizes = stored(docs.groupBy("hash").agg(F.sum(size).alias("bytes"), F.count("*").alias("n")), "hash-bytes")
    shards, bits = directory(sizes, limit)
    placed = docs.join(sent_if_small(shards), _prefix(bits) == F.col("cell"))
    full = sizes.where((F.col("bytes") > limit) & (F.col("n") > 1)).select("hash")
    if full.isEmpty():
        return placed.select("row.*", "shard")
    # Rows of an overfull hash fill pages in turn; two neighbours in size order share no page's end.
    full = F.broadcast(full.withColumn("full", F.lit(True))) if full.count() <= 10_000 else full.withColumn("full", F.lit(True))
    placed = placed.join(full, "hash", "left")
    before = F.sum(size).over(Window.partitionBy("hash").orderBy(size).rowsBetween(Window.unboundedPreceding, -1))
    paged = placed.where("full").withColumn("page", F.floor(F.coalesce(before, F.lit(0)) / F.greatest(
        F.lit(1), F.lit(limit) - F.least(F.max(size).over(Window.partitionBy("hash")), F.lit(limit - 1)))))
    return placed.where("full is null").select("row.*", "shard").unionByName(
        paged.select("row.*", F.concat("shard", F.lit("-"), (F.col("page") + 1).cast("string")).alias("shard")))


def document_shards(spark, base_dir: str) -> DataFrame:
    """All documents with the shard that each belongs to."""
    return sharded(spark.read.parquet(f"{base_dir}/documents.parquet"))
