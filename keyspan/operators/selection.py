"""Exact order statistics of a large integral column.

Finding the k-th smallest value exactly needs no global sort: a histogram of
the current value range (at most ``bins`` rows back to the driver) tells
which bin holds the k-th value, and the search repeats inside that bin until
it holds few enough values to read them directly. Each round is one
column-pruned scan with a range filter that Parquet can skip row groups on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 1024
SMALL = 4096


def kth_smallest(df: DataFrame, column: str, k: int, bins: int = BINS, small: int = SMALL) -> int | None:
    """The k-th smallest (1-based) non-null value of ``column``, or None."""
    vals = df.select(F.col(column).cast("long").alias("v")).filter(F.col("v").isNotNull())
    row = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("v").alias("n")).first()
    if row["n"] == 0 or k < 1 or k > row["n"]:
        return None
    lo, hi, n = int(row["lo"]), int(row["hi"]), int(row["n"])
    while True:
        part = vals.filter((F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi)))
        if n <= small or lo == hi:
            picked = (part.orderBy("v").limit(k).agg(F.max("v").alias("v")).first()["v"])
            return int(picked)
        width = -(-(hi - lo + 1) // bins)
        b = F.floor((F.col("v").cast("decimal(20,0)") - F.lit(lo)) / F.lit(width)).cast("long")
        hist = sorted((int(r["b"]), int(r["c"])) for r in part.groupBy(b.alias("b")).agg(F.count(F.lit(1)).alias("c")).collect())
        before = 0
        for bin_no, c in hist:
            if before + c >= k:
                k -= before
                lo, hi, n = lo + bin_no * width, min(hi, lo + (bin_no + 1) * width - 1), c
                break
            before += c


def lower_median(df: DataFrame, column: str) -> int | None:
    """The lower median: the value of rank ceil(n / 2) among the n non-null values."""
    n = df.filter(F.col(column).isNotNull()).count()
    return None if n == 0 else kth_smallest(df, column, (n + 1) // 2)
