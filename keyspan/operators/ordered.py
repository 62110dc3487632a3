"""Order-dependent operators that stay parallel under hot keys.

Running totals, "value before this row" and "last non-null value so far" are
naturally written as window functions partitioned by key. That sends every
row of a key to one task, which breaks down when one key holds a large share
of the data (a house account, a load-test user, the word "the", or a whole
log ordered globally).

These operators therefore cut the rows of hot keys, and only those, into ranges
of their first ordering column. Each (key, range) is scanned with an ordinary
window. A hot key's ranges are then summed up in one row each, and a second
window over these few rows gives what every range carries in from the earlier
ones. All other keys are one range and need no summary.

A log that is no longer than one range has no hot key, so a plain window is all
it takes. Longer input is written once to the shared checkpoint folder; the
search for hot keys, the scan and the summaries read that copy.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyspan.session import materialize

BUCKET = "_range_bucket"

# Rows per range, and the rows from which on a key is hot.
ROWS_PER_BUCKET = 1 << 20

# Least number of parts that a range with too many rows is cut into.
PARTS = 64

# Hot keys are sent to all tasks up to this number, and joined by shuffling beyond it.
MOST_SENT = 100_000


@dataclass(frozen=True)
class RangeBuckets:
    """Ranges of an ordering value, cut at ``splits`` (ascending), for keys with more than ``rows`` rows.

    Range ``i`` holds the values ``v`` with ``splits[i-1] <= v < splits[i]``;
    the first and last ranges are open-ended.
    """

    splits: tuple[int, ...] = ()
    rows: int = ROWS_PER_BUCKET

    @property
    def count(self) -> int:
        return len(self.splits) + 1


def plan_buckets(source: DataFrame, value: Column | str,
                 rows_per_bucket: int = ROWS_PER_BUCKET) -> RangeBuckets:
    """Choose ranges of at most ``rows_per_bucket`` rows each (more only where a single value has more).

    Ranges with too many rows are cut into equal widths and counted again
    until none is left, however unevenly the values are spread; neighbours
    with few rows are then put together. Every pass is a scan of one column
    that counts rows by range, and only these counts reach the driver.
    """
    v = F.col(value) if isinstance(value, str) else value
    values = source.select(v.cast("long").alias("_v")).where("_v is not null")
    lo, hi, total = values.agg(F.min("_v"), F.max("_v"), F.count("_v")).first()
    if total <= rows_per_bucket:
        return RangeBuckets((), rows_per_bucket)
    starts, counts = [lo], [total]
    while True:
        finer = []
        for start, end, n in zip(starts, [*starts[1:], hi + 1], counts):
            parts = min(end - start, max(PARTS, 2 * n // rows_per_bucket)) if n > rows_per_bucket else 1
            finer += [start + (end - start) * i // parts for i in range(parts)]
        finer = list({float(x): x for x in finer}.values())  # ranges are told apart as doubles
        if len(finer) == len(starts):
            break
        starts = finer
        found = dict(with_bucket(values, RangeBuckets(tuple(starts[1:])), "_v").groupBy(BUCKET).count().collect())
        counts = [found.get(i, 0) for i in range(len(starts))]
    splits, held = [], 0
    for start, n in zip(starts, counts):
        if held and held + n > rows_per_bucket:
            splits.append(start)
            held = 0
        held += n
    return RangeBuckets(tuple(splits), rows_per_bucket)


def with_bucket(df: DataFrame, buckets: RangeBuckets, value: Column | str) -> DataFrame:
    """Add the ``BUCKET`` column: the range of ``value`` (a binary search over
    the cut points, done by MLlib's ``Bucketizer``)."""
    v = F.col(value) if isinstance(value, str) else value
    if not buckets.splits:
        return df.withColumn(BUCKET, F.lit(0).cast("long"))
    # Doubles keep the order of the values (ties only merge neighbours).
    edges = sorted({float(x) for x in buckets.splits})
    splitter = Bucketizer(splits=[-math.inf, *edges, math.inf], inputCol="_bucket_value", outputCol=BUCKET,
                          handleInvalid="keep")
    out = splitter.transform(df.withColumn("_bucket_value", v.cast("double")))
    return out.withColumn(BUCKET, F.col(BUCKET).cast("long")).drop("_bucket_value")


def _split(df: DataFrame, buckets: RangeBuckets, keys: list[str], value: str) -> tuple[DataFrame, DataFrame | None]:
    """``df`` with the ``BUCKET`` of each row, and its rows of hot keys (``None`` if no key is hot)."""
    if not buckets.splits:
        return with_bucket(df, buckets, value), None
    df = materialize(df.drop(BUCKET))
    hot = materialize(df.groupBy(*keys).count().where(F.col("count") > buckets.rows)
                      .select(*keys, F.lit(True).alias("_hot")))
    n = hot.count()
    if n == 0:
        return with_bucket(df, RangeBuckets(), value), None
    marked = with_bucket(df, buckets, value).join(F.broadcast(hot) if n <= MOST_SENT else hot, keys, "left")
    marked = marked.withColumn(BUCKET, F.when(F.col("_hot"), F.col(BUCKET)).otherwise(0))
    return marked.drop("_hot"), marked.where("_hot").drop("_hot")


_COMBINE = {"count": "sum", "sum": "sum", "max": "max", "min": "min"}


def _window_agg(kind: str, col: str) -> Column:
    if kind == "count":
        return F.count(F.col(col)) if col != "*" else F.count(F.lit(1))
    return getattr(F, kind)(F.col(col))


def running_totals(df: DataFrame, buckets: RangeBuckets, keys: list[str], order: list[str],
                   measures: dict[str, tuple[str, str]],
                   inclusive: bool = True) -> DataFrame:
    """Add running aggregates per key in ``order``.

    ``buckets`` are ranges of the first ordering column (see ``plan_buckets``).
    ``measures`` maps an output column to ``(kind, column)`` with kind one of
    ``count``, ``sum``, ``max`` or ``min``. With ``inclusive`` the current row
    is included, otherwise only the rows before it (a sum or max over no rows
    is null, a count is 0). The result keeps the column ``BUCKET``, by which it
    is partitioned together with ``keys``.
    """
    df, hot = _split(df, buckets, keys, order[0])
    part = [*keys, BUCKET]
    upto = 0 if inclusive else -1
    w_local = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    local = df.select(
        "*",
        *[_window_agg(kind, col).over(w_local).alias(f"_l_{name}") for name, (kind, col) in measures.items()],
    )
    if hot is None:
        return local.withColumnsRenamed({f"_l_{name}": name for name in measures})
    totals = hot.groupBy(*part).agg(
        *[_window_agg(kind, col).alias(f"_t_{name}") for name, (kind, col) in measures.items()])
    w_prior = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(
        *part,
        *[getattr(F, _COMBINE[kind])(F.col(f"_t_{name}")).over(w_prior).alias(f"_p_{name}")
          for name, (kind, _) in measures.items()],
    )
    joined = local.join(prior, on=part, how="left")
    outs = []
    for name, (kind, _) in measures.items():
        p, l_ = F.col(f"_p_{name}"), F.col(f"_l_{name}")
        if kind == "count":
            outs.append((F.coalesce(p, F.lit(0)) + l_).alias(name))
        elif kind == "sum":
            outs.append(F.when(p.isNull() & l_.isNull(), F.lit(None))
                        .otherwise(F.coalesce(p, F.lit(0)) + F.coalesce(l_, F.lit(0))).alias(name))
        elif kind == "max":
            outs.append(F.greatest(p, l_).alias(name))
        else:
            outs.append(F.least(p, l_).alias(name))
    drop = [f"_p_{n}" for n in measures] + [f"_l_{n}" for n in measures]
    return joined.select("*", *outs).drop(*drop)


def carry_forward(df: DataFrame, buckets: RangeBuckets, keys: list[str], order: list[str], value: str,
                  out: str) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among the key's earlier rows.

    To get the previous row's value whatever it is (a lag), wrap it in a
    struct so it is never null. The result keeps the column ``BUCKET``.
    """
    return _carry(df, buckets, keys, order, value, out, F.asc, F.max_by)


def carry_backward(df: DataFrame, buckets: RangeBuckets, keys: list[str], order: list[str], value: str,
                   out: str) -> DataFrame:
    """Add ``out``: the first non-null ``value`` among the key's later rows. The result keeps the column ``BUCKET``."""
    return _carry(df, buckets, keys, order, value, out, F.desc, F.min_by)


def _carry(df: DataFrame, buckets: RangeBuckets, keys: list[str], order: list[str], value: str, out: str,
           direction: Callable[[str], Column], nearest: Callable[[Column, Column], Column]) -> DataFrame:
    """The non-null ``value`` met last before each row, when the rows are passed in ``direction``.

    ``nearest`` picks from a range the value that the ranges after it, in that direction, see first.
    """
    df, hot = _split(df, buckets, keys, order[0])
    part = [*keys, BUCKET]
    w_before = (Window.partitionBy(*part).orderBy(*(direction(c) for c in order))
                .rowsBetween(Window.unboundedPreceding, -1))
    local = df.select("*", F.last(F.col(value), ignorenulls=True).over(w_before).alias("_cf_local"))
    if hot is None:
        return local.withColumnRenamed("_cf_local", out)
    # The nearest non-null value of each range, null when it has none.
    has = F.col(value).isNotNull()
    totals = hot.groupBy(*part).agg(nearest(F.when(has, F.col(value)), F.when(has, F.struct(*order))).alias("_cf_last"))
    w_prior = Window.partitionBy(*keys).orderBy(direction(BUCKET)).rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(*part, F.last("_cf_last", ignorenulls=True).over(w_prior).alias("_cf_prior"))
    joined = local.join(prior, on=part, how="left")
    return joined.withColumn(out, F.coalesce(F.col("_cf_local"), F.col("_cf_prior"))).drop("_cf_local", "_cf_prior")


def previous_value(df: DataFrame, buckets: RangeBuckets, keys: list[str], order: list[str], value: str,
                   out: str) -> DataFrame:
    """Add ``out``: ``value`` of the key's previous row (null for the first), even when that value is null."""
    tmp = "_pv_wrapped"
    wrapped = df.withColumn(tmp, F.struct(F.col(value).alias("v")))
    res = carry_forward(wrapped, buckets, keys, order, tmp, "_pv_prev")
    return res.withColumn(out, F.col("_pv_prev.v")).drop(tmp, "_pv_prev")
