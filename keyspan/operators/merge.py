"""Stored tables that are updated by merging batches of log records into them.

A stored table is a folder of complete versions plus one small commit per
version. Every merge writes a new version, and the log positions that it
merged, to a folder of its own; both count once the merge has created the
commit of the next version. A merge that stops before that leaves the table as
it was and the next one unhindered. A merge that finds the commit taken by
another one has read an old version, so it starts again from the newest.

Batches may come in any order and may overlap: a record whose position was
merged before is skipped, so merging a batch twice changes nothing.

Merges are copy-on-write: the new version is the old one joined with the
batch's per-key changes (one shuffle on the key).
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "commits"
_COMMIT = "version long, folder string"


class StoredTable:
    """A versioned Parquet table at ``path``; its log positions are in the column ``seq``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _folders(self) -> list[str]:
        """The folder of each version, oldest first. Only a missing commit table means that there are none."""
        try:
            commits = self.spark.read.schema(_COMMIT).parquet(f"{self.path}/{COMMITS}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        rows = commits.groupBy("version").agg(F.min("folder").alias("folder")).orderBy("version").collect()
        return [f"{self.path}/{r['folder']}" for r in rows]

    def read(self) -> DataFrame | None:
        """The newest version, or ``None`` before the first merge."""
        folders = self._folders()
        return self.spark.read.parquet(f"{folders[-1]}/table") if folders else None

    def _unmerged(self, batch: DataFrame, folders: list[str]) -> DataFrame:
        """The records of ``batch`` that no merge has taken in yet."""
        span = batch.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
        if not folders or span["lo"] is None:
            return batch
        merged = (self.spark.read.schema("seq long").parquet(*(f"{f}/merged" for f in folders))
                  .where(F.col("seq").between(span["lo"], span["hi"])).select(F.col("seq").alias("_merged")))
        return batch.join(merged, F.col("seq") == F.col("_merged"), "left_anti")

    def merge(self, batch: DataFrame, merged: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Make ``merged(newest version or None, records not merged yet)`` the newest version."""
        while True:
            folders, folder = self._folders(), uuid.uuid4().hex
            fresh = self._unmerged(batch, folders)
            newest = self.spark.read.parquet(f"{folders[-1]}/table") if folders else None
            merged(newest, fresh).write.parquet(f"{self.path}/{folder}/table")
            fresh.select("seq").write.parquet(f"{self.path}/{folder}/merged")
            if self._commit(len(folders), folder):
                return

    def _commit(self, version: int, folder: str) -> bool:
        """Whether ``folder`` became ``version``, which only one merge can create."""
        try:
            (self.spark.createDataFrame([(folder,)], "folder string").coalesce(1)
             .write.mode("errorifexists").parquet(f"{self.path}/{COMMITS}/version={version}"))
        except AnalysisException as e:
            if e.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            return False
        # Where two merges create it at the same moment, all readers take the same one of them.
        return self._folders()[version] == f"{self.path}/{folder}"


def merge_additive(stored: DataFrame, delta: DataFrame, keys: list[str],
                   sums: list[str], maxes: tuple[str, ...] = ()) -> DataFrame:
    """Merge per-key changes into a stored table of additive totals.

    Keys in both get the sums added (and the later of the ``maxes``), new keys
    are inserted, stored keys absent from ``delta`` keep their row.
    """
    s = stored.alias("s")
    d = delta.alias("d")
    cond = [F.col(f"s.{k}") == F.col(f"d.{k}") for k in keys]
    cols = [F.coalesce(F.col(f"s.{k}"), F.col(f"d.{k}")).alias(k) for k in keys]
    cols += [(F.coalesce(F.col(f"s.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0))).alias(c) for c in sums]
    cols += [F.greatest(F.col(f"s.{c}"), F.col(f"d.{c}")).alias(c) for c in maxes]
    return s.join(d, on=cond, how="full_outer").select(*cols)
