"""Written intermediates of the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyspan.session import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the session's shared folder and read it back.

    The folder is the one that ``spark.checkpoint.dir`` names, so the table
    outlives any executor and later steps restart from it.
    """
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """``df``, a stored table of narrow rows, marked for sending to all tasks if it has few rows.

    Joins with it then leave the other side where it is. A larger table joins by shuffling.
    """
    return F.broadcast(df) if df.count() <= most_rows else df
