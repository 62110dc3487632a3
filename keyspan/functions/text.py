"""Word splitting for the text jobs.

A line is lower-cased (Unicode default mapping) and cut at every maximal run
of characters other than ASCII letters, digits and underscore. Trailing empty
pieces are dropped, but a leading one is kept: an empty line is one empty
word, a line of delimiters only has no words, and a line that starts with a
delimiter has a leading empty word. Accented and non-Latin letters are
delimiters, so ``Café`` gives ``caf``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that separate words: anything but ASCII letters, digits and "_".
DELIMITER_RUN = "[^A-Za-z0-9_]+"
TRAILING_DELIMITERS = "[^A-Za-z0-9_]+$"


def words(line: Column) -> Column:
    """The ordered words of ``line`` as ``array<string>``; null for a null line."""
    lowered = F.lower(line)
    trimmed = F.regexp_replace(lowered, TRAILING_DELIMITERS, "")
    return (
        F.when(line.isNull(), F.lit(None).cast("array<string>"))
        .when((trimmed == "") & (lowered != ""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, DELIMITER_RUN))
    )


def with_words(df: DataFrame, value: str = "value", out: str = "words") -> DataFrame:
    """Add ``out``: the words of ``value`` (see ``words``).

    The lower-cased line and its trimmed form are computed once each in
    their own projection, so the regular expressions run once per line.
    """
    keep = [c for c in df.columns if c != out]
    s1 = df.select(*keep, F.lower(F.col(value)).alias("_lowered"))
    s2 = s1.select(*keep, "_lowered", F.regexp_replace("_lowered", TRAILING_DELIMITERS, "").alias("_trimmed"))
    arr = (F.when(F.col("_lowered").isNull(), F.lit(None).cast("array<string>"))
           .when((F.col("_trimmed") == "") & (F.col("_lowered") != ""), F.array().cast("array<string>"))
           .otherwise(F.split("_trimmed", DELIMITER_RUN)))
    return s2.select(*keep, arr.alias(out))
