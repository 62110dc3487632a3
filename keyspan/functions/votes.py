"""Parsing of ``user,colour`` votes.

A value with a comma is split at commas with trailing empty fields dropped;
field 1 is the user and field 2 the colour, both lower-cased and never
trimmed, and later fields are ignored. Null values and comma values with
fewer than two fields cannot be parsed; values without a comma and unknown
colours are simply not votes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The colours a vote may name.
COLOURS = ("green", "blue", "red")

NULL_VALUE = "null_value"
MISSING_FIELD = "missing_field"

# Outcomes of checking one vote record, in the order the checks run.
OUTCOME_ERROR = "error"
OUTCOME_NO_COMMA = "no_comma"
OUTCOME_BAD_COLOUR = "bad_colour"
OUTCOME_VALID = "valid"
OUTCOMES = (OUTCOME_ERROR, OUTCOME_NO_COMMA, OUTCOME_BAD_COLOUR, OUTCOME_VALID)


def _fields(value: Column) -> Column:
    stripped = F.regexp_replace(F.lower(value), r",+\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, ","))


def parse_votes(df: DataFrame, value: str = "value", colours=COLOURS) -> DataFrame:
    """Add ``user, colour, outcome, reason`` parsed from ``value``.

    ``user`` and ``colour`` are set for valid votes only; ``reason`` is set
    for records that cannot be parsed. The fields are split once per record
    in one projection and the checks read them in the next; the result is
    emitted through a generator so that later filters on the outcome are not
    pushed below it (which would split every value again).
    """
    keep = [c for c in df.columns if c not in ("user", "colour", "outcome", "reason")]
    s1 = df.select(*keep, (F.instr(F.col(value), ",") > 0).alias("_comma"), _fields(F.col(value)).alias("_fields"))
    s2 = s1.select(*keep, "_comma", F.size("_fields").alias("_n"),
                   F.get("_fields", 0).alias("_user"), F.get("_fields", 1).alias("_colour"))
    v = F.col(value)
    outcome = (
        F.when(v.isNull(), F.lit(OUTCOME_ERROR))
        .when(~F.col("_comma"), F.lit(OUTCOME_NO_COMMA))
        .when(F.col("_n") < 2, F.lit(OUTCOME_ERROR))
        .when(F.col("_colour").isin(*colours), F.lit(OUTCOME_VALID))
        .otherwise(F.lit(OUTCOME_BAD_COLOUR))
    )
    s3 = s2.select(*keep, "_comma", "_n", "_user", "_colour", outcome.alias("_outcome"))
    reason = (F.when(v.isNull(), F.lit(NULL_VALUE))
              .when(F.col("_comma") & (F.col("_n") < 2), F.lit(MISSING_FIELD)))
    valid = F.col("_outcome") == OUTCOME_VALID
    parsed = F.struct(
        F.when(valid, F.col("_user")).alias("user"),
        F.when(valid, F.col("_colour")).alias("colour"),
        F.col("_outcome").alias("outcome"),
        reason.alias("reason"),
    )
    return s3.select(*keep, F.inline(F.array(parsed)))
