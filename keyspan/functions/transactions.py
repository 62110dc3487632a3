"""Strict decoding of JSON transaction values.

A value is a transaction when it is a JSON object with

* ``name``: a JSON string,
* ``amount``: a whole number within the signed 32-bit range, written as a JSON
  number (``10``, ``10.0``, ``1e2``) or as a string holding a JSON number
  (``"10"``),
* ``time``: a string holding an ISO-8601 instant with ``Z`` or an offset.

Extra fields are ignored and field order and white space do not matter. The
first failing check names the reason a value is set aside. Everything runs as
built-in JVM expressions over Spark's VARIANT type.

The decoding is staged over several projections so that each value is parsed
once and each field looked up once: the JSON document, then the three field
variants, then their types and texts, then the checks. The last stage emits
the result through a generator, which keeps later filters on the outcome from
being pushed down (and the whole decoding duplicated) into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyspan.functions.instants import instant_millis

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_FIELD = "bad_field"
BAD_TIME = "bad_time"

# JSON number grammar, for amounts written as strings.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Variant type names that hold a JSON number.
NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"

INT_MIN = -2147483648
INT_MAX = 2147483647

DECODED = ("name", "amount", "time", "millis", "reason")


def _is_whole(number: Column) -> Column:
    """Whether the text of a JSON number stands for a whole number, judged by its digits alone."""
    digits = F.regexp_extract(number, r"^-?([0-9]+)", 1)
    fraction = F.rtrim(F.regexp_extract(number, r"\.([0-9]+)", 1), F.lit("0"))
    power = F.regexp_extract(number, r"[eE]([+-]?[0-9]+)", 1)
    power = F.when(power == "", F.lit(0)).otherwise(F.coalesce(power.try_cast("int"), F.lit(INT_MIN)))
    zeros = F.length(digits) - F.length(F.rtrim(digits, F.lit("0")))
    return (F.when(number.rlike(r"^-?[0-9]+(\.0+)?\z") | ~number.rlike(r"^[^eE]*[1-9]"), F.lit(True))
            .when(fraction == "", power >= -zeros).otherwise(power >= F.length(fraction)))


def decode_transactions(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``name, amount, time, millis, reason`` decoded from ``value``.

    ``reason`` is null for a valid transaction, else one of ``malformed``,
    ``missing_field``, ``bad_field`` or ``bad_time``; the decoded fields are
    null unless the value is valid. ``millis`` is the instant in epoch
    milliseconds (digits below the millisecond dropped towards the past).
    """
    keep = [c for c in df.columns if c not in DECODED]
    # The value is parsed as the first of two array elements; text after it would displace or break the second.
    mark = F.hex(F.xxhash64(F.col(value)))
    s1 = df.select(*keep, F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit(',"'), mark, F.lit('"]'))).alias("_doc"),
                   F.col(value).alias("_text"), mark.alias("_mark"))
    s2 = s1.select(
        *keep,
        # Valid JSON whose first character is "{" is an object.
        F.coalesce((F.try_variant_get("_doc", "$[1]", "string") == F.col("_mark"))
                   & F.col("_text").rlike(r"^[ \t\r\n]*\{"), F.lit(False)).alias("_obj"),
        *[F.try_variant_get("_doc", f"$[0].{f}", "variant").alias(f"_{f}_v") for f in ("name", "amount", "time")],
    )
    s3 = s2.select(
        *keep, "_obj",
        *[F.schema_of_variant(f"_{f}_v").alias(f"_{f}_t") for f in ("name", "amount", "time")],
        *[F.try_variant_get(f"_{f}_v", "$", "string").alias(f"_{f}_s") for f in ("name", "amount", "time")],
    )
    s4 = s3.select(
        *keep, "_obj", "_name_t", "_amount_t", "_time_t", "_name_s", "_amount_s", "_time_s",
        F.col("_amount_s").try_cast("decimal(38,18)").alias("_amount_d"),
        instant_millis(F.col("_time_s")).alias("_millis"),
    )

    def missing(t: str):
        return F.col(t).isNull() | (F.col(t) == "VOID")

    amount_ok = (
        (F.col("_amount_t").rlike(NUMERIC_TYPES)
         | ((F.col("_amount_t") == "STRING") & F.col("_amount_s").rlike(JSON_NUMBER)))
        & F.col("_amount_d").isNotNull()
        & _is_whole(F.col("_amount_s"))
        & F.col("_amount_d").between(INT_MIN, INT_MAX)
    )
    time_ok = (F.col("_time_t") == "STRING") & F.col("_millis").isNotNull()
    reason = (
        F.when(~F.col("_obj"), F.lit(MALFORMED))
        .when(missing("_name_t") | missing("_amount_t") | missing("_time_t"), F.lit(MISSING_FIELD))
        .when((F.col("_name_t") != "STRING") | ~amount_ok, F.lit(BAD_FIELD))
        .when(~time_ok, F.lit(BAD_TIME))
    )
    s5 = s4.select(*keep, reason.alias("_reason"), "_name_s", "_amount_d", "_time_s", "_millis")
    valid = F.col("_reason").isNull()
    decoded = F.struct(
        F.when(valid, F.col("_name_s")).alias("name"),
        F.when(valid, F.col("_amount_d").cast("int")).alias("amount"),
        F.when(valid, F.col("_time_s")).alias("time"),
        F.when(valid, F.col("_millis")).alias("millis"),
        F.col("_reason").alias("reason"),
    )
    return s5.select(*keep, F.inline(F.array(decoded)))
