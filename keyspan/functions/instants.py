"""ISO-8601 instants: strict reading and the output text form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, "T", time with seconds and an optional fraction, then Z or +hh:mm/-hh:mm; both letters in either case.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?([Zz]|[+-][0-9]{2}:[0-9]{2})\z"

# Two times that end a day: midnight, and a leap second.
DAY_END = r"T24:00:00(\.0+)?[Z+-]"
LEAP_SECOND = "T23:59:60"
DAY_MILLIS = 24 * 60 * 60 * 1000

# Times are floored at the epoch in the balance records.
EPOCH_MILLIS = 0


def instant_millis(text: Column) -> Column:
    """Epoch milliseconds of a strict ISO-8601 instant, with digits below the
    millisecond dropped (towards the past); null when the text is not one.

    24:00:00 is the next day's midnight and 23:59:60 counts as the second before it.
    """
    plain = F.translate(text, "tz", "TZ")
    day_end = F.when(plain.rlike(DAY_END), F.unix_millis(F.replace(plain, F.lit("T24"), F.lit("T00")).try_cast("timestamp")) + DAY_MILLIS)
    leap = F.unix_millis(F.replace(plain, F.lit(LEAP_SECOND), F.lit("T23:59:59")).try_cast("timestamp"))
    return F.when(text.rlike(ISO_INSTANT), F.coalesce(F.unix_millis(plain.try_cast("timestamp")), day_end, leap))


def instant_text(millis: Column) -> Column:
    """UTC text of epoch milliseconds: ``yyyy-MM-ddTHH:mm:ssZ``, with ``.SSS``
    before the ``Z`` only when the milliseconds are not zero."""
    ts = F.timestamp_millis(millis)
    frac = F.pmod(millis, F.lit(1000))
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 3, "0"))).otherwise(F.lit("")),
        F.lit("Z"),
    )
