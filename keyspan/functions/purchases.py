"""Strict reading of purchase texts such as ``order-00012345: 2 x jam-fig @ 3.50``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PURCHASE = r"(?s)^order-[0-9]+: ([0-9]+) x .+ @ ([0-9]+)\.([0-9]{2})\z"

UNREADABLE = "unreadable"
TOO_LARGE = "too_large"


def purchase_cents(value: Column) -> Column:
    """Quantity times price in cents; null when the text is no purchase or the product exceeds 64 bits."""
    quantity = F.regexp_extract(value, PURCHASE, 1).try_cast("decimal(19)")
    price = F.concat(F.regexp_extract(value, PURCHASE, 2), F.regexp_extract(value, PURCHASE, 3)).try_cast("decimal(19)")
    return (quantity * price).try_cast("long")


def purchase_problem(value: Column) -> Column:
    """Why ``purchase_cents`` is null, or null."""
    return F.when(~value.rlike(PURCHASE), F.lit(UNREADABLE)).when(purchase_cents(value).isNull(), F.lit(TOO_LARGE))
