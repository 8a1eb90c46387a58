"""Exact arithmetic for report metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two non-negative integers and round half up, returning null on division by zero.

    The remainder is subtracted before dividing, because decimal division applies its own rounding
    and could cause a value just below the midpoint to round up.
    """
    scale = 10**places
    divisor = nullif(denominator, lit(0)).cast("decimal(19,0)")
    dividend = numerator.cast("decimal(32,0)") * (2 * scale) + divisor
    scaled_ratio = ((dividend - dividend % (2 * divisor)) / (2 * divisor)).cast(
        "decimal(25,0)"
    )
    return (scaled_ratio / scale).cast("double")


def rounded_mean(column: str, places: int) -> Column:
    """Return an overflow-safe mean aggregate of non-negative integers, rounded half up."""
    return rounded_ratio(
        F.sum(col(column).cast("decimal(19,0)")), count(column), places
    )
