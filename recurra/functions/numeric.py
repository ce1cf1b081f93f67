"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, digits: int = 1) -> Column:
    """Round to ``digits`` decimals, halves to the even neighbour."""
    return F.bround(F.col(col) if isinstance(col, str) else col, digits)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; null when either is null or den is 0."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def ceil_div(num: Column, den: Column) -> Column:
    """Ceiling of num / den for integers with den > 0, exact in integer arithmetic."""
    rem = F.pmod(num, den)
    return ((num - rem) / den).cast("long") + F.when(rem > 0, F.lit(1)).otherwise(F.lit(0))


def two_decimals(col: Column | str) -> Column:
    """A number as text with two decimals, for display exports."""
    return F.format_string("%.2f", F.col(col) if isinstance(col, str) else col)
