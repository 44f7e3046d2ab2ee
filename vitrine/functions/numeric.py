"""Ratios and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0 or NULL."""
    top = F.col(numerator) if isinstance(numerator, str) else numerator
    bottom = F.col(denominator) if isinstance(denominator, str) else denominator
    # Decimals would divide to few places, so both become doubles first.
    return F.try_divide(top.cast("double"), bottom.cast("double"))


def round_half_even(c, places: int = 4) -> Column:
    """Round a double to ``places`` decimals, halves to even (1/32 gives 0.0312)."""
    scale = float(10 ** places)
    x = F.col(c) if isinstance(c, str) else c
    return F.rint(x * F.lit(scale)) / F.lit(scale)
