"""Exact rounding of ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio_half_away(numerator: Column, denominator_halves: Column) -> Column:
    """Round ``numerator / (denominator_halves / 2)`` to two places, halves away from zero.

    Both inputs are whole numbers (the denominator counted in half units), so the
    rounding is done in integer arithmetic and is exact: 23/40 gives 0.58.
    NULL when the denominator is 0.
    """
    n = numerator.cast("long")
    d = denominator_halves.cast("long")
    magnitude = (F.lit(400) * F.abs(n) + F.abs(d)) / (F.lit(2) * F.abs(d))
    hundredths = F.floor(magnitude)
    return F.when(d != 0, F.signum(n) * F.signum(d) * hundredths / F.lit(100.0) + F.lit(0.0))
