"""Exact percentages and rounding.

Ratios are divided as decimals of 20 digits, which Spark carries to 18
decimal places, so that a true tie at the rounding place is seen as a tie and
a near-tie is not, at any realistic row count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pct_ratio(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("decimal(20,0)") * F.lit(100).cast("decimal(20,0)"), whole.cast("decimal(20,0)"))


def half_up_pct(part: Column, whole: Column, places: int) -> Column:
    """round(100 x part / whole, places), half up; NULL when ``whole`` is 0."""
    return F.round(_pct_ratio(part, whole), places).cast("double")


def half_even_pct(part: Column, whole: Column, places: int) -> Column:
    """round(100 x part / whole, places), half to even; NULL when ``whole`` is 0."""
    return F.bround(_pct_ratio(part, whole), places).cast("double")
