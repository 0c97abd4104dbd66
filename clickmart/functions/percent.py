"""Exact half-up percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half up to one decimal, as a double.

    Computed in integer arithmetic, ``floor((2000 * part + whole) / (2 * whole))``
    tenths, so no binary fraction can tip a value across a rounding edge.
    Null when ``whole`` is 0 or null. Both inputs are non-negative counts.
    """
    n = part.cast("bigint")
    d = whole.cast("bigint")
    numerator = F.lit(2000) * n + d
    denominator = F.lit(2) * d
    tenths = (numerator - F.pmod(numerator, denominator)) / denominator
    return F.when(d > 0, tenths / F.lit(10.0))
