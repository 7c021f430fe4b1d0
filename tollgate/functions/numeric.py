"""Small numeric expressions shared by the metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_half_up(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` rounded half up to two places, exactly, in integers.

    Floating-point rounding of the ratio disagrees with decimal rounding on
    some ties, so the rounding is done as
    ``(part * 20000 + whole) div (2 * whole) / 100`` for non-negative counts.
    Null when ``whole`` is 0.
    """
    part = part.cast("long")
    whole = whole.cast("long")
    hundredths = F.when(whole > 0, F.floor((part * 20000 + whole) / (whole * 2)))
    return (hundredths / F.lit(100.0)).cast("double")


def percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` unrounded, 0 when ``whole`` is 0."""
    return F.coalesce(F.try_divide(part.cast("double") * 100.0, whole.cast("double")), F.lit(0.0))


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``, negative when ``earlier`` is later."""
    return F.timestamp_diff("MICROSECOND", earlier, later).cast("double") / F.lit(3.6e9)
