"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column | str, places: int) -> Column:
    """Round to ``places`` decimals as floor(x * 10^n + 0.5) / 10^n.

    This is the rounding every feature and report uses.  ``F.round`` rounds
    the decimal expansion and can disagree on values that sit just beside a
    tie, so the formula is spelt out on the double.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**places)
    return F.floor(c * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
