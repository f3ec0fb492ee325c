"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(text: Column) -> Column:
    """``text`` without white space of any kind at either end (``trim`` removes spaces only)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
