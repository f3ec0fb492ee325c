"""Attaching one-row summaries (totals, counts) to other tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "_one"


def with_single_row(df: DataFrame, *summaries: DataFrame) -> DataFrame:
    """Add the columns of each one-row ``summary`` (a global aggregate) to every row of ``df``.

    Each summary is broadcast and matched on a constant key, so ``df`` keeps its
    partitioning and is never shuffled for the join.
    """

    def attach(left: DataFrame, summary: DataFrame) -> DataFrame:
        return left.join(F.broadcast(summary.withColumn(_KEY, F.lit(0))), _KEY, "inner")

    return reduce(attach, summaries, df.withColumn(_KEY, F.lit(0))).drop(_KEY)
