"""Connected components of a link table, by alternating star contractions.

Every round re-hangs each node's neighbours on the smallest id around it, so
long chains shrink quickly and the table never holds more rows than the links
it began with.  All steps are joins and aggregations; nothing is gathered on
the driver but a row count and a checksum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.stored import discard, store


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node that is not itself the smallest of its component.

    ``links`` has two long columns ``a`` and ``b`` (either order, repeats and self-links allowed).
    Returns ``node`` and ``component`` (smallest id reachable).  A node without a row is its own
    component; callers use ``coalesce(component, node)``.  No links give an empty table.
    """
    spark = links.sparkSession
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("far"), F.least("a", "b").alias("near")).distinct()
    stars, path = store(stars, "links")
    seen = _checksum(stars)
    while seen[0]:
        shorter, shorter_path = store(_small_star(_large_star(stars)), "links")
        now = _checksum(shorter)
        discard(spark, path)
        stars, path = shorter, shorter_path
        if now == seen:
            break
        seen = now
    return stars.select(F.col("far").alias("node"), F.col("near").alias("component"))


def _large_star(stars: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest id among the node and its neighbours."""
    around = stars.union(stars.select("near", "far")).toDF("node", "other")
    low = around.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
    return around.where("other > node").join(low, "node").select(F.col("other").alias("far"), F.col("low").alias("near"))


def _small_star(stars: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    low = stars.groupBy("far").agg(F.min("near").alias("low"))
    others = stars.join(low, "far").where("near <> low").select(F.col("near").alias("far"), F.col("low").alias("near"))
    return others.union(low.select("far", F.col("low").alias("near"))).distinct()


def _checksum(stars: DataFrame) -> tuple[int, int | None]:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("far", "near"))).first())
