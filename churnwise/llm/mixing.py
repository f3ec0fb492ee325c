"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots, each holding one block of ``block_words`` words.  Slot
k takes the k-th van der Corput point and looks it up in the sources' cumulative
targets, so that every stretch of the mix, short or long, holds the sources in
nearly their target shares.  Each source's documents form a shuffled stream that
is cut into equal blocks; the n-th slot of a source takes its n-th block, and the
stream begins again where a source is to be repeated.

Running positions (of slots in a source, of words in a stream) come from counts
per bucket and a ranking inside each bucket, with about as many buckets as rows
in a bucket, so no task ever sees a whole source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.stored import store

WORD = r"[^\x20\x09-\x0D]+"
# Cells of [0, 1) in which points and sources meet.
_CELLS = 1024
_POINT_BITS = 48


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null; words are what ASCII white space separates."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: float = 3) -> DataFrame:
    """``source_no``, ``source``, ``source_size``, ``target`` and the share [``low``, ``high``) of each source.

    Sources in code-point order, null last, take ``weights`` in turn.  Their targets add up to all
    words; one that would exceed ``most_repeats`` times its source's size stops there, and the
    others share the rest by weight.
    """
    row = Window.orderBy(F.asc_nulls_last("source"))  # one row per source from here on
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    sources = sources.withColumn("source_no", F.row_number().over(row) - 1).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("source_no") % len(weights) + 1)
    )
    # A source is full if its limit lies below what its weight earns of the words that fuller ones leave.
    fullest = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    before, after = fullest.rowsBetween(Window.unboundedPreceding, -1), fullest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    limit = F.col("source_size") * float(most_repeats)
    rate = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    sources = sources.withColumn("rate", rate).withColumn("full", limit <= F.col("rate") * F.col("weight"))
    shared = F.min(F.when(~F.col("full"), F.struct(F.col("source_size") / F.col("weight"), "source_no", "rate"))).over(everything)
    sources = sources.withColumn("target", F.when(F.col("full"), limit).otherwise(shared["rate"] * F.col("weight")))
    so_far = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("target").over(everything)
    return (
        sources.withColumn("high", F.coalesce(F.try_divide(F.sum("target").over(so_far), total), F.lit(0.0)))
        .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("source_no")), F.lit(0.0)))
        .select("source_no", "source", "source_size", "rows", "target", "low", "high")
    )


def _running(df: DataFrame, group: str, bucket: str, order: list, amount: Column, name: str) -> DataFrame:
    """Adds ``name``: sum of ``amount`` over the rows of ``group`` that come before, by bucket and ``order``."""
    sums = df.groupBy(group, bucket).agg(F.sum(amount).alias("in_bucket"))
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(group, bucket, F.coalesce(F.sum("in_bucket").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .join(offsets, [group, bucket])
        .withColumn(name, F.col("inside") + F.col("offset"))
        .drop("inside", "offset", bucket)
    )


def mixture(
    sized: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    most_repeats: float = 3,
    block_words: int = 1024,
    seed: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """The mix of a table with a unique long ``key``, ``source``, ``size`` in words and a long ``mark``.

    Returns the pieces of the mix (``slot``, ``source_no``, ``key``, ``first_word``, ``words``: a slot
    holds these words of these documents, read in the order of ``place``) and the sources' targets.
    Each source's pieces add up to its target, rounded.  Documents without words take no part;
    null is a source like any other; an empty table gives an empty mix.  Documents are shuffled by their
    ``mark``, such as a hash of what they hold, so equal documents give an equal mix whatever their keys.
    """
    spark = sized.sparkSession
    sources, _ = store(source_targets(sized, weights, most_repeats), "sources")
    total, rows = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    slots = math.ceil(total / block_words)

    # Slots: the points 1/2, 1/4, 3/4, 1/8 ... fall into the sources' shares.
    bits = F.lpad(F.bin("id"), _POINT_BITS, "0")
    point = F.conv(F.reverse(bits), 2, 10).cast("double") / F.lit(float(1 << _POINT_BITS))
    points = spark.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * _CELLS))
    shares = sources.where("low < high").select(
        "source_no", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * _CELLS), F.floor(F.col("high") * _CELLS))).alias("cell")
    )
    inside = (F.col("point") >= F.col("low")) & (F.col("point") < F.col("high"))
    owned = points.join(shares, "cell").where(inside).select("slot", "source_no")
    owned = owned.withColumn("bucket", F.floor(F.col("slot") / max(1, math.isqrt(slots))))
    owned = _running(owned, "source_no", "bucket", ["slot"], F.lit(1), "block")
    # Rounding leaves a source a slot or two over or short of its target; those short of it close the mix.
    needed = F.ceil(F.round("target") / block_words)
    held = owned.groupBy("source_no").count()
    short = sources.join(held, "source_no", "left").withColumn("held", F.coalesce("count", F.lit(0))).where(F.col("held") < needed)
    missing = short.select("source_no", F.explode(F.sequence("held", needed - 1)).alias("block"))
    missing = missing.withColumn("slot", F.lit(slots) + F.row_number().over(Window.orderBy("block", "source_no")) - 1)
    schedule = owned.select("slot", "source_no", "block").union(missing.select("slot", "source_no", "block"))

    # Streams: documents in shuffled order, each with the place of its first word.
    placed = (
        sized.where("size > 0")
        .join(sources.drop("rows", "low", "high"), sized.source.eqNullSafe(sources.source))
        .select("key", "size", "source_no", "source_size", F.round("target").cast("long").alias("target"), F.xxhash64("mark", F.lit(seed)).alias("mixed"))
        .withColumn("bucket", F.pmod("mixed", F.lit(max(1, math.isqrt(rows)))))
    )
    placed = _running(placed, "source_no", "bucket", ["mixed", "size", "key"], F.col("size"), "start")
    rounds = F.ceil(F.col("target") / F.col("source_size"))
    pieces = (
        placed.where("target > 0")
        .withColumn("round", F.explode(F.sequence(F.lit(0), rounds.cast("int") - 1)))
        .withColumn("begin", F.col("start") + F.col("round") * F.col("source_size"))
        .withColumn("end", F.least(F.col("begin") + F.col("size"), "target"))
        .where("begin < end")
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words))))
        .withColumn("place", F.greatest("begin", F.col("block") * block_words))
        .withColumn("words", F.least("end", (F.col("block") + 1) * block_words) - F.col("place"))
        .select("source_no", "block", "key", "place", (F.col("place") - F.col("begin")).alias("first_word"), "words")
    )
    return schedule.join(pieces, ["source_no", "block"]), sources
