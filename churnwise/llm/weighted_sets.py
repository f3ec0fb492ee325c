"""Document fingerprints by consistent weighted sampling of word counts.

A text is a set of words weighted by how often they occur: the n-th occurrence of a word is an
element of weight one.  Every element throws darts, round by round, each at one of the
fingerprint's places and at a height in its round that depend on the element and the round only.
The lowest dart of a place is a fair draw: two texts draw the same sample with a probability equal
to their generalised Jaccard similarity, the sum of smaller weights over that of larger ones.

All steps are DataFrame expressions.  Words are counted and sampled where a
text lies; only fingerprints travel.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.stored import store

#: Places of a fingerprint: the standard error of a likeness is 0.044 at most.
SAMPLES = 128
# Darts that a text throws for each place, at least.  A place stays without one once in 10 ** 13 places;
# darts of later rounds are never the lowest of a place that has one.
_DARTS = 32
# Places that are collected together.
_BAND = 8
#: What separates words: ASCII white space.
GAPS = r"[\x20\x09-\x0D]+"
# Bits of a dart's height within its round; the lowest of them are the name of a sample.
_HEIGHT_BITS, _NAME_BITS = 44, 20
_DIGITS = _NAME_BITS // 4


def darts(texts: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """``keys``, ``place`` and ``height`` of all darts of the texts' words; lower bits of a height name the element."""
    words = F.split(F.coalesce("text", F.lit("")), GAPS)
    split = texts.select(*keys, words.alias("words")).select(*keys, F.size("words").alias("total"), F.explode("words").alias("word"))
    terms = split.groupBy(*keys, "total", F.xxhash64("word").alias("term")).agg(F.count("*").alias("n"))
    # Rounds that give the text enough darts; each of a word's n occurrences throws one in every round.
    rounds = F.ceil(F.lit(samples * _DARTS) / F.col("total"))
    thrown = terms.select(*keys, "term", "n", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") * rounds - 1)).alias("dart"))
    turned = thrown.select(*keys, "term", F.expr("dart div n").alias("turn"), (F.col("dart") % F.col("n")).alias("occurrence"))
    return turned.select(*keys, "turn", F.xxhash64("term", "turn", "occurrence").alias("bits")).select(
        *keys,
        (F.shiftrightunsigned("bits", _HEIGHT_BITS) % samples).cast("int").alias("place"),
        F.shiftleft("turn", _HEIGHT_BITS).bitwiseOR(F.col("bits").bitwiseAND(F.lit((1 << _HEIGHT_BITS) - 1))).alias("height"),
    )


def fingerprints(texts: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """``keys`` and ``samples`` (array of ints) of every row of ``texts``, whose ``keys`` are unique.

    Words are what ASCII white space separates.  Null texts and texts without words have one empty
    word, so they equal each other and nothing else.  An empty table gives an empty result; other
    columns are ignored.
    """
    lowest = darts(texts, keys, samples).groupBy(*keys, "place").agg(F.min("height").alias("height"))
    # Places are put side by side first, as collecting each by itself takes longer than throwing the darts.
    name = F.col("height").bitwiseAND(F.lit((1 << _NAME_BITS) - 1)).cast("int")
    beside = [F.max(F.when(F.col("place") % _BAND == i, name)) for i in range(_BAND)]
    bands = lowest.groupBy(*keys, F.floor(F.col("place") / _BAND).alias("band")).agg(F.array(*beside).alias("names"))
    parts = bands.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("band", "names"))).alias("parts"))
    return parts.select(*keys, F.slice(F.flatten("parts.names"), 1, samples).alias("samples"))


def likeness(left: Column | str, right: Column | str) -> Column:
    """Share of equal samples: an estimate of the generalised Jaccard similarity, from 0 to 1."""
    equal = F.zip_with(left, right, lambda a, b: (a == b).cast("int"))
    return F.aggregate(equal, F.lit(0), lambda total, same: total + same) / F.size(left)


def as_text(samples: Column | str) -> Column:
    """A fingerprint as five hexadecimal digits for each sample."""
    return F.array_join(F.transform(samples, lambda s: F.lpad(F.lower(F.hex(s)), _DIGITS, "0")), "")


def packed(samples: Column | str) -> Column:
    """A fingerprint of an even number of samples in as many bits as they have, to be stored or sent."""
    return F.unhex(as_text(samples))


def unpacked(fingerprint: Column | str) -> Column:
    """The samples of a ``packed`` fingerprint, each as its hexadecimal digits."""
    digits = F.lower(F.hex(fingerprint))
    places = F.sequence(F.lit(0), (F.length(digits) / _DIGITS).cast("int") - 1)
    return F.transform(places, lambda i: F.substring(digits, i * _DIGITS + 1, F.lit(_DIGITS)))


def neighbours(docs: DataFrame, row: str = "row") -> DataFrame:
    """``row``, ``doc_id``, ``n_chars`` (code points) and ``next_row``: the next document in descending ``doc_id``.

    The last document is followed by the first.  Needs a unique ``row``; equal ids follow each other
    by ``row``, null ids come last.  Only ids and lengths are sorted.
    """
    order = [F.desc_nulls_last("doc_id"), F.asc(row)]
    sized = docs.select(row, "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"))
    # Ranges in order, with places that rise within a range.
    placed = sized.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    placed, _ = store(placed, "order")
    placed = placed.withColumn("range", F.shiftright("at", 33))
    around = Window.orderBy("range")  # one row per range
    after = F.coalesce(F.lead("first").over(around), F.first("first").over(Window.orderBy("range")))
    ranges = placed.groupBy("range").agg(F.min_by(row, "at").alias("first")).select("range", after.alias("wrapped"))
    follower = F.lead(row).over(Window.partitionBy("range").orderBy("at"))
    return (
        placed.withColumn("follower", follower)
        .join(ranges, "range")
        .select(row, "doc_id", "n_chars", F.coalesce("follower", "wrapped").alias("next_row"))
    )


def edited_texts(docs: DataFrame, following: DataFrame, row: str = "row", partition_chars: int = 8_000_000) -> DataFrame:
    """``row``, ``text`` and ``edited``: each text with its last half taken from the next document.

    The last half (rounded down, in code points) is replaced by as many leading code points of the
    next document, or by all of it if that is shorter.  ``following`` comes from ``neighbours``.  A text
    travels once, to its own row; of its copy for the row before it only the needed part does.
    Partitions hold about ``partition_chars`` of text, so that counting their words fits in memory.
    """
    chars = following.agg(F.coalesce(F.sum("n_chars"), F.lit(0))).first()[0]
    partitions = max(1, math.ceil(chars / partition_chars))
    # Both joins read the same shuffle of the texts.
    texts = docs.select(row, F.coalesce("text", F.lit("")).alias("text")).repartition(partitions, row)
    half = F.floor(F.col("n_chars") / 2).cast("int")
    wanted = following.select(F.col("next_row").alias(row), F.col(row).alias("to"), half.alias("half"))
    tails = texts.join(wanted, row).select("to", F.substring("text", F.lit(1), F.col("half")).alias("tail"))
    own_half = F.length("text") - F.floor(F.length("text") / 2)
    head = F.substring("text", F.lit(1), own_half.cast("int"))
    tails = tails.repartition(partitions, "to")
    return texts.join(tails, texts[row] == tails["to"]).select(row, "text", F.concat(head, "tail").alias("edited"))
