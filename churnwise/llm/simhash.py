"""SimHash near-duplicate groups with multi-index hashing.

Each text becomes a 64-bit fingerprint of its word shingles.  Fingerprints that
differ in at most ``max_bits`` bits are linked, and linked texts form groups.

The search never compares all pairs.  A fingerprint is cut into segments; two
fingerprints within ``max_bits`` must be close in at least one segment, so each
fingerprint looks up a small Hamming ball around its own value in every
segment's table and the complete distance is checked on the matches only.
Equal fingerprints are merged before the search, so thousands of copies cost
one lookup.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.batches import in_small_batches
from churnwise.llm.components import connected_components
from churnwise.llm.stored import store

FINGERPRINT_BITS = 64
HASH_SEED = 42
# Hashes unpacked to bits at a time, which bounds memory on very long texts.
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """Fingerprint of one text as an unsigned integer; 0 for a text without words.

    A-Z are lower-cased, words are what ASCII white space separates, and each shingle of
    ``shingle_words`` words (a shorter text is one shingle) votes with its XXH64 hash.  A bit is
    set if it is set in over half of the votes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, shingles, _HASHES_AT_ONCE):
        hashes = np.fromiter(
            (
                xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED)
                for i in range(start, min(shingles, start + _HASHES_AT_ONCE))
            ),
            np.dtype("<u8"),
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, FINGERPRINT_BITS).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > shingles, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, *keys: str) -> DataFrame:
    """``doc_id``, ``keys`` (longs) and ``fingerprint`` (the 64 bits as a long) of every row of ``docs``."""
    names = ["doc_id", *keys]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *ids, texts = batch.columns
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([*ids, pa.array(prints.view(np.int64))], [*names, "fingerprint"])

    schema = ", ".join(f"{name} long" for name in [*names, "fingerprint"])
    return in_small_batches(docs).select(*(F.col(name).cast("long") for name in names), "text").mapInArrow(hashed, schema)


def segments(max_bits: int, rows: int) -> list[tuple[int, int, int]]:
    """(first bit, width, radius) of each segment.

    Segments are about as wide as the logarithm of the number of fingerprints, so that a lookup
    finds about one stranger.  Radii are dealt so that ``max_bits`` differing bits cannot exceed
    all of them at once; any number of segments gives the same links.
    """
    fitting = FINGERPRINT_BITS // max(13, math.ceil(math.log2(max(2, rows))))
    count = min(max_bits + 1, max(2, fitting))  # one segment alone would have a ball of all near fingerprints
    cuts = [FINGERPRINT_BITS * i // count for i in range(count + 1)]
    shares = [(max_bits + 1) // count + (i < (max_bits + 1) % count) for i in range(count)]
    return [(cuts[i], cuts[i + 1] - cuts[i], shares[i] - 1) for i in range(count)]


def _keys(number: int, first: int, width: int, radius: int) -> tuple[Column, Column]:
    """A fingerprint's entry in a segment's table, and the entries it looks up there."""
    own = F.col("fingerprint")
    if width < FINGERPRINT_BITS:
        own = F.shiftrightunsigned(own, first).bitwiseAND(F.lit((1 << width) - 1))
    flips = [sum(1 << bit for bit in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]

    def entry(value: Column) -> Column:
        return F.struct(F.lit(number).alias("segment"), value.cast("long").alias("value"))

    return entry(own), F.transform(F.array(*map(F.lit, flips)), lambda flip: entry(own.bitwiseXOR(flip)))


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has one row per distinct ``fingerprint``.
    """
    parts = [_keys(number, *segment) for number, segment in enumerate(segments(max_bits, prints.count()))]
    tables, probes = zip(*parts, strict=True)
    table = prints.select(F.col("fingerprint").alias("b"), F.explode(F.array(*tables)).alias("key")).select("b", "key.*")
    probe = prints.select(F.col("fingerprint").alias("a"), F.explode(F.concat(*probes)).alias("key")).select("a", "key.*")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return probe.join(
        table, (probe.segment == table.segment) & (probe.value == table.value) & near
    ).select("a", "b")


def _linked(prints: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """``fingerprint``, ``first`` (an aggregate of its rows) and ``component`` of every distinct fingerprint."""
    distinct, _ = store(prints.groupBy("fingerprint").agg(first.alias("first")), "fingerprints")
    linked = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    return distinct.join(linked, distinct.fingerprint == linked.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest doc_id that links reach, the document's own included.  Null
    and empty texts have fingerprint 0 and link like any other; repeated rows are kept; an empty
    table gives an empty result; other columns of ``docs`` are ignored.  A null doc_id is never a
    component's smallest unless all its ids are null.
    """
    prints, _ = store(fingerprints(docs, shingle_words), "fingerprints")
    grouped = _linked(prints, F.min("doc_id"), max_bits)
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each near-duplicate group of ``docs``: the one with the smallest ``doc_id``.

    Groups are made of rows, so rows that share an id, or have none, are kept or dropped by their
    texts like any others.  A row without an id stays only if its whole group has none.
    """
    # Written once, so that the key stays with its row.
    rows, _ = store(docs.withColumn("row", F.monotonically_increasing_id()), "keyed-documents")
    prints, _ = store(fingerprints(rows, shingle_words, "row"), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = _linked(prints, first, max_bits).groupBy("component").agg(F.min("first").alias("first"))
    return rows.join(kept.select("first.row"), "row", "left_semi").select(*docs.columns)
