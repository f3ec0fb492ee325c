"""Near-duplicate embeddings by a PCA-ordered, tiled comparison.

Vectors are scaled to unit norm and turned onto the principal axes of the whole
table, so that the first coordinates hold most of every product.  Sorted along
the first axis they are cut into tiles of equal size.  Two tiles are compared
only if they lie close enough on that axis, and inside a pair of tiles the
product is built up from the leading coordinates: what the others can still add
is at most the product of the two remaining lengths, so a pair is dropped as
soon as it cannot reach the threshold.  The result is exact.  Vectors of different
lengths have no cosine, so each length present has axes and tiles of its own.

Every tile is stored once, as one row, and tasks read the tiles they compare from
there, so that the space taken grows with the table and not with the pairs of tiles.

Tile pairs report link counts and one link towards each local group's smallest
member, never the pairs themselves, so dense groups cost no extra rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.batches import in_small_batches
from churnwise.llm.components import connected_components
from churnwise.llm.stored import store

# Bins along the first axis, over [-1, 1]; the histogram's size does not depend on the data.
_BINS = 1 << 16
# Columns of a stored tile.
_TILE = ["tile", "end", "nodes", "copies", "units"]
# Most bytes of a tile's vectors, and how many rows of two tiles are multiplied at a time.
_TILE_BYTES, _PART_ROWS = 4 << 20, 2048
# Rounding slack of bounds and sums of products of unit vectors.
_SLACK = 1e-12


def similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    tile_rows: int = 8192,
    leading: tuple[int, ...] = (16, 32),
) -> DataFrame:
    """Links of cosine ``threshold`` or more among all rows of ``vectors`` (``vec_id``, ``embedding``).

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly) and
    ``component_id`` (smallest vec_id reachable, its own included).  Null vectors, zero vectors and
    those with a null or non-finite component link with nothing; all others are compared with every
    vector of the same length.  Tiles have ``tile_rows`` rows, or fewer where vectors are long.  Repeated rows count as vectors of their own; an empty table gives an
    empty result.  ``leading`` lists after how many coordinates pairs are tested against the threshold.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    classes, _ = store(
        rows.where(finite & F.exists("embedding", lambda x: x != 0))
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )
    length = F.size("embedding")
    widths = sorted(row[0] for row in classes.select(length).distinct().collect())
    if not widths:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))

    links = [_tile_links(classes.where(length == width), width, threshold, tile_rows, leading) for width in widths]
    found, _ = store(reduce(DataFrame.union, links), "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))

    grouped = (
        classes.join(counts, "node", "left")
        .join(linked, "node", "left")
        .select(
            "embedding",
            "first_id",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    result = grouped.join(smallest, "component").select("embedding", "n_links", "component_id")
    return rows.join(result, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, scaled to length 1 without overflow on very large or small values."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(classes: DataFrame, width: int) -> np.ndarray:
    """Principal axes of all unit vectors of one length, strongest first, as columns.

    Tasks send sums of products; what reaches the driver is one matrix of width x width.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            unit = _matrix(batch.column(0), width)
            total += (unit * batch.column(1).to_numpy()[:, None]).T @ unit
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], ["products"])

    sums = (
        classes.select("embedding", "copies")
        .mapInArrow(products, "products array<double>")
        .select(F.posexplode("products").alias("place", "product"))
        .groupBy("place")
        .agg(F.sum("product").alias("product"))
    )
    moments = np.zeros(width * width)
    for place, product in sums.collect():
        moments[place] = product
    return np.linalg.eigh(moments.reshape(width, width))[1][:, ::-1]


def _strips(counts: np.ndarray, tile_rows: int, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut the first axis into strips of about one tile; a bin with more rows gets several tiles.

    Returns for each bin its strip, and for each strip its first tile, its number of tiles and the
    last strip whose vectors can still lie within ``reach``.
    """
    strip = np.zeros(len(counts), np.int64)
    sizes, first_bins = [0], [0]
    for i, n in enumerate(counts):
        if sizes[-1] and sizes[-1] + n > tile_rows:
            sizes.append(0)
            first_bins.append(i)
        sizes[-1] += int(n)
        strip[i] = len(sizes) - 1
    tiles = np.maximum(1, -(-np.array(sizes) // tile_rows))
    first_tile = np.concatenate([[0], np.cumsum(tiles)[:-1]])
    starts = np.array(first_bins)
    ends = np.append(starts[1:], len(counts))
    last = np.searchsorted(starts, ends + np.ceil(reach * len(counts) / 2), side="right") - 1
    return strip, first_tile, tiles, last


def _tile_links(classes: DataFrame, width: int, threshold: float, tile_rows: int, leading: tuple[int, ...]) -> DataFrame:
    """``node``, ``links`` (rows linked in one pair of tiles) and ``root`` (a linked node) of the classes."""
    axes = principal_axes(classes, width)

    def bins(unit_first: np.ndarray) -> np.ndarray:
        return np.clip((unit_first + 1) / 2 * _BINS, 0, _BINS - 1).astype(np.int64)

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = np.ascontiguousarray(_matrix(batch.column(2), width) @ axes)
            packed = pa.array([row.tobytes() for row in unit], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(bins(unit[:, 0])), packed], ["node", "copies", "bin", "unit"]
            )

    placed = classes.select("node", "copies", "embedding").mapInArrow(turned, "node long, copies long, bin long, unit binary")
    placed, _ = store(placed, "turned-vectors")
    counts = np.zeros(_BINS, np.int64)
    for place, n in placed.groupBy("bin").count().collect():  # at most _BINS rows
        counts[place] = n
    # Unit vectors of this cosine are at most so far apart, and no farther along any axis.
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + _SLACK
    strip, first_tile, tiles, last = _strips(counts, max(1, min(tile_rows, _TILE_BYTES // (8 * width))), reach)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector with its tile and the last tile that its tile meets."""
        for batch in batches:
            own = strip[batch.column(2).to_numpy()]
            tile = first_tile[own] + batch.column(0).to_numpy() % tiles[own]
            end = first_tile[last[own]] + tiles[last[own]] - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(3), pa.array(tile), pa.array(end)],
                ["node", "copies", "unit", "tile", "end"],
            )

    def gathered(table: pa.Table) -> pa.Table:
        numbers = [[table.column(name).to_numpy().tobytes()] for name in ("node", "copies")]
        units = [b"".join(table.column("unit").to_pylist())]
        return pa.table([table.column("tile")[:1], table.column("end")[:1], *map(pa.array, numbers), pa.array(units, pa.binary())], _TILE)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):  # a row holds two whole tiles
                row = [column[i].as_py() for column in batch.columns]
                one, other = row[: len(_TILE)], row[len(_TILE) :]
                same = one[0] == other[0]
                found = tile_links(_unpacked(*one[2:], width), None if same else _unpacked(*other[2:], width), threshold, leading)
                yield pa.RecordBatch.from_arrays([*map(pa.array, found)], ["node", "links", "root"])

    stored, _ = store(
        placed.mapInArrow(dealt, "node long, copies long, unit binary, tile long, end long")
        .repartition(int(tiles.sum()), "tile")
        .groupBy("tile")
        .applyInArrow(gathered, "tile long, end long, nodes binary, copies binary, units binary"),
        "vector-tiles",
    )
    others = stored.toDF(*[f"other_{name}" for name in _TILE])
    in_reach = F.greatest("tile", "other_tile") <= F.least("end", "other_end")
    # Of the two orders of a pair one is kept, in turns, so that all tasks have a like share.
    even = (F.col("tile") + F.col("other_tile")) % 2 == 0
    once = (F.col("tile") == F.col("other_tile")) | ((F.col("tile") < F.col("other_tile")) == even)
    # The hint has tasks read both sides where they are stored, without an exchange.
    pairs = stored.join(others.hint("shuffle_replicate_nl"), in_reach & once)
    return in_small_batches(pairs).mapInArrow(compared, "node long, links long, root long")


def _unpacked(nodes: bytes, copies: bytes, units: bytes, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.frombuffer(nodes, np.int64), np.frombuffer(copies, np.int64), np.frombuffer(units).reshape(-1, width)


def tile_links(
    one: tuple[np.ndarray, ...], other: tuple[np.ndarray, ...] | None, threshold: float, leading: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes with links between two tiles (or inside ``one``), how many rows each links with, and a node it reaches.

    A tile is its nodes, their copies and their unit vectors.  Pairs are found for a part of both
    tiles at a time and only counted, so a dense group takes no more memory than a part does.
    """
    left, right = one[2], (other or one)[2]
    node, copies = (np.concatenate(both) for both in zip(one[:2], other[:2])) if other else one[:2]
    links, reached = np.zeros(len(node), np.int64), [np.zeros((2, 0), np.int64)]
    for i in range(0, len(left), _PART_ROWS):
        for j in range(0 if other else i, len(right), _PART_ROWS):
            a, b = linked_pairs(left[i : i + _PART_ROWS], right[j : j + _PART_ROWS], threshold, leading)
            a, b = a + i, b + j + (len(left) if other else 0)
            a, b = a[a < b], b[a < b]
            if len(a):
                links += (np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))).astype(np.int64)
                root = local_roots(len(node), a, b)
                moved = np.nonzero(root != np.arange(len(node)))[0]
                reached.append(np.stack([moved, root[moved]]))
    some = links > 0
    return node[some], links[some], node[local_roots(len(node), *np.concatenate(reached, 1))][some]


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float, leading: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of unit rows whose product reaches ``threshold``, stopping early where it cannot."""
    width = left.shape[1]
    cuts = [c for c in leading if c < width]
    first = cuts[0] if cuts else width
    rest = lambda rows, cut: np.linalg.norm(rows[:, cut:], axis=1)
    # The bound of what is left rides along as one more coordinate of the first product.
    right_lead = np.column_stack([right[:, :first], rest(right, first)]).T
    found_a, found_b = [], []
    for start in range(0, len(left), 256):
        part = left[start : start + 256]
        a, b = np.nonzero(np.column_stack([part[:, :first], rest(part, first)]) @ right_lead >= threshold - _SLACK)
        so_far, done = np.einsum("ij,ij->i", part[a, :first], right[b, :first]), first
        for cut in [*cuts[1:], width]:
            so_far = so_far + np.einsum("ij,ij->i", part[a, done:cut], right[b, done:cut])
            bound = so_far + rest(part, cut)[a] * rest(right, cut)[b] if cut < width else so_far
            keep = bound >= threshold - (_SLACK if cut < width else 1e-15)
            a, b, so_far, done = a[keep], b[keep], so_far[keep], cut
        found_a.append(a + start)
        found_b.append(b)
    return np.concatenate(found_a or [np.zeros(0, np.int64)]), np.concatenate(found_b or [np.zeros(0, np.int64)])


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index that each of ``n`` nodes reaches over the links ``a``-``b``."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    return root
