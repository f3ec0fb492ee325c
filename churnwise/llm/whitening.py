"""Whitening of embeddings: uncorrelated leading components of variance one.

Vectors are taken in whole steps, so sums over any number of them are exact.  The
covariance is added up inside the tasks from vectors less their mean; only the finished
matrix, whose size is the square of a vector's length, reaches the driver.  Its leading
components come from spectrum slicing (see ``spectrum``).  The whitened vectors' own
covariance is then measured in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.spectrum import leading_eigenpairs

# Entries beyond this many steps count as this many.
_MOST_STEPS = 1 << 40
# A share of the variance that rounding alone can leave.
_NO_VARIANCE = 1e-13


@dataclass
class Whitening:
    """What whitens vectors of one length."""

    n: int
    sums: list[int]
    vectors: np.ndarray  # one component to a row
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    def apply(self, steps: np.ndarray) -> np.ndarray:
        """Whitened rows; a component without variance gives NaN."""
        spread = np.sqrt(np.where(self.explained > _NO_VARIANCE, self.variances, np.nan))
        return (steps - self.mean) @ self.vectors.T / spread

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """Exact sums over the entries of (n x - S)^2; None where one exceeds a long."""
        sums = np.array(self.sums, object)
        widest = max((abs(int(e) * self.n - s) for edge in (steps.min(0), steps.max(0)) for e, s in zip(edge, self.sums, strict=True)), default=0)
        if widest**2 * max(1, len(sums)) < 1 << 63:
            return ((steps * self.n - sums.astype(np.int64)) ** 2).sum(1).tolist()
        exact = ((steps.astype(object) * self.n - sums) ** 2).sum(1)
        return [int(d) if d < 1 << 63 else None for d in exact]


def _by_length(column: pa.Array, scale: int, shift: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length of vector: the rows that hold usable ones, and their entries in steps."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    entries = pc.list_flatten(column).cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        values = entries[starts[rows][:, None] + np.arange(length)]
        usable = np.isfinite(values).all(1)
        if usable.any():
            steps = np.clip(np.floor(scale * values[usable]), -_MOST_STEPS, _MOST_STEPS)
            yield length, rows[usable], steps.astype(np.int64) + shift


def _added_up(table: DataFrame, part: Callable[[int, np.ndarray], np.ndarray], kind: str, scale: int, shift: int) -> dict[int, np.ndarray]:
    """By length of vector, the sum over all tasks of the matrix that ``part`` makes of some vectors."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, _, steps in _by_length(batch.column(0), scale, shift):
                sums[length] = sums.get(length, 0) + part(length, steps)
        for length, matrix in sums.items():
            rows = pa.array(np.arange(len(matrix)), pa.int32())
            yield pa.record_batch({"length": pa.array([length] * len(matrix), pa.int32()), "i": rows, "sums": pa.array(matrix.tolist())})

    parts = table.select("embedding").mapInArrow(partial, f"length int, i int, sums array<{kind}>")
    total = F.sum(F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value")).alias("total")
    cells = parts.select("length", "i", F.posexplode("sums").alias("j", "value")).groupBy("length", "i", "j").agg(total)
    found: dict[int, dict] = {}
    for r in cells.collect():
        found.setdefault(r.length, {})[r.i, r.j] = int(r.total) if kind == "long" else r.total
    shape = lambda cells: tuple(m + 1 for m in max(cells))
    return {length: np.array([cells[k] for k in sorted(cells)], object if kind == "long" else float).reshape(shape(cells)) for length, cells in found.items()}


def fit_whitening(table: DataFrame, most: int = 8, scale: int = 1024, shift: int = 100_000) -> dict[int, Whitening]:
    """The whitening of each length of vector in ``table``, fitted on all usable vectors of that length."""
    count = lambda _, steps: np.concatenate([[len(steps)], steps.sum(0)])[None]
    totals = {length: (row[0][0], row[0][1:].tolist()) for length, row in _added_up(table, count, "long", scale, shift).items()}
    means = {length: np.array([s / n for s in sums]) for length, (n, sums) in totals.items()}

    def products(length: int, steps: np.ndarray) -> np.ndarray:
        centred = steps - means[length]
        return centred.T @ centred

    models = {}
    for length, cells in _added_up(table, products, "double", scale, shift).items():
        n, sums = totals[length]
        covariance = (cells + cells.T) / (2 * n)
        variances, vectors = leading_eigenpairs(covariance, most)
        trace = float(np.trace(covariance))
        models[length] = Whitening(n, sums, vectors, variances, np.maximum(variances, 0) / trace if trace else 0 * variances)

    # The same sums over the whitened vectors.
    whitened = lambda length, steps: np.nan_to_num(models[length].apply(steps))
    white_means = {k: m[0] / models[k].n for k, m in _added_up(table, lambda k, x: whitened(k, x).sum(0)[None], "double", scale, shift).items()}

    def white_products(length: int, steps: np.ndarray) -> np.ndarray:
        centred = whitened(length, steps) - white_means[length]
        return centred.T @ centred

    for length, cells in _added_up(table, white_products, "double", scale, shift).items():
        model = models[length]
        kept = model.explained > _NO_VARIANCE
        if kept.any():
            model.identity_error = float(np.abs(cells / model.n - np.eye(len(cells)))[np.ix_(kept, kept)].max())
    return models


def whiten(table: DataFrame, most: int = 8, scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """The first ``most`` whitened components of every usable vector, one to a row.

    ``table`` has ``vec_id`` and ``embedding``.  Vectors that are null or empty, or hold null or
    non-finite entries, have no rows; repeated rows are kept.  Each entry c counts as
    floor(``scale`` c) + ``shift`` steps.  Vectors of different lengths are whitened apart, each
    length by its own fit.  ``deviation`` is the sum over the entries of (n x - S)^2, exact, null if
    it exceeds a long; ``explained`` the component's share of the variance; ``identity_error`` the
    largest distance of the whitened vectors' covariance from the identity.  A component without
    variance has a null ``whitened``.  An empty table gives an empty table.
    """
    models = fit_whitening(table, most, scale, shift)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, at, steps in _by_length(batch.column(1), scale, shift):
                model = models[length]
                parts = len(model.variances)
                each = lambda values: np.repeat(np.array(values), parts)
                values = model.apply(steps).ravel()
                yield pa.record_batch(
                    {
                        "vec_id": batch.column(0).take(pa.array(np.repeat(at, parts))),
                        "component": pa.array(np.tile(np.arange(1, parts + 1), len(at)), pa.int32()),
                        "n": pa.array(np.full(len(values), model.n)),
                        "deviation": pa.array(model.deviations(steps), pa.int64()).take(pa.array(each(np.arange(len(at))))),
                        "whitened": pa.array(values, mask=np.isnan(values)),
                        "explained": pa.array(np.tile(model.explained, len(at))),
                        "identity_error": pa.array([model.identity_error] * len(values), pa.float64()),
                    }
                )

    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return table.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(rows, schema)
