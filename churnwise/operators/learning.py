"""Learning a churn model from labelled feature rows, and comparing models.

One way to learn serves the promotion of a new model, backtests and tuning: plan codes,
scaler and class weights are fitted on the rows that the forest learns from, and on no others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import MODEL_INPUTS, SPLIT_SEED
from churnwise.operators import model as ML
from churnwise.operators import prepare as P

# Fits that run at a time; each is a chain of small jobs that leaves most of a cluster idle.
FITS_AT_ONCE = 4


@dataclass
class ChurnModel:
    """A fitted pipeline with its plan encoding (``plan_encoded``, ``plan_type``)."""

    pipeline: PipelineModel
    classes: DataFrame


def code_plans(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Adds ``plan_encoded``; a plan that is not in ``classes`` gets the code after the last one, and no row drops."""
    codes = classes.select("plan_type", "plan_encoded")
    unknown = codes.agg(F.coalesce(F.max("plan_encoded") + 1, F.lit(0))).first()[0]
    return rows.join(codes, "plan_type", "left").fillna(unknown, ["plan_encoded"])


def _inputs(rows: DataFrame, *others: str) -> DataFrame:
    return rows.select("customer_id", *[F.col(n).cast("double").alias(n) for n in MODEL_INPUTS], *others)


def learn(rows: DataFrame, label: str = "churned", params: dict | None = None) -> ChurnModel:
    """A forest learned from feature rows with a plan, all numeric inputs and ``label`` (0 or 1).

    ``rows`` are read several times, so they should be a stored table.  Without rows there is
    nothing to learn, which is an error.
    """
    classes = P.plan_classes(rows).select("plan_encoded", "plan_type")
    coded = _inputs(code_plans(rows, classes), F.col(label).alias("churned"))
    stats = P.fit_scaler(coded)
    if not stats.first()["rows"]:
        raise ValueError("no rows to learn a churn model from")
    return ChurnModel(ML.fit_model(P.with_class_weight(coded), P.collect_scaler(stats), params), classes)


def score(model: ChurnModel, rows: DataFrame, label: str = "churned") -> DataFrame:
    """``customer_id``, ``label`` and the churn probability ``p`` of every feature row."""
    return ML.probability(model.pipeline, _inputs(code_plans(rows, model.classes), F.col(label).alias("label"))).select(
        "customer_id", "label", "p"
    )


def at_once(task: Callable, arguments: Iterable, most: int = FITS_AT_ONCE) -> list:
    """``task`` of each argument, several at a time; the first error ends the job."""
    with ThreadPoolExecutor(most) as pool:
        return list(pool.map(task, arguments))


def stratified_folds(rows: DataFrame, folds: int, label: str = "churned", seed: int = SPLIT_SEED) -> DataFrame:
    """Adds ``fold`` (0 to ``folds`` - 1); a class's rows are spread over the folds as evenly as their number allows.

    Rows of a class are numbered in the order of a seeded hash, and the number decides the fold, so
    it depends on the data alone.  Numbers come from counts per hash range and a ranking inside
    each range: no task sees a whole class.
    """
    largest = rows.groupBy(label).count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    place = F.xxhash64(F.lit(seed), "customer_id")
    ranged = rows.withColumn("place", place).withColumn("range", F.shiftrightunsigned("place", 64 - P.bucket_bits_for(largest)))
    before = Window.partitionBy(label).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(label, "range").count()
    offsets = counts.select(label, "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy(label, "range").orderBy("place", *[F.asc_nulls_first(c) for c in rows.columns])
    number = F.row_number().over(inside) - 1 + F.col("offset")
    # At most 2^16 ranges for each class.
    return ranged.join(F.broadcast(offsets), [label, "range"]).select(*rows.columns, (number % folds).cast("int").alias("fold"))
