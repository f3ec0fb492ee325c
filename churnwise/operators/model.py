"""The churn model: a Spark ML pipeline that scores raw (unscaled) model inputs.

Stages, saved together as one ``PipelineModel``:

1. a ``SQLTransformer`` holding the train-only scaler statistics as double
   literals, which standardizes the seven inputs;
2. a ``VectorAssembler`` of the scaled inputs in model order;
3. a class-weighted ``RandomForestClassifier``.

The plan encoding (plan name -> code) is stored beside the pipeline, so a
stored model carries everything needed to score a feature row or a request.
Scoring is ``PipelineModel.transform`` followed by built-in column
expressions; no Python runs per row.
"""

from __future__ import annotations

import math
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.config import FOREST_PARAMS, MODEL_INPUTS, TUNED_THRESHOLD
from churnwise.functions.numeric import round_half_up
from churnwise.functions.tiers import churn_flag, risk_tier

# Bins per input for split candidates: room for every recency day of a
# 90-day window and for the plan codes.
MAX_BINS = 128
# The number of partitions that training rows are arranged into follows the rows alone, so the
# same seed gives the same forest whatever the input partitioning was.  Every partition sends
# histograms of all the nodes that grow, so small partitions cost more than they gain.
LEAST_PARTITIONS, ROWS_PER_PARTITION = 8, 250_000
# Trees that may grow deeper remember each row's node instead of walking there anew at every level.
WALKED_DEPTH = 8

SCALED_PREFIX = "scaled_"
# Tells the forest that the label has two classes even where the train rows hold one.
_TWO_CLASSES = {"ml_attr": {"type": "binary", "name": "label"}}


class ModelNotFoundError(FileNotFoundError):
    """No stored model at the given path."""


def scaler_transformer(stats: list[tuple[str, float, float]]) -> SQLTransformer:
    """Standardize each input as ``(x - mean) / scale`` with the fitted statistics."""
    terms = ", ".join(
        f"(CAST(`{name}` AS DOUBLE) - ({mean!r})) / ({scale!r}) AS `{SCALED_PREFIX}{name}`"
        for name, mean, scale in stats
    )
    return SQLTransformer(statement=f"SELECT *, {terms} FROM __THIS__")


def forest(params: dict | None = None, weight_col: str = "weight") -> RandomForestClassifier:
    """The forest with the project's settings; ``params`` overrides them."""
    settings = {**FOREST_PARAMS, **(params or {})}
    settings.setdefault("cacheNodeIds", settings["maxDepth"] > WALKED_DEPTH)
    return RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol=weight_col,
        maxBins=MAX_BINS,
        **settings,
    )


def partitions_for(rows: int) -> int:
    """Partitions that so many training rows are arranged into."""
    return max(LEAST_PARTITIONS, math.ceil(rows / ROWS_PER_PARTITION))


def fit_model(train: DataFrame, stats: list[tuple[str, float, float]], params: dict | None = None) -> PipelineModel:
    """Fit scaler -> assembler -> forest on raw train rows with ``churned`` and ``weight``.

    Rows are hash-partitioned by customer to a count that follows the rows and sorted within
    partitions, so bootstrap samples, and hence the forest, repeat for the
    same data and seed.
    """
    assembler = VectorAssembler(inputCols=[f"{SCALED_PREFIX}{n}" for n in MODEL_INPUTS], outputCol="features")
    pipeline = Pipeline(stages=[scaler_transformer(stats), assembler, forest(params)])
    arranged = (
        train.select("customer_id", *[F.col(n).cast("double") for n in MODEL_INPUTS], "weight",
                     F.col("churned").cast("double").alias("label", metadata=_TWO_CLASSES))
        .repartition(partitions_for(train.count()), "customer_id")
        .sortWithinPartitions("customer_id", *MODEL_INPUTS)
    )
    return pipeline.fit(arranged)


def feature_importances(model: PipelineModel) -> list[tuple[int, str, float]]:
    """(position, input, importance) of the fitted forest, in model order."""
    rf = model.stages[-1]
    values = rf.featureImportances.toArray()
    return [(i, name, float(values[i])) for i, name in enumerate(MODEL_INPUTS)]


def probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` plus ``p``, the forest's probability of churn (mean of the trees' class shares).

    Only the input rows' own columns and ``p`` come out; the scaled inputs
    and vectors stay inside the plan.
    """
    keep = rows.columns
    inputs = rows.select(*keep)
    scored = model.transform(inputs)
    return scored.select(*keep, vector_to_array("probability")[1].alias("p"))


def predictions(scored: DataFrame, threshold: float = TUNED_THRESHOLD, id_col: str = "customer_id") -> DataFrame:
    """Service records from ``p``: id as text, probability to 4 places, flag and tier."""
    return scored.select(
        F.col(id_col).cast("string").alias("customer_id"),
        round_half_up("p", 4).alias("churn_prob"),
        churn_flag("p", threshold).alias("churn_flag"),
        risk_tier("p").alias("risk_tier"),
    )


def score_items(model: PipelineModel, items: DataFrame, threshold: float = TUNED_THRESHOLD) -> DataFrame:
    """Service records of validated items, keeping ``request_id`` and ``position``."""
    scored = probability(model, items.select("request_id", "position", "customer_id", *MODEL_INPUTS))
    return scored.select(
        "request_id",
        "position",
        "customer_id",
        round_half_up("p", 4).alias("churn_prob"),
        churn_flag("p", threshold).alias("churn_flag"),
        risk_tier("p").alias("risk_tier"),
    )


def save_model(spark: SparkSession, model: PipelineModel, classes: DataFrame, path: str) -> None:
    """Store the pipeline and the plan encoding under ``path`` (replacing what was there)."""
    model.write().overwrite().save(f"{path}/pipeline")
    classes.select("plan_encoded", "plan_type").coalesce(1).write.mode("overwrite").json(f"{path}/plan_classes")


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, DataFrame]:
    """Load a stored pipeline and its plan encoding; a missing path is a clear error."""
    try:
        model = PipelineModel.load(f"{path}/pipeline")
        classes = spark.read.schema("plan_encoded int, plan_type string").json(f"{path}/plan_classes")
    except Exception as exc:  # the JVM raises several kinds for a missing or unreadable folder
        if path.startswith("/") and not os.path.exists(path):
            raise ModelNotFoundError(f"no stored churn model at {path!r}") from exc
        raise ModelNotFoundError(f"cannot load the churn model stored at {path!r}: {exc}") from exc
    return model, classes
