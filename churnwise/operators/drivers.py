"""What drives a churn score: how it changes when one input at a time is that of a typical customer."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import MODEL_INPUTS
from churnwise.operators.model import probability


def lower_medians(rows: DataFrame, names: tuple[str, ...] = MODEL_INPUTS, accuracy: int = 10_000) -> dict[str, float]:
    """The exact lower median (place ceil(n / 2) of n ascending values) of each column, NULLs left out.

    Quantile sketches first give two values that enclose the median.  Only the values between them,
    a few in ``accuracy``, are then counted and ranked, so no task holds a whole column.
    """
    margin = 2 / accuracy
    around = [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)]
    ends = rows.agg(*[F.percentile_approx(F.col(n).cast("double"), around, 4 * accuracy).alias(n) for n in names]).first()
    named = F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).cast("double").alias("value")) for n in names])
    end = lambda i: F.create_map(*[x for n in names for x in (F.lit(n), F.lit(ends[n][i] if ends[n] else None))])[F.col("name")]
    # Values outside the enclosure are counted at its ends.
    place = F.when(F.col("value") < end(0), F.lit(float("-inf"))).when(F.col("value") > end(1), F.lit(float("inf"))).otherwise(F.col("value"))
    counts = rows.select(F.explode(named).alias("v")).select("v.*").where("value is not null").groupBy("name", place.alias("value")).count()
    ranked = counts.select(
        "name",
        "value",
        F.sum("count").over(Window.partitionBy("name").orderBy("value")).alias("up_to"),
        F.sum("count").over(Window.partitionBy("name")).alias("n"),
    )
    found = ranked.where(F.col("up_to") >= F.ceil(F.col("n") / 2)).groupBy("name").agg(F.min("value").alias("median"))
    return {r["name"]: r["median"] for r in found.collect()}


def risk_drivers(model: PipelineModel, rows: DataFrame, typical: dict[str, float]) -> DataFrame:
    """For each row and model input: its ``value``, the ``typical`` one, what it adds to the churn probability, and its rank.

    ``contribution`` is the row's probability minus the one that the model gives when only this
    input is typical.  Rank 1 is the largest; ties rank in model order.  Each row is scored once
    for every input, where it lies: nothing is shuffled.
    """
    own = {name: f"own_{name}" for name in MODEL_INPUTS}
    scored = probability(model, rows).withColumnRenamed("p", "score").withColumnsRenamed(own)
    for name in MODEL_INPUTS:
        inputs = [(F.lit(typical[name]) if n == name else F.col(own[n])).alias(n) for n in MODEL_INPUTS]
        changed = probability(model, scored.select("*", *inputs)).drop(*MODEL_INPUTS)
        scored = changed.withColumn(f"without_{name}", F.col("score") - F.col("p")).drop("p")
    drivers = [
        F.struct(
            (0.0 - F.col(f"without_{name}")).alias("order"),
            F.lit(i).alias("position"),
            F.lit(name).alias("feature"),
            F.col(own[name]).alias("value"),
            F.lit(typical[name]).alias("typical"),
            F.col(f"without_{name}").alias("contribution"),
        )
        for i, name in enumerate(MODEL_INPUTS)
    ]
    ranked = scored.select("customer_id", F.posexplode(F.array_sort(F.array(*drivers))).alias("place", "driver"))
    return ranked.select(
        "customer_id", "driver.feature", "driver.value", "driver.typical", "driver.contribution", (F.col("place") + 1).alias("rank")
    )
