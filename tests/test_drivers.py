"""What drives churn scores, and the skew between sent and stored model inputs."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from churnwise.config import MODEL_INPUTS
from churnwise.operators import drivers, features, skew
from churnwise.operators.model import ModelNotFoundError, probability
from churnwise.plans import model as model_jobs


@pytest.mark.parametrize("rows", [1, 2, 999, 60_000])
def test_lower_medians_are_exact(spark, rows):
    table = spark.range(rows).selectExpr("hash(id) / 7 AS spread", "id % 3 AS tied", "if(id = 0, 5, null) AS rare", "cast(null AS double) AS none")
    expected = {}
    for name, values in table.toPandas().items():
        kept = sorted(v for v in values if v is not None and not math.isnan(v))
        if kept:
            expected[name] = kept[math.ceil(len(kept) / 2) - 1]
    assert drivers.lower_medians(table, ("spread", "tied", "rare", "none")) == expected


def test_contributions_are_score_changes(spark, data_root, work_dir):
    tables_dir = os.path.join(data_root, "sf0.01")
    run = model_jobs.train_model(spark, tables_dir, out_dir=work_dir, params={"numTrees": 5})
    rows = model_jobs.customer_risk_drivers(spark, tables_dir, model_path=run.model_path, out_dir=f"{work_dir}/drivers").collect()
    scored = spark.read.parquet(f"{work_dir}/drivers/scorable")
    typical = {r.feature: r.typical for r in rows}
    assert typical == drivers.lower_medians(scored) and len(rows) == 7 * scored.count()
    found = defaultdict(list)
    for r in rows:
        found[r.customer_id].append(r)
        assert -1 <= r.contribution <= 1 and (r.value != r.typical or r.contribution == 0)
    for name in ("days_since_active", "plan_encoded"):
        changed = probability(run.model, scored.withColumn(name, F.lit(typical[name]))).select("customer_id", F.col("p").alias("q"))
        expected = probability(run.model, scored).join(changed, "customer_id").select("customer_id", F.col("p") - F.col("q")).collect()
        assert {(c, d) for c, d in expected} == {(r.customer_id, r.contribution) for r in rows if r.feature == name}
    for group in found.values():
        if len(group) == 7:
            group.sort(key=lambda r: (-r.contribution, MODEL_INPUTS.index(r.feature)))
            assert [r.rank for r in group] == list(range(1, 8))
    with pytest.raises(ModelNotFoundError):
        model_jobs.customer_risk_drivers(spark, tables_dir, model_path=f"{work_dir}/nowhere")
