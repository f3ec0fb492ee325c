import os

import pytest
from pyspark.sql import functions as F

from churnwise.config import MODEL_INPUTS
from churnwise.operators import model as ML
from churnwise.plans import model as jobs

FEW_TREES = {"numTrees": 10}


@pytest.fixture(scope="module")
def run(spark, data_root, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("chain"))
    return jobs.train_model(spark, os.path.join(data_root, "sf0.01"), out_dir=out, params=FEW_TREES)


def test_preparation_laws(spark, run):
    prep = run.preparation
    kept = prep.feature_rows - prep.quarantined_rows
    test = prep.prepared.where(F.col("split") == "test").count()
    assert test == -(-kept // 5)
    scaled = spark.read.parquet(f"{prep.out_dir}/splits").where(F.col("split") == "train").toPandas()
    for name in MODEL_INPUTS:
        assert abs(scaled[name].mean()) < 1e-9
        assert abs(scaled[name].std(ddof=0) - 1) < 1e-9 or scaled[name].std(ddof=0) < 1e-9


def test_forest_settings_and_importances(run):
    rf = run.model.stages[-1]
    assert rf.getNumTrees == 10 and rf.getOrDefault("maxDepth") == 8
    assert all(t.depth <= 8 for t in rf.trees)
    imp = run.importances.collect()
    assert sorted(r["rank"] for r in imp) == list(range(1, 8))
    assert abs(sum(r["importance"] for r in imp) - 1) <= 0.0005
    text = open([os.path.join(f"{run.preparation.out_dir}/importances", f) for f in
                 os.listdir(f"{run.preparation.out_dir}/importances") if f.startswith("part")][0]).read()
    assert text.startswith("{") and len(eval(text)) == 7


def test_evaluation_is_well_above_chance(spark, run):
    ev = jobs.evaluate_model(spark, run)
    assert ev.roc_auc >= 0.75
    p = jobs._score_test_split(spark, run)
    assert p.where((F.col("p") < 0) | (F.col("p") > 1)).count() == 0
    assert p.where(F.col("prediction") != (F.col("p") > 0.5).cast("int")).count() == 0


def test_saved_model_scores_the_same(spark, run, tmp_path):
    path = str(tmp_path / "model")
    ML.save_model(spark, run.model, run.preparation.classes, path)
    loaded, classes = ML.load_model(spark.newSession(), path)
    rows = run.preparation.prepared.select("customer_id", *MODEL_INPUTS)
    a = ML.probability(run.model, rows).withColumnRenamed("p", "a")
    both = ML.probability(loaded, a)
    assert both.where(F.col("a") != F.col("p")).count() == 0
    assert classes.count() == run.preparation.classes.count()


def test_missing_model_path_is_clear(spark, tmp_path):
    with pytest.raises(ML.ModelNotFoundError, match="no stored churn model"):
        ML.load_model(spark, str(tmp_path / "nowhere"))


def test_table_and_request_routes_agree(spark, run):
    import json

    from churnwise.operators import requests as R
    from churnwise.sources.tables import SCORE_REQUESTS_SCHEMA

    in_rules = (
        (F.col("days_since_active") >= 0) & (F.col("weekly_event_rate") >= 0) & (F.col("tenure_days") >= 0)
        & (F.col("total_session_mins") >= 0) & F.col("feature_breadth").between(0, 1)
        & (F.col("plan_encoded") <= 2)  # dirty plan names get codes above 2, which requests may not carry
    )
    prepared = run.preparation.prepared.where(in_rules)
    rows = prepared.orderBy("customer_id").limit(25).select("customer_id", *MODEL_INPUTS).collect()
    assert len(rows) == 25
    table = spark.createDataFrame(rows, run.preparation.prepared.select("customer_id", *MODEL_INPUTS).schema)
    direct = ML.predictions(ML.probability(run.model, table)).collect()
    requests = spark.createDataFrame(
        [(i, None, "/predict", str(r["customer_id"]), json.dumps({n: r[n] for n in MODEL_INPUTS}))
         for i, r in enumerate(rows)],
        SCORE_REQUESTS_SCHEMA,
    )
    routed = ML.score_items(run.model, R.valid_single_items(R.validated_items(requests))).collect()
    key = lambda r: (r["customer_id"], r["churn_prob"], r["churn_flag"], r["risk_tier"])
    assert sorted(map(key, direct)) == sorted(map(key, routed))


def test_only_deep_trees_remember_the_nodes_of_rows(spark):
    assert ML.forest({"maxDepth": 12}).getCacheNodeIds() and not ML.forest().getCacheNodeIds()


def test_forests_of_many_rows_learn_from_few_partitions():
    assert [ML.partitions_for(n) for n in (0, 5_000, 2_000_000, 3_000_000)] == [8, 8, 8, 12]
