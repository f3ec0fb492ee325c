"""Promotion, backtests and tuning of churn models."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnwise.operators import learning
from churnwise.operators.model import load_model
from churnwise.plans import selection as jobs

FEW_TREES = {"numTrees": 5}
DAY, EARLIER = dt.date(2025, 6, 30), dt.date(2025, 5, 31)


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_rows_of_one_class_teach_a_constant_and_unknown_plans_stay(spark):
    columns = "customer_id long, plan_type string, days_since_active long, weekly_event_rate double, tenure_days long, days_to_renewal long, feature_breadth double, total_session_mins double, churned int"
    row = lambda i, plan: (i, plan, i, 1.0, 10, -1, 0.5, 3.0, 0)
    model = learning.learn(spark.createDataFrame([row(i, "pro") for i in range(30)], columns), params=FEW_TREES)
    assert {r.p for r in learning.score(model, spark.createDataFrame([row(1, "pro"), row(2, "new")], columns)).collect()} == {0.0}
    with pytest.raises(ValueError, match="no rows"):
        learning.learn(spark.createDataFrame([], columns))


def test_backtest_learns_before_it_judges(spark, tables_dir):
    days = (dt.date(2023, 12, 31), dt.date(2024, 9, 30), dt.date(2024, 12, 31))
    first, second = jobs.churn_backtest(spark, tables_dir, days, FEW_TREES).collect()
    assert (first.train_date, first.test_date, first.train_rows, first.roc_auc) == (*days[:2], 0, None)
    assert (second.train_rows, second.train_lapsed) == (first.test_rows, first.test_lapsed)
    assert second.roc_auc > 0.6


def test_folds_are_even_in_each_class_and_do_not_depend_on_partitions(spark):
    rows = spark.range(1000).selectExpr("id % 990 AS customer_id", "cast(id % 7 = 0 AS int) AS churned")
    folds = learning.stratified_folds(rows, 3)
    counts = Counter((r.churned, r.fold) for r in folds.collect())
    for label in (0, 1):
        sizes = [counts[label, fold] for fold in range(3)]
        assert max(sizes) - min(sizes) <= 1 and sum(sizes) == rows.where(F.col("churned") == label).count()
    assert sorted(folds.collect()) == sorted(learning.stratified_folds(rows.repartition(5), 3).collect())


def test_tuning_ranks_settings_and_stores_the_best(spark, tables_dir, work_dir):
    settings = ((1, 200), (4, 10))
    rows = jobs.churn_model_tuning(spark, tables_dir, folds=2, settings=settings, out_dir=work_dir, params=FEW_TREES).collect()
    assert [r.rank for r in rows] == [1, 2] and rows[0].mean_auc >= rows[1].mean_auc > 0.4
    assert {(r.max_depth, r.min_leaf_rows) for r in rows} == set(settings)
    assert {r.train_rows for r in rows} == {spark.read.parquet(f"{work_dir}/prepared").where("split = 'train'").count()}
    best, _ = load_model(spark, f"{work_dir}/best_model")
    assert best.stages[-1].getOrDefault("maxDepth") == rows[0].max_depth
