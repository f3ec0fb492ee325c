"""Physical plans stay in the JVM: no Python UDF in any operator's plan."""

import datetime as dt

import pytest

from churnwise.operators import metrics as M
from churnwise.operators import quality as Q
from churnwise.operators import requests as R
from churnwise.operators import scores as S
from churnwise.sources.tables import (
    CHURN_SCORES_SCHEMA,
    load_churn_scores,
    load_customers,
    load_score_requests,
    load_usage_events,
    table_path,
)

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return {
        "customers": load_customers(spark, table_path(small_dir, "customers")),
        "events": load_usage_events(spark, table_path(small_dir, "usage_events")),
        "requests": load_score_requests(spark, table_path(small_dir, "score_requests")),
        "scores": load_churn_scores(spark, table_path(small_dir, "churn_scores")),
    }


def test_no_python_in_plans(tables):
    labelled = S.labelled_scores(tables["scores"], tables["customers"])
    frames = [
        R.validated_items(tables["requests"]),
        R.batch_first_errors(R.validated_items(tables["requests"])),
        M.roc_auc_table(labelled, "label", "p", ("model_version",)),
        M.precision_recall_curve(labelled, "label", "p"),
        S.top_risk_customers(tables["scores"], tables["customers"]),
        Q.usage_events_quality_report(tables["events"], tables["customers"], dt.date(2025, 6, 30)),
    ]
    for df in frames:
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan[:500]


def test_score_log_scan_is_pruned(tables):
    plan = _plan(S.risk_tier_counts(tables["scores"]))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0].split(",")[0:4]
    assert not any("score_id" in part or "customer_id" in part for part in read_schema)


def test_latest_score_per_version_is_a_hash_aggregate(tables):
    plans = [
        _plan(S.latest_scores(tables["scores"], ("model_version", "customer_id"))),
        _plan(S.tier_changes_between_runs(tables["scores"])),
    ]
    for plan in plans:
        assert "SortAggregate" not in plan and "HashAggregate" in plan, plan[:800]


def test_latest_scores_follow_recency_with_id_ties(spark):
    T = dt.datetime
    rows = [
        (-5, 1, "v", T(1969, 12, 31, 23, 59, 59), 0.1),  # before the epoch, negative id
        (-7, 1, "v", T(1969, 12, 31, 23, 59, 59), 0.2),
        (3, 2, "v", T(2025, 3, 30, 1, 30), 0.3),
        (2, 2, "v", T(2025, 3, 30, 1, 30, 0, 1), 0.4),  # one microsecond later wins over a larger id
        (9, 3, "v", T(2025, 1, 1), 0.5),
        (8, 3, "v", T(2025, 1, 1), 0.6),
    ]
    scores = spark.createDataFrame(rows, CHURN_SCORES_SCHEMA)
    got = {r["customer_id"]: r["score_id"] for r in S.latest_scores(scores, ("model_version", "customer_id")).collect()}
    assert got == {1: -5, 2: 2, 3: 9}
