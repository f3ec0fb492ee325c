import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import quality as Q
from churnwise.operators import scores as S
from churnwise.sources.tables import load_churn_scores, load_customers, load_usage_events, table_path


def _rank_ok(values, got, q, tol=0.01):
    """``got`` is a value of ``values`` whose tied run of ranks comes within tol * n of q * n."""
    values = np.sort(np.asarray(values))
    n = len(values)
    lo = np.searchsorted(values, got, "left") + 1
    hi = np.searchsorted(values, got, "right")
    return got in values and lo - tol * n <= q * n + 1 and hi + tol * n >= q * n - 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_session_minutes_quantiles_are_close_in_rank(spark, data_root, folder):
    events = load_usage_events(spark, table_path(os.path.join(data_root, folder), "usage_events"))
    out = {r["feature_used"]: r for r in Q.session_minutes_quantiles(events).collect()}
    pdf = events.where("feature_used IS NOT NULL AND session_minutes IS NOT NULL").toPandas()
    for feature, group in pdf.groupby("feature_used"):
        values = group["session_minutes"].to_numpy()
        assert out[feature]["sessions"] == len(values)
        assert _rank_ok(values, out[feature]["p50"], 0.5)
        assert _rank_ok(values, out[feature]["p90"], 0.9)


def test_score_quantiles_are_close_in_rank(spark, data_root):
    scores = load_churn_scores(spark, table_path(os.path.join(data_root, "sf0.01"), "churn_scores"))
    out = S.score_quantiles(scores).collect()
    pdf = scores.where("churn_prob IS NOT NULL").toPandas()
    pdf["run_date"] = pdf["scored_at"].dt.date
    for r in out:
        values = pdf[(pdf.model_version == r["model_version"]) & (pdf.run_date == r["run_date"])]["churn_prob"].to_numpy()
        assert r["scores"] == len(values)
        for q, name in zip(S.QUANTILE_LEVELS, ["p01", "p05", "p25", "p50", "p75", "p95", "p99"]):
            assert _rank_ok(values, r[name], q), (r["model_version"], name)


def test_daily_active_customers_within_five_percent(spark, data_root):
    events = load_usage_events(spark, table_path(os.path.join(data_root, "sf0.1"), "usage_events"))
    as_of = dt.date(2025, 6, 30)
    out = {r["event_day"]: r for r in Q.daily_active_customers(events, as_of).collect()}
    exact = (
        events.withColumn("d", F.col("event_date").cast("date"))
        .where(F.col("d").between(as_of - dt.timedelta(days=90), as_of))
        .groupBy("d").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("c"))
        .collect()
    )
    assert len(out) == len(exact)
    for r in exact:
        assert out[r["d"]]["events"] == r["n"]
        assert abs(out[r["d"]]["active_customers"] - r["c"]) <= 0.05 * r["c"]


def test_customers_quality_report_by_hand(spark):
    rows = [
        (1, "pro", dt.date(2024, 1, 2), dt.date(2024, 1, 1), 0),
        (1, "pro", dt.date(2024, 1, 2), dt.date(2024, 1, 1), 0),
        (1, "Pro", None, None, 2),
        (2, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "customer_id long, plan_type string, signup_date date, contract_end_date date, churned int")
    got = {r["check"]: r["rows"] for r in Q.customers_quality_report(df).collect()}
    assert got == {
        "rows": 4, "distinct_ids": 2, "repeated_rows": 1, "conflicting_ids": 1, "null_plan_type": 1,
        "nonstandard_plan_type": 1, "null_signup_date": 2, "null_churned": 1, "invalid_churned": 1,
        "contract_before_signup": 2,
    }
    with pytest.raises(Q.QualityCheckFailed, match="conflicting_ids"):
        Q.enforce_limits(Q.customers_quality_report(df), {"conflicting_ids": 0, "rows": 10})


def test_orphans_and_labels(spark, data_root):
    folder = os.path.join(data_root, "odd")
    customers = load_customers(spark, table_path(folder, "customers"))
    events = load_usage_events(spark, table_path(folder, "usage_events"))
    known = {r["customer_id"] for r in customers.select("customer_id").distinct().collect()}
    orphans = Q.orphan_events(events, customers).collect()
    assert all(r["customer_id"] not in known for r in orphans)
    assert len(orphans) == events.where(~F.col("customer_id").isin(*known)).count()
    labels = S.customer_labels(customers).collect()
    assert all(r["label"] in (0, 1) for r in labels)


def test_importance_ranking_rounds_before_ranking(spark):
    df = spark.createDataFrame([("b", 0.30004), ("a", 0.29996), ("c", 0.4)], "feature string, importance double")
    out = [(r["rank"], r["feature"], r["importance"], r["bar_length"]) for r in Q.importance_ranking(df).orderBy("rank").collect()]
    assert out == [(1, "c", 0.4, 20), (2, "a", 0.3, 15), (3, "b", 0.3, 15)]
