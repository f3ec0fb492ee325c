import datetime as dt
import os

import pytest

from churnwise.operators import metrics as M
from churnwise.operators import scores as S
from churnwise.sources.tables import CHURN_SCORES_SCHEMA, CUSTOMERS_SCHEMA, load_churn_scores, load_customers, table_path

T = dt.datetime


def _scores(spark):
    rows = [
        (1, 1, "v1", T(2025, 1, 5, 2), 0.70),
        (2, 1, "v1", T(2025, 1, 5, 2), 0.20),  # same time, larger id wins
        (3, 1, "v1", T(2025, 2, 5, 2), None),  # unusable
        (4, 2, "v1", T(2025, 2, 5, 2), 0.66),
        (5, 2, "v2", T(2025, 1, 5, 3), 0.36),
        (6, 3, "v1", T(2025, 1, 5, 2), 0.35),  # flagged yet low
        (7, 4, "v1", T(2025, 2, 5, 3), 0.90),  # no customers row
    ]
    return spark.createDataFrame(rows, CHURN_SCORES_SCHEMA)


def _customers(spark):
    rows = [
        (1, "pro", None, dt.date(2026, 1, 1), 1),
        (2, "free", None, None, 0),
        (2, "free", None, None, 1),  # labels disagree: left out of metrics
        (3, "pro", None, None, 0),
    ]
    return spark.createDataFrame(rows, CUSTOMERS_SCHEMA)


def test_latest_score_and_tiers(spark):
    latest = {r["customer_id"]: r for r in S.latest_score_per_customer(_scores(spark)).collect()}
    assert latest[1]["score_id"] == 2 and latest[1]["risk_tier"] == "low"
    assert latest[2]["score_id"] == 4 and latest[2]["risk_tier"] == "high"
    tiers = {r["score_id"]: (r["churn_flag"], r["risk_tier"]) for r in S.risk_tiers_from_scores(_scores(spark)).collect()}
    assert tiers[6] == (True, "low") and 3 not in tiers


def test_labels_and_labelled_scores(spark):
    labelled = S.labelled_scores(_scores(spark), _customers(spark), "v1").collect()
    assert sorted((r["customer_id"], r["p"], r["label"]) for r in labelled) == [(1, 0.2, 1), (3, 0.35, 0)]


def test_tier_changes_cover_all_nine_cells(spark):
    moves = {(r["from_tier"], r["to_tier"]): r["customers"] for r in S.tier_changes_between_runs(_scores(spark)).collect()}
    assert len(moves) == 9
    # run days 2025-01-05 and 2025-02-05; customer 2 moves medium -> high; customer 1 has no usable score on 02-05
    assert moves[("medium", "high")] == 1 and sum(moves.values()) == 1


def test_top_risk_with_plan_agreement(spark):
    top = S.top_risk_customers(_scores(spark), _customers(spark), k=3).orderBy("rank").collect()
    assert [r["customer_id"] for r in top] == [4, 2, 3]
    assert top[0]["plan_type"] is None  # no customers row
    assert top[1]["plan_type"] == "free" and top[2]["plan_type"] == "pro"


def test_approx_auc_close_to_exact_on_logged_scores(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labelled = S.labelled_scores(
        load_churn_scores(spark, table_path(folder, "churn_scores")), load_customers(spark, table_path(folder, "customers"))
    )
    exact = {r["model_version"]: r["roc_auc"] for r in M.roc_auc_table(labelled, "label", "p", ("model_version",)).collect()}
    approx = {r["model_version"]: r["roc_auc"] for r in M.approx_roc_auc_table(labelled, "label", "p", ("model_version",)).collect()}
    assert exact.keys() == approx.keys()
    for version, value in exact.items():
        assert abs(value - approx[version]) <= 0.002


def test_calibration_bins_by_hand(spark):
    rows = [
        ("v1", 1, 0.05, 0),
        ("v1", 2, 0.15, 0),
        ("v1", 3, 0.12, 1),
        ("v1", 4, 0.95, 1),
        ("v1", 5, 1.0, 1),  # top edge belongs to the last bin
        ("v2", 1, 0.0, 0),
    ]
    labelled = spark.createDataFrame(rows, "model_version string, customer_id long, p double, label int")
    got = {(r["model_version"], r["decile"]): r for r in S.calibration_by_bin(labelled).collect()}
    assert sorted(got) == [("v1", 0), ("v1", 1), ("v1", 9), ("v2", 0)]
    low = got[("v1", 1)]
    assert (low["customers"], low["churners"]) == (2, 1)
    assert low["mean_prob"] == pytest.approx(0.135) and low["observed_rate"] == 0.5
    assert low["calibration_gap"] == pytest.approx(0.365)
    assert (low["p_low"], low["p_high"]) == (0.1, 0.2)
    top = got[("v1", 9)]
    assert top["customers"] == 2 and top["observed_rate"] == 1.0 and top["mean_prob"] == pytest.approx(0.975)


def test_version_agreement_pairs_consecutive_releases_only(spark):
    rows = [
        (1, 1, "a", T(2025, 1, 5), 0.10),
        (2, 2, "a", T(2025, 1, 5), 0.70),
        (3, 3, "a", T(2025, 1, 5), 0.50),
        (4, 1, "b", T(2025, 2, 5), 0.40),  # low -> medium
        (5, 2, "b", T(2025, 2, 5), 0.80),  # high -> high
        (6, 4, "b", T(2025, 2, 5), 0.20),  # not scored by a
        (7, 1, "c", T(2025, 3, 5), 0.45),
        (8, 3, "c", T(2025, 3, 5), 0.90),  # scored by a but not by b: no pair
        (9, 1, "b", T(2025, 2, 6), None),  # unusable, ignored
    ]
    scores = spark.createDataFrame(rows, CHURN_SCORES_SCHEMA)
    order = {r["model_version"]: r["release"] for r in S.release_order(scores).collect()}
    assert order == {"a": 1, "b": 2, "c": 3}
    got = {(r["model_version"], r["previous_version"]): r for r in S.version_score_agreement(scores).collect()}
    assert sorted(got) == [("b", "a"), ("c", "b")]
    ba = got[("b", "a")]
    assert (ba["customers"], ba["same_tier"], ba["moved_up"], ba["moved_down"]) == (2, 1, 1, 0)
    assert ba["tier_agreement"] == 0.5 and ba["flag_agreement"] == 0.5
    assert ba["mean_abs_diff"] == pytest.approx(0.2)
    assert ba["correlation"] == pytest.approx(1.0)
    cb = got[("c", "b")]
    assert (cb["customers"], cb["same_tier"], cb["flag_agreement"]) == (1, 1, 1.0)
