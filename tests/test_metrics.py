import random

import pytest
from pyspark.sql import functions as F

from churnwise.operators import metrics as M


def _brute_auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    total = 0.0
    for a in pos:
        for b in neg:
            total += 1.0 if a > b else 0.5 if a == b else 0.0
    return total / (len(pos) * len(neg))


def _random_rows(seed, n=400, levels=50):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        y = 1 if rng.random() < 0.3 else 0
        p = min(1.0, max(0.0, round(rng.gauss(0.6 if y else 0.4, 0.2) * levels) / levels))  # many ties
        rows.append((y, p))
    rows += [(0, 0.0), (1, 1.0), (0, 1.0)]  # ends of the range
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_auc_matches_all_pairs(spark, seed):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, "label int, p double")
    got = M.roc_auc_table(df, "label", "p").first()
    assert got["positives"] == sum(y for y, _ in rows)
    assert got["roc_auc"] == pytest.approx(_brute_auc(rows), abs=1e-12)


def test_exact_auc_with_fewer_buckets_than_scores(spark):
    rows = _random_rows(3, levels=1000)
    df = spark.createDataFrame(rows, "label int, p double")
    counts = M.score_counts(df, "label", "p")
    below = M.with_counts_below(counts, (), buckets=3)
    got = M._auc_from_counts(below, []).first()["roc_auc"]
    assert got == pytest.approx(_brute_auc(rows), abs=1e-12)


def test_auc_per_group_and_single_class(spark):
    rows = [("a", 1, 0.9), ("a", 0, 0.1), ("b", 0, 0.5)]
    df = spark.createDataFrame(rows, "g string, label int, p double")
    out = {r["g"]: r for r in M.roc_auc_table(df, "label", "p", ("g",)).collect()}
    assert out["a"]["roc_auc"] == 1.0
    assert out["b"]["roc_auc"] is None
    with pytest.raises(M.SingleClassError):
        M.require_both_classes(M.roc_auc_table(df.where("g = 'b'"), "label", "p"))


def test_approx_auc_within_bound(spark):
    rng = random.Random(7)
    rows = [(1 if rng.random() < 0.4 else 0, rng.random()) for _ in range(2000)]
    rows = [(y, min(1.0, p + 0.3 * y)) for y, p in rows]
    df = spark.createDataFrame(rows, "label int, p double")
    exact = M.roc_auc_table(df, "label", "p").first()["roc_auc"]
    approx = M.approx_roc_auc_table(df, "label", "p").first()["roc_auc"]
    assert abs(exact - approx) <= 0.002


def test_precision_recall_curve_matches_brute_force(spark):
    rows = _random_rows(4, n=200, levels=20)
    df = spark.createDataFrame(rows, "label int, p double")
    curve = {r["threshold"]: r for r in M.precision_recall_curve(df, "label", "p").collect()}
    positives = sum(y for y, _ in rows)
    for t in sorted({p for _, p in rows}):
        chosen = [y for y, p in rows if p >= t]
        assert curve[t]["precision"] == pytest.approx(sum(chosen) / len(chosen), abs=1e-12)
        assert curve[t]["recall"] == pytest.approx(sum(chosen) / positives, abs=1e-12)
    recalls = [curve[t]["recall"] for t in sorted(curve)]
    assert recalls[0] == 1.0 and all(a >= b for a, b in zip(recalls, recalls[1:]))


def test_best_f1_prefers_smaller_threshold_on_ties(spark):
    curve = spark.createDataFrame([(0.2, 0.5, 1.0, 0.6), (0.4, 0.6, 0.6, 0.6), (0.6, 1.0, 0.1, 0.2)],
                                  "threshold double, precision double, recall double, f1 double")
    assert M.best_f1(curve).first()["threshold"] == 0.2


def test_classification_report_by_hand(spark):
    # tn=3 fp=1 fn=2 tp=4
    rows = [(0, 0)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 4
    df = spark.createDataFrame(rows, "label int, prediction int")
    rep = {r["label"]: r for r in M.classification_report(df, "label").collect()}
    p1, r1 = 4 / 5, 4 / 6
    assert rep["churned"]["precision"] == pytest.approx(p1)
    assert rep["churned"]["recall"] == pytest.approx(r1)
    assert rep["churned"]["f1"] == pytest.approx(2 * p1 * r1 / (p1 + r1))
    assert rep["retained"]["support"] == 4 and rep["accuracy"]["f1"] == pytest.approx(0.7)
    assert rep["accuracy"]["precision"] is None
    p0, r0 = 3 / 5, 3 / 4
    assert rep["macro avg"]["precision"] == pytest.approx((p0 + p1) / 2)
    assert rep["weighted avg"]["recall"] == pytest.approx(0.4 * r0 + 0.6 * r1)


def test_zero_division_is_zero_and_empty_cells_count(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    rep = {r["label"]: r for r in M.classification_report(df, "label").collect()}
    assert rep["churned"]["precision"] == 0.0 and rep["churned"]["f1"] == 0.0
    cm = {(r["actual"], r["predicted"]): r["n"] for r in M.confusion_matrix(df, "label").collect()}
    assert cm == {(0, 0): 2, (0, 1): 0, (1, 0): 0, (1, 1): 0}


def test_decision_rules_at_the_edges(spark):
    df = spark.createDataFrame([(0.5,), (0.35,)], "p double")
    out = df.select(M.predict_strict("p").alias("a"), M.predict_at_least("p").alias("b")).collect()
    assert [(r["a"], r["b"]) for r in out] == [(0, 1), (0, 1)]
    assert df.select(F.col("p")).count() == 2
