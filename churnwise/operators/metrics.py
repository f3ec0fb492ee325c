"""Evaluation of churn probabilities against labels, computed as distributed aggregates.

Every metric starts from a table of ``(label, p)`` rows, optionally split by
group columns (a model version, say).  Rows are first reduced to one row per
group and distinct probability with its positive and negative counts, so the
work after the first shuffle is bounded by the number of distinct scores, not
by the number of rows.

Exact running sums over the distinct scores (needed by the ROC-AUC and the
precision-recall curve) never use one window over the whole table: scores are
cut into fixed-width buckets, the running totals of the bucket table (a few
thousand rows per group) are broadcast back, and the row-level running sum is
taken inside each bucket only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import CLASS_NAMES, DEFAULT_THRESHOLD, F1_EPSILON, TUNED_THRESHOLD
from churnwise.operators.single import with_single_row

# Buckets of the probability range [0, 1] used to split running sums.
SCORE_BUCKETS = 4096


class SingleClassError(ValueError):
    """A metric that compares classes was given rows of one class only."""


def score_counts(scored: DataFrame, label: str = "label", p: str = "p", groups: tuple = ()) -> DataFrame:
    """One row per group and distinct ``p``: ``pos`` and ``neg`` row counts (long)."""
    return scored.groupBy(*groups, F.col(p).alias("p")).agg(
        F.count(F.when(F.col(label) == 1, True)).alias("pos"),
        F.count(F.when(F.col(label) == 0, True)).alias("neg"),
    )


def probability_bucket(p: Column, buckets: int) -> Column:
    """Monotone bucket of a probability; values outside [0, 1] go to the end buckets."""
    raw = F.floor(p * F.lit(float(buckets)))
    return (
        F.when(F.isnan(p), F.lit(buckets - 1))
        .otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(buckets - 1)))
        .cast("int")
    )


def with_counts_below(counts: DataFrame, groups: tuple = (), buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Add ``pos_below`` and ``neg_below``: counts of strictly smaller ``p`` in the group.

    Two-level running sum: bucket totals (bounded by ``buckets`` rows per group)
    get their running offsets and are broadcast; inside a bucket a window
    partitioned by group and bucket finishes the sum.
    """
    g = list(groups)
    bucketed = counts.withColumn("_b", probability_bucket(F.col("p"), buckets))
    totals = bucketed.groupBy(*g, "_b").agg(F.sum("pos").alias("_bpos"), F.sum("neg").alias("_bneg"))
    before = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *g,
        "_b",
        F.coalesce(F.sum("_bpos").over(before), F.lit(0)).alias("_opos"),
        F.coalesce(F.sum("_bneg").over(before), F.lit(0)).alias("_oneg"),
    )
    located = bucketed.join(F.broadcast(offsets), g + ["_b"], "inner")
    inside = Window.partitionBy(*g, "_b").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    return located.select(
        *g,
        "p",
        "pos",
        "neg",
        (F.col("_opos") + F.coalesce(F.sum("pos").over(inside), F.lit(0))).alias("pos_below"),
        (F.col("_oneg") + F.coalesce(F.sum("neg").over(inside), F.lit(0))).alias("neg_below"),
    )


def roc_auc_table(scored: DataFrame, label: str = "label", p: str = "p", groups: tuple = ()) -> DataFrame:
    """Exact ROC-AUC per group: share of (positive, negative) pairs ranked right, ties half.

    Output: groups, ``positives``, ``negatives``, ``roc_auc`` (NULL when a class is empty).
    """
    g = list(groups)
    below = with_counts_below(score_counts(scored, label, p, groups), groups)
    return _auc_from_counts(below, g)


def _auc_from_counts(below: DataFrame, g: list) -> DataFrame:
    """AUC from per-score ``pos``, ``neg`` and ``neg_below`` counts.

    Twice the number of correctly ranked pairs, ``pos x (2 neg_below + neg)``,
    is summed as an exact integer (decimal(38, 0)), so the result does not
    depend on the order in which partitions are added up.
    """
    twice_pairs = F.col("pos").cast("decimal(38,0)") * (2 * F.col("neg_below") + F.col("neg")).cast("decimal(38,0)")
    agg = below.groupBy(*g).agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(twice_pairs).alias("_twice_pairs"),
    )
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    denominator = F.lit(2.0) * F.col("positives").cast("double") * F.col("negatives").cast("double")
    auc = F.col("_twice_pairs").cast("double") / denominator
    return agg.select(*g, "positives", "negatives", F.when(both, auc).alias("roc_auc"))


def approx_roc_auc_table(
    scored: DataFrame, label: str = "label", p: str = "p", groups: tuple = (), bins: int = 10000
) -> DataFrame:
    """ROC-AUC per group from a histogram of probabilities rounded to 1 / ``bins``.

    Rows of the same bin count as tied, so the error is at most half the share
    of pairs that fall into a common bin.  One aggregation to at most
    ``bins`` + 1 rows per group, then a running sum over that small table.
    """
    g = list(groups)
    hist = (
        scored.groupBy(*g, F.when(F.isnan(p), F.lit(bins)).otherwise(F.floor(F.col(p) * bins + 0.5)).alias("_bin"))
        .agg(
            F.count(F.when(F.col(label) == 1, True)).alias("pos"),
            F.count(F.when(F.col(label) == 0, True)).alias("neg"),
        )
    )
    before = Window.partitionBy(*g).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.select(*g, "pos", "neg", F.coalesce(F.sum("neg").over(before), F.lit(0)).alias("neg_below"))
    return _auc_from_counts(ranked, g)


def precision_recall_curve(scored: DataFrame, label: str = "label", p: str = "p", groups: tuple = ()) -> DataFrame:
    """Precision and recall of predicting 1 for ``p >= threshold`` at every distinct ``p``.

    Output: groups, ``threshold``, ``precision``, ``recall``.  Recall is NULL in
    a group with no positive row.
    """
    g = list(groups)
    below = with_counts_below(score_counts(scored, label, p, groups), groups)
    totals = below.groupBy(*g).agg(F.sum("pos").alias("_P"), F.sum(F.col("pos") + F.col("neg")).alias("_T"))
    joined = below.join(F.broadcast(totals), g, "inner") if g else with_single_row(below, totals)
    tp = (F.col("_P") - F.col("pos_below")).cast("double")
    predicted = (F.col("_T") - F.col("pos_below") - F.col("neg_below")).cast("double")
    return joined.select(
        *g,
        F.col("p").alias("threshold"),
        (tp / predicted).alias("precision"),
        F.when(F.col("_P") > 0, tp / F.col("_P").cast("double")).alias("recall"),
    )


def f1_curve(curve: DataFrame) -> DataFrame:
    """Add ``f1 = 2PR / (P + R + 1e-9)`` to a precision-recall curve."""
    precision, recall = F.col("precision"), F.col("recall")
    return curve.withColumn("f1", F.lit(2.0) * precision * recall / (precision + recall + F.lit(F1_EPSILON)))


def best_f1(curve_with_f1: DataFrame, groups: tuple = ()) -> DataFrame:
    """The curve row with the largest F1 per group; equal F1 goes to the smaller threshold.

    An aggregate (max of a struct), not a sort: each task keeps its best row.
    """
    g = list(groups)
    best = F.max(
        F.struct(
            F.col("f1"),
            (-F.col("threshold")).alias("neg_threshold"),
            F.col("threshold"),
            F.col("precision"),
            F.col("recall"),
        )
    ).alias("b")
    rows = curve_with_f1.groupBy(*g).agg(best)
    return rows.select(*g, "b.threshold", "b.precision", "b.recall", "b.f1")


def predict_strict(p: Column | str, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """1 when p > threshold (the class with the larger probability), else 0."""
    c = F.col(p) if isinstance(p, str) else p
    return (c > F.lit(float(threshold))).cast("int")


def predict_at_least(p: Column | str, threshold: float = TUNED_THRESHOLD) -> Column:
    """1 when p >= threshold, else 0."""
    c = F.col(p) if isinstance(p, str) else p
    return (c >= F.lit(float(threshold))).cast("int")


def confusion_matrix(predicted: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts of (actual, predicted) over {0, 1} x {0, 1}, empty cells as 0."""
    a, q = F.col(label), F.col(prediction)
    counts = predicted.agg(
        *[
            F.count(F.when((a == i) & (q == j), True)).alias(f"n{i}{j}")
            for i in (0, 1)
            for j in (0, 1)
        ]
    )
    cells = [
        F.struct(F.lit(i).alias("actual"), F.lit(j).alias("predicted"), F.col(f"n{i}{j}").alias("n"))
        for i in (0, 1)
        for j in (0, 1)
    ]
    return counts.select(F.explode(F.array(*cells)).alias("c")).select(
        F.col("c.actual").cast("int").alias("actual"),
        F.col("c.predicted").cast("int").alias("predicted"),
        F.col("c.n").cast("bigint").alias("n"),
    )


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def classification_report(predicted: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support of both classes, accuracy and the two averages.

    One aggregate pass over the rows; the five report rows are formed from
    the four confusion counts.  Any 0/0 is 0.
    """
    a, q = F.col(label), F.col(prediction)
    counts = predicted.agg(
        F.count(F.when((a == 0) & (q == 0), True)).alias("tn"),
        F.count(F.when((a == 0) & (q == 1), True)).alias("fp"),
        F.count(F.when((a == 1) & (q == 0), True)).alias("fn"),
        F.count(F.when((a == 1) & (q == 1), True)).alias("tp"),
    )
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    s0, s1 = tn + fp, fn + tp
    total = s0 + s1
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, s0)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, s1)
    f0 = F.when(p0 + r0 == 0, F.lit(0.0)).otherwise(2 * p0 * r0 / (p0 + r0))
    f1 = F.when(p1 + r1 == 0, F.lit(0.0)).otherwise(2 * p1 * r1 / (p1 + r1))
    w0, w1 = _ratio(s0, total), _ratio(s1, total)

    def row(name, precision, recall, f, support):
        return F.struct(
            F.lit(name).alias("label"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            support.cast("bigint").alias("support"),
        )

    rows = [
        row(CLASS_NAMES[0], p0, r0, f0, s0),
        row(CLASS_NAMES[1], p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), _ratio(tn + tp, total), total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, total),
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def require_both_classes(summary: DataFrame) -> None:
    """Fail with a clear message when a ``positives``/``negatives`` summary lacks a class."""
    for r in summary.select("positives", "negatives").collect():
        if not r["positives"] or not r["negatives"]:
            raise SingleClassError(
                f"ROC-AUC needs both classes; got {r['positives'] or 0} positive and "
                f"{r['negatives'] or 0} negative rows"
            )
