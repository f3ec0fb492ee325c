"""Jobs over the score log: risk views, tier movements and score-quality metrics.

The metric jobs evaluate logged probabilities against the customers' labels:
for one model version each customer's latest usable score is its ``p`` and
the churned value all of its customers rows agree on is its label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_THRESHOLD, TUNED_THRESHOLD
from churnwise.operators import metrics as M
from churnwise.operators import scores as S
from churnwise.session import new_work_dir
from churnwise.sources.files import write_json_records
from churnwise.sources.tables import load_churn_scores, load_customers, table_path

DEFAULT_MODEL_VERSION = "rf-2025.05"

# Reference SQL (DuckDB): latest usable score per customer and model version,
# with the churned label all of the customer's rows agree on.
LABELLED_SCORES_SQL = """
WITH ranked AS (
    SELECT model_version, customer_id, churn_prob AS p,
           row_number() OVER (PARTITION BY model_version, customer_id
                              ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM churn_scores WHERE churn_prob IS NOT NULL
), labels AS (
    SELECT customer_id, min(churned) AS label FROM customers GROUP BY customer_id
    HAVING count(*) = count(churned) AND min(churned) = max(churned) AND min(churned) IN (0, 1)
)
SELECT r.model_version, r.customer_id, r.p, l.label
FROM ranked r JOIN labels l ON r.customer_id = l.customer_id
WHERE r.rn = 1
"""

# Reference SQL: exact ROC-AUC per model version (ties count half).
ROC_AUC_BY_MODEL_VERSION_SQL = f"""
WITH ls AS ({LABELLED_SCORES_SQL}),
c AS (SELECT model_version, p, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg
      FROM ls GROUP BY model_version, p),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_version ORDER BY p
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM c),
a AS (SELECT model_version, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
             sum(pos::HUGEINT * (2 * nb + neg)) AS twice_pairs FROM r GROUP BY model_version)
SELECT model_version, positives + negatives AS scored_customers, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN twice_pairs::DOUBLE / (2.0 * positives::DOUBLE * negatives::DOUBLE) END AS roc_auc
FROM a
"""

# Reference SQL: exact ROC-AUC of model version rf-2025.05.
ROC_AUC_SQL = f"""
SELECT model_version, positives, negatives, roc_auc
FROM ({ROC_AUC_BY_MODEL_VERSION_SQL}) WHERE model_version = '{DEFAULT_MODEL_VERSION}'
"""

_DEFAULT_LABELLED_SQL = f"SELECT * FROM ({LABELLED_SCORES_SQL}) WHERE model_version = '{DEFAULT_MODEL_VERSION}'"


def _report_sql(predicted: str) -> str:
    return f"""
WITH ls AS ({_DEFAULT_LABELLED_SQL}),
c AS (SELECT count(*) FILTER (WHERE label = 0 AND {predicted} = 0) AS tn,
             count(*) FILTER (WHERE label = 0 AND {predicted} = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND {predicted} = 0) AS fn,
             count(*) FILTER (WHERE label = 1 AND {predicted} = 1) AS tp FROM ls),
m AS (SELECT *, tn + fp AS s0, fn + tp AS s1, tn + fp + fn + tp AS n,
             CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fn) END AS p0,
             CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fp) END AS r0,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS p1,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS r1 FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
                CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
                CASE WHEN n = 0 THEN 0.0 ELSE s0::DOUBLE / n END AS w0,
                CASE WHEN n = 0 THEN 0.0 ELSE s1::DOUBLE / n END AS w1 FROM m)
SELECT 'retained' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT 'churned', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE (tn + tp)::DOUBLE / n END, n::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, n::BIGINT FROM f
"""


def _confusion_sql(predicted: str) -> str:
    return f"""
WITH ls AS ({_DEFAULT_LABELLED_SQL}),
cells AS (SELECT a.actual, b.predicted FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) b(predicted))
SELECT cells.actual::INTEGER AS actual, cells.predicted::INTEGER AS predicted,
       (SELECT count(*) FROM ls WHERE ls.label = cells.actual AND ({predicted}) = cells.predicted)::BIGINT AS n
FROM cells
"""


# Reference SQL: classification report at p > 0.5 and at p >= 0.35.
CLASSIFICATION_REPORT_DEFAULT_SQL = _report_sql("CASE WHEN p > 0.5 THEN 1 ELSE 0 END")
CLASSIFICATION_REPORT_TUNED_SQL = _report_sql("CASE WHEN p >= 0.35 THEN 1 ELSE 0 END")

# Reference SQL: 2 x 2 confusion matrices at p > 0.5 and at p >= 0.35.
CONFUSION_MATRIX_DEFAULT_SQL = _confusion_sql("CASE WHEN p > 0.5 THEN 1 ELSE 0 END")
CONFUSION_MATRIX_TUNED_SQL = _confusion_sql("CASE WHEN p >= 0.35 THEN 1 ELSE 0 END")

# Reference SQL: precision and recall of p >= t at every distinct logged p.
PRECISION_RECALL_CURVE_SQL = f"""
WITH ls AS ({_DEFAULT_LABELLED_SQL}),
c AS (SELECT p, count(*) FILTER (WHERE label = 1) AS pos, count(*) AS n FROM ls GROUP BY p),
r AS (SELECT p, sum(pos) OVER (ORDER BY p DESC) AS tp, sum(n) OVER (ORDER BY p DESC) AS pp,
             sum(pos) OVER () AS total_pos FROM c)
SELECT p AS threshold, tp::DOUBLE / pp::DOUBLE AS precision, tp::DOUBLE / total_pos::DOUBLE AS recall FROM r
"""

# Reference SQL: the curve with F1 = 2PR / (P + R + 1e-9).
F1_CURVE_SQL = f"""
SELECT threshold, precision, recall, 2.0 * precision * recall / (precision + recall + 0.000000001) AS f1
FROM ({PRECISION_RECALL_CURVE_SQL})
"""

# Reference SQL: the row of largest F1, smallest threshold among equals.
BEST_F1_THRESHOLD_SQL = f"""
SELECT * FROM ({F1_CURVE_SQL}) ORDER BY f1 DESC, threshold ASC LIMIT 1
"""

# Reference SQL: rounded AUC and the two thresholds.
EVAL_SUMMARY_SQL = f"""
SELECT floor(roc_auc * 10000 + 0.5) / 10000 AS roc_auc, 0.5::DOUBLE AS default_threshold,
       0.35::DOUBLE AS tuned_threshold
FROM ({ROC_AUC_SQL})
"""

_TIER_SQL = "CASE WHEN {p} > 0.65 THEN 'high' WHEN {p} > 0.35 THEN 'medium' ELSE 'low' END"

# Reference SQL: churn rate of labelled customers per model version and tier.
TIER_CHURN_RATES_SQL = f"""
WITH ls AS ({LABELLED_SCORES_SQL}),
t AS (SELECT model_version, {_TIER_SQL.format(p='p')} AS risk_tier, label FROM ls),
grid AS (SELECT v.model_version, x.risk_tier FROM (SELECT DISTINCT model_version FROM ls) v,
         (VALUES ('low'), ('medium'), ('high')) x(risk_tier)),
c AS (SELECT model_version, risk_tier, count(*) AS customers, count(*) FILTER (WHERE label = 1) AS churners
      FROM t GROUP BY ALL)
SELECT g.model_version, g.risk_tier, coalesce(c.customers, 0)::BIGINT AS customers,
       coalesce(c.churners, 0)::BIGINT AS churners,
       CASE WHEN coalesce(c.customers, 0) > 0 THEN c.churners::DOUBLE / c.customers END AS churn_rate
FROM grid g LEFT JOIN c USING (model_version, risk_tier)
"""

# Reference SQL: prediction records of every usable logged score.
RISK_TIERS_FROM_SCORES_SQL = f"""
SELECT score_id, customer_id, model_version, churn_prob, churn_prob >= 0.35 AS churn_flag,
       {_TIER_SQL.format(p='churn_prob')} AS risk_tier
FROM churn_scores WHERE churn_prob IS NOT NULL
"""

# Reference SQL: latest usable score per customer with its tier.
LATEST_SCORE_PER_CUSTOMER_SQL = f"""
SELECT customer_id, score_id, model_version, scored_at, churn_prob, {_TIER_SQL.format(p='churn_prob')} AS risk_tier
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, score_id DESC) AS rn
      FROM churn_scores WHERE churn_prob IS NOT NULL)
WHERE rn = 1
"""

# Reference SQL: scores per model version, run day and tier.
RISK_TIER_COUNTS_SQL = f"""
SELECT model_version, CAST(scored_at AS DATE) AS run_date, {_TIER_SQL.format(p='churn_prob')} AS risk_tier,
       count(*) AS scores, count(*) FILTER (WHERE churn_prob >= 0.35) AS flagged, avg(churn_prob) AS mean_prob
FROM churn_scores WHERE churn_prob IS NOT NULL GROUP BY ALL
"""

# Reference SQL: tier moves between the two latest run days.
TIER_CHANGES_BETWEEN_RUNS_SQL = f"""
WITH s AS (SELECT *, CAST(scored_at AS DATE) AS run_date FROM churn_scores WHERE churn_prob IS NOT NULL),
d AS (SELECT run_date, row_number() OVER (ORDER BY run_date DESC) AS k FROM (SELECT DISTINCT run_date FROM s)),
l AS (SELECT s.customer_id, d.k, s.churn_prob,
             row_number() OVER (PARTITION BY s.customer_id, d.k ORDER BY s.scored_at DESC, s.score_id DESC) AS rn
      FROM s JOIN d USING (run_date) WHERE d.k <= 2),
t AS (SELECT customer_id, max(CASE WHEN k = 2 THEN {_TIER_SQL.format(p='churn_prob')} END) AS from_tier,
             max(CASE WHEN k = 1 THEN {_TIER_SQL.format(p='churn_prob')} END) AS to_tier
      FROM l WHERE rn = 1 GROUP BY customer_id),
grid AS (SELECT a.x AS from_tier, b.x AS to_tier FROM (VALUES ('low'), ('medium'), ('high')) a(x),
         (VALUES ('low'), ('medium'), ('high')) b(x)),
c AS (SELECT from_tier, to_tier, count(*) AS customers FROM t
      WHERE from_tier IS NOT NULL AND to_tier IS NOT NULL GROUP BY ALL)
SELECT g.from_tier, g.to_tier, coalesce(c.customers, 0)::BIGINT AS customers
FROM grid g LEFT JOIN c USING (from_tier, to_tier)
"""

# Reference SQL: the 100 customers of highest current probability.
TOP_RISK_CUSTOMERS_SQL = f"""
WITH l AS ({LATEST_SCORE_PER_CUSTOMER_SQL}),
top AS (SELECT row_number() OVER (ORDER BY churn_prob DESC, customer_id ASC)::INTEGER AS rank, *
        FROM l ORDER BY churn_prob DESC, customer_id ASC LIMIT 100),
a AS (SELECT customer_id, count(DISTINCT struct_pack(p := plan_type, d := contract_end_date)) AS pairs,
             min(struct_pack(p := plan_type, d := contract_end_date)) AS pair FROM customers GROUP BY customer_id)
SELECT top.rank, top.customer_id, top.churn_prob, top.model_version,
       CASE WHEN a.pairs = 1 THEN a.pair.p END AS plan_type,
       CASE WHEN a.pairs = 1 THEN a.pair.d END AS contract_end_date
FROM top LEFT JOIN a USING (customer_id)
"""


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    scores = load_churn_scores(spark, table_path(tables_dir, "churn_scores"))
    customers = load_customers(spark, table_path(tables_dir, "customers"))
    return scores, customers


def labelled_scores(spark: SparkSession, tables_dir: str, model_version: str | None = DEFAULT_MODEL_VERSION) -> DataFrame:
    """``model_version, customer_id, p, label`` of one version (all versions for None)."""
    scores, customers = _tables(spark, tables_dir)
    return S.labelled_scores(scores, customers, model_version)


def roc_auc(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Exact ROC-AUC of one model version; fails when a class is empty."""
    labelled = labelled_scores(spark, tables_dir, model_version)
    table = M.roc_auc_table(labelled, "label", "p")
    summary = table.select(F.lit(model_version).alias("model_version"), "positives", "negatives", "roc_auc")
    M.require_both_classes(summary)
    return summary


def roc_auc_by_model_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC-AUC of every model version's logged scores."""
    labelled = labelled_scores(spark, tables_dir, None)
    table = M.roc_auc_table(labelled, "label", "p", ("model_version",))
    positives, negatives = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("positives", "negatives"))
    return _for_all_versions(spark, tables_dir, table).select(
        "model_version",
        (positives + negatives).alias("scored_customers"),
        positives.alias("positives"),
        negatives.alias("negatives"),
        "roc_auc",
    )


def _for_all_versions(spark: SparkSession, tables_dir: str, table: DataFrame) -> DataFrame:
    """``table`` with a row for each logged version, also for those without a labelled customer."""
    scores, _ = _tables(spark, tables_dir)
    return scores.select("model_version").where("model_version is not null").distinct().join(table, "model_version", "left")


def approx_roc_auc(spark: SparkSession, tables_dir: str, bins: int = 10000) -> DataFrame:
    """ROC-AUC per model version from a histogram of binned probabilities."""
    labelled = labelled_scores(spark, tables_dir, None)
    table = M.approx_roc_auc_table(labelled, "label", "p", ("model_version",), bins)
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("positives", "negatives")]
    return _for_all_versions(spark, tables_dir, table).select("model_version", *counts, "roc_auc")


def _predicted(spark, tables_dir, model_version, threshold, inclusive):
    labelled = labelled_scores(spark, tables_dir, model_version)
    rule = M.predict_at_least if inclusive else M.predict_strict
    return labelled.withColumn("prediction", rule("p", threshold))


def classification_report_default(
    spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_MODEL_VERSION, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Classification report when churn is predicted for p > 0.5."""
    return M.classification_report(_predicted(spark, tables_dir, model_version, threshold, False), "label")


def classification_report_tuned(
    spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_MODEL_VERSION, threshold: float = TUNED_THRESHOLD
) -> DataFrame:
    """Classification report when churn is predicted for p >= threshold."""
    return M.classification_report(_predicted(spark, tables_dir, model_version, threshold, True), "label")


def confusion_matrix_default(
    spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_MODEL_VERSION, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Actual against predicted counts at p > 0.5."""
    return M.confusion_matrix(_predicted(spark, tables_dir, model_version, threshold, False), "label")


def confusion_matrix_tuned(
    spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_MODEL_VERSION, threshold: float = TUNED_THRESHOLD
) -> DataFrame:
    """Actual against predicted counts at p >= threshold."""
    return M.confusion_matrix(_predicted(spark, tables_dir, model_version, threshold, True), "label")


def precision_recall_curve(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Precision and recall at every distinct logged probability; fails with no churner."""
    labelled = labelled_scores(spark, tables_dir, model_version)
    if labelled.where("label = 1").isEmpty():
        raise M.SingleClassError("the precision-recall curve needs at least one churned row")
    return M.precision_recall_curve(labelled, "label", "p")


def f1_curve(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """The precision-recall curve with F1 at each threshold."""
    return M.f1_curve(precision_recall_curve(spark, tables_dir, model_version))


def best_f1_threshold(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """The threshold of the largest F1 (smallest threshold among equals)."""
    return M.best_f1(f1_curve(spark, tables_dir, model_version))


def eval_summary(
    spark: SparkSession,
    tables_dir: str,
    model_version: str = DEFAULT_MODEL_VERSION,
    threshold: float = TUNED_THRESHOLD,
    out_dir: str | None = None,
) -> DataFrame:
    """Write ``{roc_auc, default_threshold, tuned_threshold}`` as one JSON object and return it."""
    from churnwise.functions.numeric import round_half_up

    auc = roc_auc(spark, tables_dir, model_version)
    summary = auc.select(
        round_half_up("roc_auc", 4).alias("roc_auc"),
        F.lit(DEFAULT_THRESHOLD).alias("default_threshold"),
        F.lit(float(threshold)).alias("tuned_threshold"),
    )
    out = out_dir or new_work_dir(spark, "eval_summary")
    write_json_records(summary.coalesce(1), f"{out}/eval_summary")
    return spark.read.schema(summary.schema).json(f"{out}/eval_summary")


def tier_churn_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual churn rate of each model version's risk tiers."""
    return S.tier_churn_rates(labelled_scores(spark, tables_dir, None))


def risk_tiers_from_scores(
    spark: SparkSession, tables_dir: str, threshold: float = TUNED_THRESHOLD, out_dir: str | None = None
) -> DataFrame:
    """Prediction records of every usable logged score, also written as JSON records."""
    scores = load_churn_scores(spark, table_path(tables_dir, "churn_scores"))
    records = S.risk_tiers_from_scores(scores, threshold)
    out = out_dir or new_work_dir(spark, "risk_tiers_from_scores")
    write_json_records(records.select("customer_id", "churn_prob", "churn_flag", "risk_tier"), f"{out}/predictions")
    return records


def latest_score_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's most recent usable score and tier."""
    return S.latest_score_per_customer(load_churn_scores(spark, table_path(tables_dir, "churn_scores")))


def risk_tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores per model version, run day and tier."""
    return S.risk_tier_counts(load_churn_scores(spark, table_path(tables_dir, "churn_scores")))


def tier_changes_between_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier moves from the second-latest run to the latest."""
    return S.tier_changes_between_runs(load_churn_scores(spark, table_path(tables_dir, "churn_scores")))


def top_risk_customers(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` customers of highest current risk, with plan and contract end."""
    scores, customers = _tables(spark, tables_dir)
    return S.top_risk_customers(scores, customers, k)


def score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate probability percentiles per model version and run day."""
    return S.score_quantiles(load_churn_scores(spark, table_path(tables_dir, "churn_scores")))


# Reference SQL: calibration of each version's latest labelled scores per probability decile.
SCORE_CALIBRATION_BY_DECILE_SQL = f"""
WITH ls AS ({LABELLED_SCORES_SQL}),
b AS (SELECT model_version, p, label,
             CAST(CASE WHEN isnan(p) THEN 9 ELSE least(greatest(floor(p * 10.0), 0), 9) END AS INTEGER) AS decile
      FROM ls),
a AS (SELECT model_version, decile, count(*) AS customers, count(*) FILTER (WHERE label = 1) AS churners,
             sum(p::DECIMAL(38, 10))::DOUBLE / count(*) AS mean_prob FROM b GROUP BY ALL)
SELECT model_version, decile, decile / 10.0 AS p_low, (decile + 1) / 10.0 AS p_high,
       customers::BIGINT AS customers, churners::BIGINT AS churners, mean_prob,
       churners::DOUBLE / customers AS observed_rate, churners::DOUBLE / customers - mean_prob AS calibration_gap
FROM a
"""

# Reference SQL: agreement of each version's latest scores with the previous release's.
MODEL_VERSION_SCORE_AGREEMENT_SQL = f"""
WITH u AS (SELECT * FROM churn_scores WHERE churn_prob IS NOT NULL),
r AS (SELECT model_version, row_number() OVER (ORDER BY min(scored_at), model_version) AS release
      FROM u GROUP BY model_version),
l AS (SELECT model_version, customer_id, churn_prob FROM (
        SELECT *, row_number() OVER (PARTITION BY model_version, customer_id
                                     ORDER BY scored_at DESC, score_id DESC) AS rn FROM u) WHERE rn = 1),
lr AS (SELECT l.*, r.release FROM l JOIN r USING (model_version)),
p AS (SELECT n.model_version, o.model_version AS previous_version, n.churn_prob AS p1, o.churn_prob AS p0,
             {_TIER_SQL.format(p='n.churn_prob')} AS t1, {_TIER_SQL.format(p='o.churn_prob')} AS t0
      FROM lr n JOIN lr o ON n.customer_id = o.customer_id AND n.release = o.release + 1),
k AS (SELECT *, CASE t1 WHEN 'low' THEN 0 WHEN 'medium' THEN 1 ELSE 2 END AS k1,
                CASE t0 WHEN 'low' THEN 0 WHEN 'medium' THEN 1 ELSE 2 END AS k0 FROM p)
SELECT model_version, previous_version, count(*)::BIGINT AS customers,
       count(*) FILTER (WHERE k1 = k0)::BIGINT AS same_tier,
       count(*) FILTER (WHERE k1 = k0)::DOUBLE / count(*) AS tier_agreement,
       count(*) FILTER (WHERE k1 > k0)::BIGINT AS moved_up,
       count(*) FILTER (WHERE k1 < k0)::BIGINT AS moved_down,
       count(*) FILTER (WHERE (p1 >= 0.35) = (p0 >= 0.35))::DOUBLE / count(*) AS flag_agreement,
       avg(abs(p1 - p0)) AS mean_abs_diff, corr(p1, p0) AS correlation
FROM k GROUP BY model_version, previous_version
"""


def score_calibration_by_decile(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Observed churn rate against mean logged probability per model version and decile of
    the probability scale: well-ranked scores can still be too high or too low."""
    return S.calibration_by_bin(labelled_scores(spark, tables_dir, None), bins)


def model_version_score_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier, flag and probability agreement of each version with the previous release,
    over the customers both scored, to check a new version before switching to it."""
    return S.version_score_agreement(load_churn_scores(spark, table_path(tables_dir, "churn_scores")))
