"""Model jobs: preparation, training, evaluation, refresh and scoring.

The chain for one ``as_of`` writes every artifact under one output folder:

``features_csv/``        the exported feature table
``features/``            the export read back, which the steps below read
``quarantine/``          feature rows left out for a NULL label, plan or input
``prepared/split=...``   kept rows with their raw inputs, stored by split
``splits/split=...``     the same rows with standardized inputs
``scaler/``, ``plan_classes/``   the fitted preparation
``model/``               the pipeline (scaler, assembler, forest) and plan encoding
``importances/``         one JSON object, largest importance first
``evaluation/``          test predictions, summary, reports, confusion matrix, curve
"""

from __future__ import annotations

import datetime as _dt
import json
import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_AS_OF, DEFAULT_THRESHOLD, MODEL_INPUTS, TEST_SIZE, TUNED_THRESHOLD
from churnwise.functions.dates import to_date_value
from churnwise.functions.numeric import round_half_up
from churnwise.operators import metrics as M
from churnwise.operators import model as ML
from churnwise.operators import prepare as P
from churnwise.operators import requests as R
from churnwise.operators.drivers import lower_medians, risk_drivers
from churnwise.operators.quality import importance_ranking
from churnwise.operators.single import with_single_row
from churnwise.plans.features import MODEL_INPUT_ROWS_SQL, build_customer_features, model_input_rows
from churnwise.session import new_work_dir
from churnwise.sources.files import write_json_records, write_table
from churnwise.sources.tables import load_score_requests, table_path

log = logging.getLogger(__name__)

# Reference SQL (DuckDB): rows per split and class, from the quota rule alone.
SPLIT_CLASS_COUNTS_SQL = f"""
WITH m AS ({MODEL_INPUT_ROWS_SQL}),
k AS (SELECT churned, count(*) AS c FROM m WHERE churned IS NOT NULL GROUP BY churned),
t AS (SELECT sum(c) AS n, (sum(c) + 4) // 5 AS test FROM k),
q AS (SELECT k.churned, k.c, (t.test * k.c) // t.n AS base, (t.test * k.c) % t.n AS rem, t.test FROM k, t),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, churned ASC) AS rk,
             test - sum(base) OVER () AS leftover FROM q),
f AS (SELECT churned, c, base + CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS test_rows FROM r),
grid AS (SELECT s.split, l.churned FROM (VALUES ('train'), ('test')) s(split), (VALUES (0), (1)) l(churned))
SELECT g.split, CAST(g.churned AS INTEGER) AS churned,
       CAST(coalesce(CASE WHEN g.split = 'test' THEN f.test_rows ELSE f.c - f.test_rows END, 0) AS BIGINT) AS rows
FROM grid g LEFT JOIN f ON g.churned = f.churned
"""

# Reference SQL: row counts of the inputs, the feature table and the split.
def _row_counts_sql() -> str:
    from churnwise.plans.features import CUSTOMER_FEATURES_SQL

    return f"""
WITH f AS ({CUSTOMER_FEATURES_SQL}),
k AS (SELECT count(*) AS features,
             count(*) FILTER (WHERE churned IS NULL OR plan_type IS NULL OR days_since_active IS NULL
                              OR weekly_event_rate IS NULL OR tenure_days IS NULL OR days_to_renewal IS NULL
                              OR feature_breadth IS NULL OR total_session_mins IS NULL) AS quarantined
      FROM f)
SELECT 'customers' AS name, (SELECT count(*) FROM customers) AS rows
UNION ALL SELECT 'usage_events', (SELECT count(*) FROM usage_events)
UNION ALL SELECT 'features', features FROM k
UNION ALL SELECT 'train', features - quarantined - (features - quarantined + 4) // 5 FROM k
UNION ALL SELECT 'test', (features - quarantined + 4) // 5 FROM k
UNION ALL SELECT 'quarantined', quarantined FROM k
"""


ROW_COUNTS_SQL = _row_counts_sql()


@dataclass
class Preparation:
    """Outcome of the preparation: stored kept rows by split and the fitted statistics."""

    out_dir: str
    feature_rows: int
    quarantined_rows: int
    prepared: DataFrame  # customer_id, plan_type, raw inputs, churned, split
    classes: DataFrame
    stats: list[tuple[str, float, float]]


@dataclass
class TrainingRun:
    """A trained chain: preparation, fitted model and where everything was written."""

    preparation: Preparation
    model: PipelineModel
    model_path: str
    importances: DataFrame


def _as_of(value) -> _dt.date:
    return to_date_value(value, DEFAULT_AS_OF)


def prepare_training_data(
    spark: SparkSession, tables_dir: str, as_of=None, out_dir: str | None = None, test_size: float = TEST_SIZE
) -> Preparation:
    """Export features, quarantine unusable rows, encode the plan, split exactly and fit the scaler."""
    day = _as_of(as_of)
    out = out_dir or new_work_dir(spark, "churn_model")
    build = build_customer_features(spark, tables_dir, day, out)
    features = build.features
    bad = P.quarantine_condition()
    write_table(features.where(bad), f"{out}/quarantine")
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    kept = features.where(~bad)
    classes = P.plan_classes(kept)
    write_table(classes, f"{out}/plan_classes")
    classes = spark.read.parquet(f"{out}/plan_classes")
    encoded = P.encode_plan(kept, classes).select(
        "customer_id", "plan_type", *[F.col(c).cast("double").alias(c) for c in MODEL_INPUTS], "churned"
    )
    class_counts = {r["churned"]: r["n"] for r in encoded.groupBy("churned").agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = P.split_quotas(class_counts, test_size)
    bits = P.bucket_bits_for(max(class_counts.values()))
    split = P.stratified_split(encoded, "churned", quotas, test_size, key_cols=("customer_id",), bucket_bits=bits)
    write_table(split, f"{out}/prepared", partition_by=["split"])
    prepared = spark.read.parquet(f"{out}/prepared")
    stats_df = P.fit_scaler(prepared.where(F.col("split") == "train"))
    write_table(stats_df.coalesce(1), f"{out}/scaler")
    stats = P.collect_scaler(spark.read.parquet(f"{out}/scaler"))
    scaled = P.apply_scaler(prepared, stats).select("customer_id", "split", *MODEL_INPUTS, "churned")
    write_table(scaled, f"{out}/splits", partition_by=["split"])
    return Preparation(out, build.rows, quarantined, prepared, classes, stats)


def training_data_prep(spark: SparkSession, tables_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Prepared rows: split and standardized inputs, read back from the stored splits."""
    prep = prepare_training_data(spark, tables_dir, as_of, out_dir)
    stored = spark.read.parquet(f"{prep.out_dir}/splits")
    return stored.select("customer_id", "split", *MODEL_INPUTS, "churned")


def stratified_split_job(spark: SparkSession, tables_dir: str, as_of=None, test_size: float = TEST_SIZE) -> DataFrame:
    """Train or test for each labelled model input row; exact per-class test quotas."""
    rows = model_input_rows(spark, tables_dir, as_of).where(F.col("churned").isNotNull())
    return P.stratified_split(rows, "churned", None, test_size, key_cols=("customer_id",)).select(
        "customer_id", "churned", "split"
    )


def split_class_counts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Rows per split and class of the stratified split, all four cells present."""
    split = stratified_split_job(spark, tables_dir, as_of)
    counts = split.groupBy("split", "churned").agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.createDataFrame([(s, c) for s in ("train", "test") for c in (0, 1)], "split string, churned int")
    return grid.join(counts, ["split", "churned"], "left").select(
        "split", "churned", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def row_counts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Rows of both inputs, the feature table, each split and the quarantine."""
    prep = prepare_training_data(spark, tables_dir, as_of)
    customers = spark.read.parquet(table_path(tables_dir, "customers")).count()
    events = spark.read.parquet(table_path(tables_dir, "usage_events")).count()
    by_split = {r["split"]: r["n"] for r in prep.prepared.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [
        ("customers", customers),
        ("usage_events", events),
        ("features", prep.feature_rows),
        ("train", by_split.get("train", 0)),
        ("test", by_split.get("test", 0)),
        ("quarantined", prep.quarantined_rows),
    ]
    return spark.createDataFrame(rows, "name string, rows bigint")


def _importances_json(ranked: DataFrame) -> str:
    rows = sorted(ranked.collect(), key=lambda r: r["rank"])  # one row per model input
    return json.dumps({r["feature"]: r["importance"] for r in rows})


def train_model(
    spark: SparkSession, tables_dir: str, as_of=None, out_dir: str | None = None, params: dict | None = None
) -> TrainingRun:
    """Fit the weighted forest on the train split and store model and importances."""
    day = _as_of(as_of)
    prep = prepare_training_data(spark, tables_dir, day, out_dir)
    train = P.with_class_weight(prep.prepared.where(F.col("split") == "train"))
    model = ML.fit_model(train, prep.stats, params)
    model_path = f"{prep.out_dir}/model"
    ML.save_model(spark, model, prep.classes, model_path)
    raw = spark.createDataFrame(ML.feature_importances(model), "position int, feature string, importance double")
    ranked = importance_ranking(raw)
    spark.createDataFrame([(_importances_json(ranked),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{prep.out_dir}/importances"
    )
    return TrainingRun(prep, model, model_path, ranked)


def churn_model_train(spark: SparkSession, tables_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Ranked feature importances of the trained forest."""
    return train_model(spark, tables_dir, as_of, out_dir).importances


def _score_test_split(spark: SparkSession, run: TrainingRun) -> DataFrame:
    """Score the test rows once and store them; every metric reads the stored table."""
    path = f"{run.preparation.out_dir}/evaluation/test_predictions"
    test = run.preparation.prepared.where(F.col("split") == "test").select("customer_id", *MODEL_INPUTS, "churned")
    scored = ML.probability(run.model, test).select(
        "customer_id", "churned", "p", M.predict_strict("p", DEFAULT_THRESHOLD).alias("prediction")
    )
    write_table(scored, path)
    return spark.read.parquet(path)


def test_split_predictions(spark: SparkSession, tables_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Probability and default prediction of every held-out test row."""
    return _score_test_split(spark, train_model(spark, tables_dir, as_of, out_dir))


@dataclass
class Evaluation:
    summary: DataFrame
    test_rows: int
    roc_auc: float


def evaluate_model(spark: SparkSession, run: TrainingRun, threshold: float = TUNED_THRESHOLD) -> Evaluation:
    """Write summary, reports at 0.5 and ``threshold``, confusion matrix and curve of the test split."""
    out = f"{run.preparation.out_dir}/evaluation"
    scored = _score_test_split(spark, run).withColumnRenamed("churned", "label")
    auc = M.roc_auc_table(scored, "label", "p")
    M.require_both_classes(auc)
    counts = scored.agg(
        F.count(F.lit(1)).alias("test_rows"), F.count(F.when(F.col("label") == 1, True)).alias("test_churned")
    )
    summary = with_single_row(auc, counts).select(
        round_half_up("roc_auc", 4).alias("roc_auc"),
        F.lit(DEFAULT_THRESHOLD).alias("default_threshold"),
        F.lit(float(threshold)).alias("tuned_threshold"),
        F.col("test_rows").cast("bigint").alias("test_rows"),
        F.col("test_churned").cast("bigint").alias("test_churned"),
    )
    write_json_records(summary.coalesce(1), f"{out}/summary")
    tuned = scored.withColumn("prediction", M.predict_at_least("p", threshold))
    write_table(M.classification_report(scored, "label"), f"{out}/report_default")
    write_table(M.classification_report(tuned, "label"), f"{out}/report_tuned")
    write_table(M.confusion_matrix(scored, "label"), f"{out}/confusion_matrix")
    write_table(M.f1_curve(M.precision_recall_curve(scored, "label", "p")), f"{out}/threshold_curve")
    stored = spark.read.schema(summary.schema).json(f"{out}/summary")
    row = stored.first()
    return Evaluation(stored, row["test_rows"], row["roc_auc"])


def churn_model_evaluate(spark: SparkSession, tables_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Evaluation summary of the trained model on the test split."""
    return evaluate_model(spark, train_model(spark, tables_dir, as_of, out_dir)).summary


def churn_model_refresh(
    spark: SparkSession, tables_dir: str, as_of=None, out_dir: str | None = None, params: dict | None = None
) -> DataFrame:
    """Run features, preparation, training and evaluation for one as_of; one summary row.

    Each stage raises on failure, so the chain stops at the first failing
    stage; outputs are written in overwrite mode, so a rerun replaces them.
    """
    day = _as_of(as_of)
    out = out_dir or new_work_dir(spark, "churn_model_refresh")
    run = train_model(spark, tables_dir, day, out, params)
    evaluation = evaluate_model(spark, run)
    prep = run.preparation
    test_rows = evaluation.test_rows
    train_rows = prep.prepared.where("split = 'train'").count()
    return spark.createDataFrame(
        [(day, prep.feature_rows, train_rows, test_rows, prep.quarantined_rows, evaluation.roc_auc)],
        "as_of date, feature_rows bigint, train_rows bigint, test_rows bigint, quarantined_rows bigint, roc_auc double",
    )


def _input_columns(rows: DataFrame) -> DataFrame:
    return P.explode_inputs(rows)


def churn_model_reload_scoring(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Scores of the model before saving and after loading it in a new session."""
    run = train_model(spark, tables_dir, as_of)
    path = f"{new_work_dir(spark, 'model_reload')}/model"
    ML.save_model(spark, run.model, run.preparation.classes, path)
    fresh = spark.newSession()
    loaded, _ = ML.load_model(fresh, path)
    rows = _input_columns(model_input_rows(spark, tables_dir, as_of)).select("customer_id", *MODEL_INPUTS)
    before = ML.probability(run.model, rows).withColumnRenamed("p", "p_before")
    both = ML.probability(loaded, before).withColumnRenamed("p", "p_after")
    return both.select(
        "customer_id", "p_before", "p_after", (F.col("p_before") == F.col("p_after")).alias("same")
    )


def load_stored_model(spark: SparkSession, model_path: str | None, tables_dir: str, as_of=None):
    """The model at ``model_path``, or one trained now when no path is given."""
    path = model_path or train_model(spark, tables_dir, as_of).model_path
    return ML.load_model(spark, path)


def checked_features(features: DataFrame, classes: DataFrame) -> DataFrame:
    """Feature rows with ``plan_encoded`` and ``reasons``, which is empty for rows that a model can score."""
    coded = features.join(classes, "plan_type", "left")
    missing = [F.when(F.col(c).isNull(), F.lit(f"{c}:missing")) for c in MODEL_INPUTS[:-1]]
    reasons = F.array_compact(
        F.array(
            F.when(F.col("plan_type").isNull(), F.lit("plan_type:missing")).when(
                F.col("plan_encoded").isNull(), F.lit("plan_type:unknown")
            ),
            *missing,
        )
    )
    return coded.withColumn("reasons", reasons)


def scorable_rows(checked: DataFrame) -> DataFrame:
    """``customer_id`` and the seven model inputs of the rows of ``checked_features`` without a reason against them."""
    return checked.where(F.size("reasons") == 0).select(
        "customer_id", *[F.col(c).cast("double").alias(c) for c in MODEL_INPUTS]
    )


def customer_scoring(
    spark: SparkSession,
    tables_dir: str,
    as_of=None,
    model_path: str | None = None,
    threshold: float = TUNED_THRESHOLD,
    out_dir: str | None = None,
) -> DataFrame:
    """Probability, flag and tier of every scorable feature row; rejects written apart."""
    model, classes = load_stored_model(spark, model_path, tables_dir, as_of)
    out = out_dir or new_work_dir(spark, "customer_scoring")
    features = build_customer_features(spark, tables_dir, _as_of(as_of), out).features
    checked = checked_features(features, classes)
    write_json_records(
        checked.where(F.size("reasons") > 0).select("customer_id", "plan_type", "reasons"), f"{out}/rejected"
    )
    records = ML.predictions(ML.probability(model, scorable_rows(checked)), threshold)
    write_json_records(records, f"{out}/predictions")
    return spark.read.schema(records.schema).json(f"{out}/predictions")


def _validated(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Validated request items, stored once under ``out`` and read back.

    Predictions and rejects both read the stored items, so each body is
    parsed once, and the stored table cuts the lineage.
    """
    items = R.validated_items(load_score_requests(spark, table_path(tables_dir, "score_requests")))
    write_table(items, f"{out}/validated")
    return spark.read.parquet(f"{out}/validated")


def request_batch_scoring(
    spark: SparkSession,
    tables_dir: str,
    model_path: str | None = None,
    threshold: float = TUNED_THRESHOLD,
    out_dir: str | None = None,
) -> DataFrame:
    """Items of valid batch requests scored; one error record per rejected batch."""
    model, _ = load_stored_model(spark, model_path, tables_dir)
    out = out_dir or new_work_dir(spark, "request_batch_scoring")
    validated = _validated(spark, tables_dir, out)
    write_json_records(R.batch_first_errors(validated), f"{out}/errors")
    records = ML.score_items(model, R.valid_batch_items(validated), threshold)
    write_json_records(records, f"{out}/predictions")
    return spark.read.schema(records.schema).json(f"{out}/predictions")


def single_request_scoring(
    spark: SparkSession,
    tables_dir: str,
    model_path: str | None = None,
    threshold: float = TUNED_THRESHOLD,
    out_dir: str | None = None,
) -> DataFrame:
    """Valid ``/predict`` requests scored; rejected requests written with their errors."""
    model, _ = load_stored_model(spark, model_path, tables_dir)
    out = out_dir or new_work_dir(spark, "single_request_scoring")
    validated = _validated(spark, tables_dir, out)
    singles = validated.where(F.col("endpoint") == F.lit(R.SINGLE_ENDPOINT))
    write_json_records(singles.where(~F.col("valid")).select("request_id", "customer_id", "errors"), f"{out}/rejected")
    records = ML.score_items(model, R.valid_single_items(validated), threshold).drop("position")
    write_json_records(records, f"{out}/predictions")
    return spark.read.schema(records.schema).json(f"{out}/predictions")


def customer_risk_drivers(
    spark: SparkSession, tables_dir: str, as_of=None, model_path: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """How much each model input raises or lowers each customer's churn score against a typical customer's."""
    model, classes = load_stored_model(spark, model_path, tables_dir, as_of)
    out = out_dir or new_work_dir(spark, "customer_risk_drivers")
    features = build_customer_features(spark, tables_dir, _as_of(as_of), out).features
    write_table(scorable_rows(checked_features(features, classes)), f"{out}/scorable")
    rows = spark.read.parquet(f"{out}/scorable")
    typical = lower_medians(rows)
    return risk_drivers(model, rows, typical) if typical else risk_drivers(model, rows, dict.fromkeys(MODEL_INPUTS, 0.0))
