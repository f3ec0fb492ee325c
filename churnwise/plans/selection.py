"""Choosing models: promotion of a retrained model, backtests in time and tuning by cross-validation."""

from __future__ import annotations

import datetime as _dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_AS_OF, MODEL_INPUTS
from churnwise.functions.dates import as_day, lower_bound, to_date_value, upper_bound
from churnwise.operators import features as feat
from churnwise.operators import metrics as M
from churnwise.operators import model as ML
from churnwise.operators import model_store
from churnwise.operators import prepare as P
from churnwise.operators.learning import at_once, learn, score, stratified_folds
from churnwise.plans.features import load_inputs
from churnwise.plans.model import prepare_training_data
from churnwise.session import new_work_dir
from churnwise.sources.files import write_table

log = logging.getLogger(__name__)

# Quarter ends whose models a backtest learns or judges.
QUARTER_ENDS = tuple(_dt.date(y, m, d) for y, m, d in ((2024, 3, 31), (2024, 6, 30), (2024, 9, 30), (2024, 12, 31), (2025, 3, 31)))
# Largest depth and fewest rows per leaf of the forests that tuning compares.
FOREST_SETTINGS = ((4, 10), (8, 10), (8, 50), (12, 10))


def churn_model_promotion(
    spark: SparkSession, tables_dir: str, as_of=None, current_as_of=None, store: str | None = None, params: dict | None = None
) -> DataFrame:
    """Learn a model at ``as_of`` and make it current if it ranks held-out customers at least as well as the current one.

    Every fifth customer (ids divisible by 5) is held out of all learning.  A model store without a
    model first gets one learned at ``current_as_of``; otherwise its current model is judged and
    ``current_as_of`` is the day that model learned from.  The replaced model stays in the store
    (``model_store.go_back``).  Without held-out customers of both classes nothing is promoted.
    """
    day = to_date_value(as_of, DEFAULT_AS_OF)
    out = new_work_dir(spark, "churn_model_promotion")
    store = store or f"{out}/store"
    current = model_store.read_current(spark, store)
    current_day = to_date_value(current["info"]["as_of"] if current else current_as_of, _dt.date(2025, 5, 31))

    snapshots = feat.snapshot_features(*load_inputs(spark, tables_dir), sorted({current_day, day}))
    write_table(snapshots.where(~P.quarantine_condition()), f"{out}/snapshots", partition_by=["as_of"])
    rows = spark.read.schema(snapshots.schema).parquet(f"{out}/snapshots")
    held_out = F.col("customer_id") % 5 == 0
    learned_at = lambda d: learn(rows.where((F.col("as_of") == d) & ~held_out), params=params)
    if current is None:
        model_store.publish(spark, store, learned_at(current_day), {"as_of": current_day.isoformat()})
    models = {"current": model_store.load_current(spark, store), "candidate": learned_at(day)}

    judged = rows.where((F.col("as_of") == day) & held_out)
    scored = [score(model, judged).withColumn("model", F.lit(name)) for name, model in models.items()]
    found = {r["model"]: r for r in M.roc_auc_table(reduce(DataFrame.union, scored), groups=("model",)).collect()}
    auc = {name: found[name]["roc_auc"] if name in found else None for name in models}
    promoted = auc["candidate"] is not None and auc["candidate"] >= auc["current"]
    if promoted:
        model_store.publish(spark, store, models["candidate"], {"as_of": day.isoformat()})
    churned = found["candidate"]["positives"] if found else 0
    total = churned + found["candidate"]["negatives"] if found else 0
    log.info("model of %s %s: %s against %s", day, "promoted" if promoted else "not promoted", auc["candidate"], auc["current"])
    return spark.createDataFrame(
        [(day, current_day, total, churned, auc["current"], auc["candidate"], promoted)],
        "as_of date, current_as_of date, held_out_rows bigint, held_out_churned bigint,"
        " current_auc double, candidate_auc double, promoted boolean",
    )


def lapsed_snapshots(customers: DataFrame, events: DataFrame, days: tuple[_dt.date, ...], outcome_days: int = 90) -> DataFrame:
    """Feature rows of active customers at each of ``days``, with ``lapsed``: 1 if no event follows within ``outcome_days``."""
    rows = feat.snapshot_features(customers, events, list(days)).where("total_events >= 1 and plan_type is not null")
    span = lower_bound(events, "event_date", min(days)) & upper_bound(events, "event_date", max(days) + _dt.timedelta(days=outcome_days))
    used = events.where(span).select("customer_id", as_day("event_date").alias("day")).distinct()
    followed = F.filter(
        F.array(*map(F.lit, days)), lambda d: (F.col("day") > d) & (F.col("day") <= F.date_add(d, outcome_days))
    )
    stayed = used.select("customer_id", F.explode(followed).alias("as_of")).distinct().withColumn("stayed", F.lit(1))
    joined = rows.join(stayed, ["as_of", "customer_id"], "left")
    return joined.withColumn("lapsed", F.when(F.col("stayed").isNull(), 1).otherwise(0)).drop("stayed")


def churn_backtest(
    spark: SparkSession, tables_dir: str, days: tuple[_dt.date, ...] = QUARTER_ENDS, params: dict | None = None
) -> DataFrame:
    """How well the model of each quarter end ranks, at the next one, who then stopped using the product."""
    path = f"{new_work_dir(spark, 'churn_backtest')}/snapshots"
    snapshots = lapsed_snapshots(*load_inputs(spark, tables_dir), days)
    write_table(snapshots, path, partition_by=["as_of"])
    rows = spark.read.schema(snapshots.schema).parquet(path)
    counts = rows.groupBy("as_of").agg(F.count(F.lit(1)).alias("rows"), F.sum("lapsed").alias("lapsed"))
    held = {r["as_of"]: (r["rows"], r["lapsed"]) for r in counts.collect()}

    def judged(pair: tuple[_dt.date, _dt.date]) -> tuple:
        train, test = pair
        sizes = *held.get(train, (0, 0)), *held.get(test, (0, 0))
        both_outcomes = 0 < sizes[1] < sizes[0] and 0 < sizes[3] < sizes[2]
        if not both_outcomes:
            return test, train, *sizes, None
        model = learn(rows.where(F.col("as_of") == train), "lapsed", params)
        scored = score(model, rows.where(F.col("as_of") == test), "lapsed")
        return test, train, *sizes, M.roc_auc_table(scored).first()["roc_auc"]

    return spark.createDataFrame(
        at_once(judged, zip(days, days[1:], strict=False)),
        "test_date date, train_date date, train_rows bigint, train_lapsed bigint, test_rows bigint, test_lapsed bigint, roc_auc double",
    )


def churn_model_tuning(
    spark: SparkSession,
    tables_dir: str,
    as_of=None,
    folds: int = 3,
    settings: tuple[tuple[int, int], ...] = FOREST_SETTINGS,
    out_dir: str | None = None,
    params: dict | None = None,
) -> DataFrame:
    """Rank forest settings by cross-validation on the train split, then store the best one's model (``best_model/``).

    A fold without both classes fails the job, as its ranking could not be judged.
    """
    prep = prepare_training_data(spark, tables_dir, as_of, out_dir)
    train = prep.prepared.where("split = 'train'").drop("split")
    write_table(stratified_folds(train, folds), f"{prep.out_dir}/folds", partition_by=["fold"])
    rows = spark.read.parquet(f"{prep.out_dir}/folds")

    # What a forest learns from, once for all settings: weighted rows and their scaler.
    prepared = lambda learned: (P.with_class_weight(learned), P.collect_scaler(P.fit_scaler(learned)))
    learned_by = at_once(lambda fold: prepared(rows.where(F.col("fold") != fold)), range(folds))

    def fitted(learned: tuple, setting: tuple[int, int]):
        return ML.fit_model(*learned, {**(params or {}), "maxDepth": setting[0], "minInstancesPerNode": setting[1]})

    def judged(case: tuple[tuple[int, int], int]) -> tuple:
        setting, fold = case
        held_out = rows.where(F.col("fold") == fold).select("customer_id", *MODEL_INPUTS, F.col("churned").alias("label"))
        auc = M.roc_auc_table(ML.probability(fitted(learned_by[fold], setting), held_out))
        M.require_both_classes(auc)
        return *setting, fold, auc.first()["roc_auc"]

    found = at_once(judged, [(setting, fold) for setting in settings for fold in range(folds)])
    n, table = rows.count(), []
    for setting in settings:
        areas = [auc for *case, _, auc in found if tuple(case) == setting]
        mean = sum(areas) / folds
        table.append((*setting, n, mean, (sum((a - mean) ** 2 for a in areas) / folds) ** 0.5))
    table.sort(key=lambda r: (-r[3], r[0], -r[1]))
    ML.save_model(spark, fitted(prepared(rows), table[0][:2]), prep.classes, f"{prep.out_dir}/best_model")
    return spark.createDataFrame(
        [(*row, rank) for rank, row in enumerate(table, 1)],
        "max_depth int, min_leaf_rows int, train_rows bigint, mean_auc double, sd_auc double, rank int",
    )
