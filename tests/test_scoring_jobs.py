"""Scoring jobs from stored model to written records: tables, requests and the stream."""

import datetime as dt
import json
import os
from pathlib import Path

import pytest
from helpers import rows_of
from pyspark.sql import functions as F

from churnwise.operators import model as ML
from churnwise.plans import model as jobs
from churnwise.sources.tables import SCORE_REQUESTS_SCHEMA
from churnwise.streaming.jobs import request_stream_scoring

GOOD = {"days_since_active": 3, "weekly_event_rate": 1.5, "tenure_days": 100, "days_to_renewal": -4,
        "feature_breadth": 0.25, "total_session_mins": 12.0, "plan_encoded": 1}
IDLE = GOOD | {"days_since_active": 80, "weekly_event_rate": 0.1}


@pytest.fixture(scope="module")
def model_path(spark, data_root, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("model"))
    return jobs.train_model(spark, os.path.join(data_root, "sf0.01"), out_dir=out, params={"numTrees": 10}).model_path


def _records(folder):
    """JSON records of all files that a job wrote to ``folder``."""
    return [json.loads(line) for part in sorted(Path(folder).glob("part-*")) for line in part.read_text().splitlines()]


def _requests(spark):
    # Requests made up for the test.
    item = lambda i, features: {"customer_id": i, "features": features}
    rows = [
        (1, "/predict", "7", GOOD),
        (2, "/predict", None, GOOD),
        (3, "/predict", "8", GOOD | {"feature_breadth": 2}),
        (4, "/predict/batch", None, [item("9", IDLE), item("8", GOOD), item("9", IDLE), {"features": GOOD}]),
        (5, "/predict/batch", None, [item("9", GOOD), item("10", {}), item(11, GOOD)]),
        (6, "/predict/batch", None, []),
        (7, "/predict/batch", None, GOOD),
        (8, "/predict", "7", GOOD),
    ]
    return spark.createDataFrame([(i, dt.datetime(2025, 1, i), e, c, json.dumps(b)) for i, e, c, b in rows], SCORE_REQUESTS_SCHEMA)


def test_requests_are_scored_in_batches_and_as_a_stream_alike(spark, model_path, work_dir):
    requests = _requests(spark)
    requests.write.parquet(f"{work_dir}/score_requests.parquet")
    batches = jobs.request_batch_scoring(spark, work_dir, model_path, out_dir=f"{work_dir}/batches")
    found = sorted(batches.collect(), key=lambda r: r.position)
    assert [(r.request_id, r.position, r.customer_id) for r in found] == [(4, 0, "9"), (4, 1, "8"), (4, 2, "9"), (4, 3, "unknown")]
    assert found[0][3:] == found[2][3:] and found[1][3:] == found[3][3:] and found[0].churn_prob > found[1].churn_prob
    assert sorted(_records(f"{work_dir}/batches/predictions"), key=lambda r: r["position"]) == [r.asDict() for r in found]
    errors = {r["request_id"]: (r["position"], r.get("customer_id")) for r in _records(f"{work_dir}/batches/errors")}
    assert errors == {5: (1, "10"), 7: (-1, None)}

    singles = jobs.single_request_scoring(spark, work_dir, model_path, out_dir=f"{work_dir}/singles")
    assert sorted((r.request_id, r.customer_id) for r in singles.collect()) == [(1, "7"), (8, "7")]
    rejected = {r["request_id"]: r["errors"] for r in _records(f"{work_dir}/singles/rejected")}
    assert rejected == {2: ["customer_id:invalid"], 3: ["feature_breadth:out_of_range"]}

    # The stream stops after the first requests, resumes with the rest, and a third start finds nothing new.
    model, _ = ML.load_model(spark, model_path)
    run = lambda: request_stream_scoring(spark, f"{work_dir}/in", model, f"{work_dir}/out", f"{work_dir}/progress", files_per_trigger=1)
    requests.where("request_id <= 4").coalesce(1).write.mode("append").parquet(f"{work_dir}/in")
    assert {r.request_id for r in run().collect()} == {1, 4}
    requests.where("request_id > 4").repartition(2).write.mode("append").parquet(f"{work_dir}/in")
    expected = rows_of(singles.withColumn("position", F.lit(0)).select(*batches.columns).union(batches))
    assert rows_of(run()) == expected == rows_of(run())
    assert sorted(r.request_id for r in spark.read.parquet(f"{work_dir}/out/rejected").collect()) == [2, 3, 5, 7]


def test_refresh_can_run_again_into_its_folder(spark, small_dir, work_dir):
    first, second = (jobs.churn_model_refresh(spark, small_dir, out_dir=work_dir, params={"numTrees": 10}).first() for _ in range(2))
    assert first == second
    assert first.train_rows + first.test_rows + first.quarantined_rows == first.feature_rows
    assert spark.read.parquet(f"{work_dir}/splits").count() == first.train_rows + first.test_rows
    for name in ("features_csv", "quarantine", "model", "importances", "evaluation/summary", "evaluation/threshold_curve"):
        assert os.path.isdir(f"{work_dir}/{name}")
