import datetime as dt
import json

from pyspark.sql import functions as F

from churnwise.operators import features as feat
from churnwise.operators import requests as R
from churnwise.sources.tables import CUSTOMERS_SCHEMA, SCORE_REQUESTS_SCHEMA, USAGE_EVENTS_SCHEMA
from churnwise.streaming import jobs

from helpers import rows_of

T = dt.datetime
GOOD = {"days_since_active": 3, "weekly_event_rate": 1.5, "tenure_days": 100, "days_to_renewal": -4,
        "feature_breadth": 0.25, "total_session_mins": 12.0, "plan_encoded": 1}


def _land(df, folder, name):
    """Add one file of new rows to the source folder (``name`` only labels the call)."""
    df.coalesce(1).write.mode("append").parquet(folder)


def test_request_validation_stream_resumes_without_duplicates(spark, work_dir):
    # Requests made up for the test.
    first = spark.createDataFrame(
        [(1, T(2025, 1, 1), "/predict", "7", json.dumps(GOOD)), (2, T(2025, 1, 1), "/predict", None, "{bad")],
        SCORE_REQUESTS_SCHEMA,
    )
    second = spark.createDataFrame(
        [(3, T(2025, 1, 2), "/predict/batch", None, json.dumps([{"customer_id": "8", "features": GOOD}, {"features": {}}]))],
        SCORE_REQUESTS_SCHEMA,
    )
    source, out, ckpt = f"{work_dir}/in", f"{work_dir}/out", f"{work_dir}/ckpt"
    _land(first, source, "a")
    got1 = jobs.stream_request_validation(spark, source, out, ckpt, files_per_trigger=1)
    assert got1.count() == 2
    again = jobs.stream_request_validation(spark, source, out, ckpt, files_per_trigger=1)
    assert again.count() == 2  # a restart with nothing new adds nothing
    _land(second, source, "b")
    final = jobs.stream_request_validation(spark, source, out, ckpt, files_per_trigger=1)
    both = first.unionByName(second)
    want = rows_of(R.validate_requests(both))
    assert rows_of(final.select(*R.validate_requests(both).columns)) == want


def test_event_ingest_drops_replays_across_batches(spark, work_dir):
    row = (1, 5, T(2025, 6, 1, 8), "search", 1.0, T(2025, 6, 1, 9))
    a = spark.createDataFrame([row, row, (2, 5, T(2025, 6, 2), None, None, T(2025, 6, 2))], USAGE_EVENTS_SCHEMA)
    b = spark.createDataFrame([row, (1, 5, T(2025, 6, 1, 8), "search", 2.0, T(2025, 6, 1, 9))], USAGE_EVENTS_SCHEMA)
    source, table, ckpt = f"{work_dir}/in", f"{work_dir}/events", f"{work_dir}/ckpt"
    _land(a, source, "a")
    _land(b, source, "b")
    out = jobs.stream_events_ingest(spark, source, table, ckpt, files_per_trigger=1)
    assert out.count() == 3  # the replayed row once; a same-id row that differs is kept
    assert jobs.stream_events_ingest(spark, source, table, ckpt, files_per_trigger=1).count() == 3
    assert out.where(F.col("event_day") == dt.date(2025, 6, 1)).count() == 2


def test_event_ingest_spreads_a_large_day_over_tasks(spark, work_dir, monkeypatch):
    monkeypatch.setattr(jobs, "ROWS_PER_FILE", 50)
    day = T(2025, 6, 1, 8)
    _land(spark.createDataFrame([(i, 5, day, "search", 1.0, day) for i in range(400)], USAGE_EVENTS_SCHEMA), f"{work_dir}/in", "a")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")  # so few rows would be merged into one task again
    try:
        out = jobs.stream_events_ingest(spark, f"{work_dir}/in", f"{work_dir}/events", f"{work_dir}/ckpt")
    finally:
        spark.conf.unset(merging)
    assert out.count() == out.distinct().count() == 400
    assert len(out.inputFiles()) > 1


def test_feature_stream_equals_batch(spark, work_dir):
    customers = spark.createDataFrame(
        [(5, "pro", dt.date(2024, 1, 1), None, 1), (6, "free", dt.date(2024, 2, 1), dt.date(2026, 1, 1), 0)],
        CUSTOMERS_SCHEMA,
    )
    e1 = spark.createDataFrame(
        [(1, 5, T(2025, 6, 1), "search", 1.0, T(2025, 6, 1)), (2, 6, T(2025, 5, 1), "export", None, T(2025, 6, 9))],
        USAGE_EVENTS_SCHEMA,
    )
    e2 = spark.createDataFrame(
        [(1, 5, T(2025, 6, 1), "search", 1.0, T(2025, 6, 1)), (3, 5, T(2025, 4, 1), "Search", 2.5, T(2025, 6, 20))],
        USAGE_EVENTS_SCHEMA,
    )
    source, out, ckpt = f"{work_dir}/in", f"{work_dir}/out", f"{work_dir}/ckpt"
    _land(e1, source, "a")
    jobs.stream_customer_features(spark, source, customers, out, ckpt, files_per_trigger=1)
    _land(e2, source, "b")
    streamed = jobs.stream_customer_features(spark, source, customers, out, ckpt, files_per_trigger=1)
    batch = feat.customer_features(customers, e1.unionByName(e2), dt.date(2025, 6, 30))
    assert rows_of(streamed) == rows_of(batch)
