"""Structured Streaming jobs: request validation and scoring, event ingest,
a continuously updated feature table and running tier counts.

Every job reads a folder of Parquet files as a file stream with a declared
schema, keeps its progress in a checkpoint folder, and writes outputs that a
restart cannot duplicate:

* stateless jobs (validation, scoring) run the batch operators inside
  ``foreachBatch`` and write each micro-batch into its own ``batch_id``
  partition with dynamic overwrite, so replaying a batch after a failure
  replaces exactly what that batch wrote;
* the event ingest uses the stored table itself as its de-duplication state:
  a micro-batch keeps only rows absent from the stored partitions of the
  days it touches, so a replayed batch adds nothing;
* the feature table and the tier counts are streaming aggregations whose
  state lives in the checkpoint; each trigger rewrites the small result.

``run_available`` drains what is in the source folder and stops
(``availableNow``), which is how tests and scheduled runs use these jobs; the
same queries run continuously with a processing-time trigger.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.ml import PipelineModel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from churnwise.config import DEFAULT_AS_OF, LOOKBACK_DAYS, TUNED_THRESHOLD
from churnwise.operators import features as feat
from churnwise.operators import model as ML
from churnwise.operators import requests as R
from churnwise.operators import scores as S
from churnwise.sources.tables import (
    CHURN_SCORES_SCHEMA,
    SCORE_REQUESTS_SCHEMA,
    USAGE_EVENTS_SCHEMA,
    conform,
    with_event_day,
)

BATCH_COLUMN = "batch_id"
# Rows of a day that one task writes to the event table, about.
ROWS_PER_FILE = 1_000_000

# Reference SQL (DuckDB): the distinct usage rows with their calendar day.
EVENTS_INGEST_SQL = """
SELECT DISTINCT event_id, customer_id, event_date, CAST(event_date AS DATE) AS event_day, feature_used,
       session_minutes, ingested_at
FROM usage_events
"""


def read_stream(
    spark: SparkSession, source: str, schema: T.StructType, table: str, files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream of Parquet files under ``source``, conformed to ``schema``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return conform(reader.parquet(source), schema, table)


def run_available(writer: DataStreamWriter, checkpoint: str, name: str) -> None:
    """Start ``writer`` with ``availableNow``, wait until the source is drained, surface errors."""
    query = writer.option("checkpointLocation", checkpoint).queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {query.exception()}")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this micro-batch's partition of ``path`` (idempotent on replay)."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything the batches wrote to ``path`` (empty when none ran)."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as error:
        if not _nothing_written(error):
            raise
        return spark.createDataFrame([], schema)


def _nothing_written(error: AnalysisException) -> bool:
    """Whether a read failed because no batch has written to the folder yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


_VALIDATION_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("errors", T.ArrayType(T.StringType())),
    ]
)


def stream_request_validation(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Validate requests as they arrive: valid items and rejects to separate outputs.

    Returns the union of both outputs once the available input is drained.
    """
    requests = read_stream(spark, source, SCORE_REQUESTS_SCHEMA, "score_requests", files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = R.validate_requests(batch).persist()
        _write_batch(checked.where(F.col("valid")), f"{out_dir}/valid", batch_id)
        _write_batch(checked.where(~F.col("valid")), f"{out_dir}/rejected", batch_id)
        checked.unpersist()

    run_available(requests.writeStream.foreachBatch(handle), checkpoint, "request_validation")
    valid = _read_batches(spark, f"{out_dir}/valid", _VALIDATION_SCHEMA)
    rejected = _read_batches(spark, f"{out_dir}/rejected", _VALIDATION_SCHEMA)
    return valid.unionByName(rejected)


_PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("churn_prob", T.DoubleType()),
        T.StructField("churn_flag", T.BooleanType()),
        T.StructField("risk_tier", T.StringType()),
    ]
)


def request_stream_scoring(
    spark: SparkSession,
    source: str,
    model: PipelineModel,
    out_dir: str,
    checkpoint: str,
    threshold: float = TUNED_THRESHOLD,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Score requests as they arrive with a model loaded once at start.

    Valid ``/predict`` requests give one record at position 0; a batch request
    is scored all or nothing, which a single micro-batch can decide since a
    request arrives whole.  One reject record per rejected request goes to a
    second output; invalid input never stops the stream.
    """
    requests = read_stream(spark, source, SCORE_REQUESTS_SCHEMA, "score_requests", files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        validated = R.validated_items(batch).persist()
        accepted = R.valid_single_items(validated).unionByName(R.valid_batch_items(validated))
        _write_batch(ML.score_items(model, accepted, threshold), f"{out_dir}/predictions", batch_id)
        bad = validated.where(~F.col("valid"))
        first = bad.groupBy("request_id", "endpoint").agg(
            F.min_by(F.struct("position", "customer_id", "errors"), F.col("position")).alias("f")
        )
        _write_batch(
            first.select("request_id", "endpoint", "f.position", "f.customer_id", "f.errors"),
            f"{out_dir}/rejected",
            batch_id,
        )
        validated.unpersist()

    run_available(requests.writeStream.foreachBatch(handle), checkpoint, "request_scoring")
    return _read_batches(spark, f"{out_dir}/predictions", _PREDICTION_SCHEMA)


_INGESTED_COLUMNS = ["event_id", "customer_id", "event_date", "event_day", "feature_used", "session_minutes", "ingested_at"]


def stream_events_ingest(
    spark: SparkSession, source: str, table_dir: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Append each distinct usage row once to a table partitioned by ``event_day``.

    The stored table is the de-duplication state: a micro-batch is reduced to
    its distinct rows and anti-joined (NULL-safe, on all six columns) with the
    stored partitions of the days it touches.
    """
    events = read_stream(spark, source, USAGE_EVENTS_SCHEMA, "usage_events", files_per_trigger)
    keys = [c for c in _INGESTED_COLUMNS if c != "event_day"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = with_event_day(batch).select(*_INGESTED_COLUMNS).dropDuplicates()
        sizes = dict(map(tuple, with_event_day(batch).groupBy("event_day").count().collect()))  # days of one batch
        days = list(sizes)
        if not days:
            return
        try:
            stored = spark.read.parquet(table_dir).where(F.col("event_day").isin(*days)).select(*_INGESTED_COLUMNS)
            cond = [rows[c].eqNullSafe(stored[c]) for c in keys]
            fresh = rows.join(stored, cond, "left_anti")
        except AnalysisException as error:
            if not _nothing_written(error):
                raise
            fresh = rows
        # One file per touched day and batch, more only if a day is large: without
        # the exchange every task would add a file to every day it saw, and later
        # batches would read ever more small files.
        part = F.pmod(F.hash("event_id"), F.lit(math.ceil(max(sizes.values()) / ROWS_PER_FILE)))
        fresh.repartition("event_day", part).write.mode("append").partitionBy("event_day").parquet(table_dir)

    run_available(events.writeStream.foreachBatch(handle), checkpoint, "events_ingest")
    return spark.read.parquet(table_dir).select(*_INGESTED_COLUMNS)


def stream_customer_features(
    spark: SparkSession,
    source: str,
    customers: DataFrame,
    out_dir: str,
    checkpoint: str,
    as_of: _dt.date = DEFAULT_AS_OF,
    days: int = LOOKBACK_DAYS,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the filled feature table current from the usage stream.

    Streaming state holds one row per (customer, feature name) of the
    look-back window: event count, minutes, first and last day.  Distinct
    feature counts then follow exactly from the state rows, so late and
    repeated events count as in the batch job and no event is dropped for
    lateness.  After each trigger the feature table is rebuilt from the state
    (complete output) and the customers table, and replaces the stored one.
    """
    events = read_stream(spark, source, USAGE_EVENTS_SCHEMA, "usage_events", files_per_trigger)
    recent = feat.events_in_window(events, as_of, days)
    partial = recent.groupBy("customer_id", "feature_used").agg(
        F.count("event_id").alias("event_count"),
        F.max(F.col("event_date").cast("date")).alias("last_active_date"),
        F.min(F.col("event_date").cast("date")).alias("first_event_date"),
        F.sum("session_minutes").alias("minutes_sum"),
    )

    def handle(state: DataFrame, batch_id: int) -> None:
        activity = state.groupBy("customer_id").agg(
            F.sum("event_count").alias("event_count"),
            F.max("last_active_date").alias("last_active_date"),
            F.min("first_event_date").alias("first_event_date"),
            F.count("feature_used").alias("features_used"),
            F.sum("minutes_sum").alias("minutes_sum"),
        )
        table = feat.features_from_activity(customers, activity, as_of, days)
        table.write.mode("overwrite").parquet(f"{out_dir}/features")

    run_available(partial.writeStream.outputMode("complete").foreachBatch(handle), checkpoint, "customer_features")
    return spark.read.parquet(f"{out_dir}/features")


def stream_score_tier_counts(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    threshold: float = TUNED_THRESHOLD,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Running scores, flagged scores and mean probability per version, run day and tier."""
    scores = read_stream(spark, source, CHURN_SCORES_SCHEMA, "churn_scores", files_per_trigger)
    counts = S.risk_tier_counts(scores, threshold)

    def handle(result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(f"{out_dir}/tier_counts")

    run_available(counts.writeStream.outputMode("complete").foreachBatch(handle), checkpoint, "score_tier_counts")
    return spark.read.parquet(f"{out_dir}/tier_counts")
