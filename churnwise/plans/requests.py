"""Jobs over the scoring service's request log: parsing, validation and error reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.functions.dates import as_day
from churnwise.operators import requests as R
from churnwise.operators import skew
from churnwise.plans.features import load_inputs
from churnwise.session import new_work_dir
from churnwise.sources.files import write_table
from churnwise.sources.tables import load_score_requests, table_path


def load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request log read with its declared schema."""
    return load_score_requests(spark, table_path(tables_dir, "score_requests"))


def score_requests_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per scoring item with its customer id and the seven inputs as doubles."""
    return R.parse_requests(load_requests(spark, tables_dir))


def request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request item checked against the scoring input rules."""
    return R.validate_requests(load_requests(spark, tables_dir))


def batch_first_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First invalid item of each rejected batch request."""
    return R.batch_first_errors(R.validate_requests(load_requests(spark, tables_dir)))


def validation_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items and requests per endpoint and error code."""
    return R.validation_error_counts(R.validate_requests(load_requests(spark, tables_dir)))


def request_feature_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model inputs that clients sent, against the customer's features on the day of the request."""
    requests = load_requests(spark, tables_dir)
    customers, events = load_inputs(spark, tables_dir)
    work = new_work_dir(spark, "request_feature_skew")
    # Stored first, so that each body is parsed once and the filter on valid items reads their result.
    write_table(R.validated_items(requests), f"{work}/items")
    days = requests.select("request_id", as_day("received_at").alias("as_of"))
    items = spark.read.parquet(f"{work}/items").where("valid").join(days, "request_id")
    write_table(skew.sent_inputs(items, customers), f"{work}/sent")
    sent = spark.read.parquet(f"{work}/sent")
    return skew.input_skew(sent, skew.features_on_days(sent, events))
