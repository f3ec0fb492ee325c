"""Readers of the four raw tables, each with a declared schema.

A table is read as it is stored, then conformed to its declared schema: a
column stored with its declared type passes untouched (so filters still reach
the Parquet scan), a narrower number is widened, a date given as a timestamp
or ISO text is taken at its calendar day.  A missing column, or a value that
cannot be read as its declared type, fails the job with a message that names
the column instead of turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("plan_type", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("contract_end_date", T.DateType()),
        T.StructField("churned", T.IntegerType()),
    ]
)

USAGE_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("event_date", T.TimestampNTZType()),
        T.StructField("feature_used", T.StringType()),
        T.StructField("session_minutes", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

SCORE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

CHURN_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("scored_at", T.TimestampNTZType()),
        T.StructField("churn_prob", T.DoubleType()),
    ]
)

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)


class SchemaMismatchError(ValueError):
    """A stored table lacks a declared column or holds values of another type."""


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _checked(value: Column, raw: Column, table: str, column: str, type_name: str) -> Column:
    """``value``, or a run-time error naming the column where ``raw`` was set but unreadable."""
    message = F.concat(
        F.lit(f"{table}.{column}: cannot read as {type_name}: "), raw.cast("string")
    )
    return F.when(raw.isNull() | value.isNotNull(), value).otherwise(F.raise_error(message))


def _conform_column(df: DataFrame, table: str, field: T.StructField) -> Column:
    name = field.name
    if name not in df.columns:
        raise SchemaMismatchError(f"{table}: column {name!r} is missing (found {df.columns})")
    stored = df.schema[name].dataType
    target = field.dataType
    raw = F.col(name)
    if stored == target:
        return raw
    if isinstance(target, T.DateType):
        if isinstance(stored, (T.TimestampType, T.TimestampNTZType)):
            return raw.cast("date").alias(name)
        if isinstance(stored, T.StringType):
            parsed = F.try_to_date(F.trim(raw))
            return _checked(parsed, raw, table, name, "date").alias(name)
    elif isinstance(target, (T.TimestampNTZType, T.TimestampType)):
        if isinstance(stored, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            return raw.cast(target).alias(name)
        if isinstance(stored, T.StringType):
            parsed = F.try_to_timestamp(F.trim(raw)).cast(target)
            return _checked(parsed, raw, table, name, target.simpleString()).alias(name)
    elif isinstance(target, (T.LongType, T.IntegerType)):
        if isinstance(stored, _INTEGRAL):
            if isinstance(target, T.LongType) or not isinstance(stored, T.LongType):
                return raw.cast(target).alias(name)
            narrowed = F.when(raw.between(-(2**31), 2**31 - 1), raw.cast(target))
            return _checked(narrowed, raw, table, name, target.simpleString()).alias(name)
        if isinstance(stored, T.StringType):
            parsed = F.expr(f"try_cast(trim(`{name}`) AS {target.simpleString()})")
            return _checked(parsed, raw, table, name, target.simpleString()).alias(name)
    elif isinstance(target, T.DoubleType):
        if isinstance(stored, _NUMERIC):
            return raw.cast("double").alias(name)
        if isinstance(stored, T.StringType):
            parsed = F.expr(f"try_cast(trim(`{name}`) AS DOUBLE)")
            return _checked(parsed, raw, table, name, "double").alias(name)
    elif isinstance(target, T.StringType):
        if isinstance(stored, (T.StringType, T.VarcharType, T.CharType)):
            return raw.cast("string").alias(name)
        if isinstance(stored, _INTEGRAL):
            return raw.cast("string").alias(name)
    raise SchemaMismatchError(
        f"{table}: column {name!r} is stored as {stored.simpleString()}, "
        f"which cannot be read as {target.simpleString()}"
    )


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the declared columns of ``schema`` from ``df`` in declared order."""
    return df.select(*[_conform_column(df, table, f) for f in schema.fields])


def _load(spark: SparkSession, path: str, schema: T.StructType, table: str) -> DataFrame:
    return conform(spark.read.parquet(path), schema, table)


def load_customers(spark: SparkSession, path: str) -> DataFrame:
    """The customer export: every stored row once, values unchanged."""
    return _load(spark, path, CUSTOMERS_SCHEMA, "customers")


def load_usage_events(spark: SparkSession, path: str) -> DataFrame:
    """The product-usage log: every delivered row once, repeats kept."""
    return _load(spark, path, USAGE_EVENTS_SCHEMA, "usage_events")


def load_score_requests(spark: SparkSession, path: str) -> DataFrame:
    """The scoring service's request log."""
    return _load(spark, path, SCORE_REQUESTS_SCHEMA, "score_requests")


def load_churn_scores(spark: SparkSession, path: str) -> DataFrame:
    """The log of probabilities written by batch scoring runs."""
    return _load(spark, path, CHURN_SCORES_SCHEMA, "churn_scores")


def with_event_day(events: DataFrame) -> DataFrame:
    """Add ``event_day``, the calendar day of ``event_date``, after ``event_date``."""
    cols = []
    for c in events.columns:
        cols.append(F.col(c))
        if c == "event_date":
            cols.append(F.col("event_date").cast("date").alias("event_day"))
    return events.select(*cols)
