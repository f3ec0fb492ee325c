"""Declared schemas of the tables the jobs write and read back."""

from __future__ import annotations

from pyspark.sql import types as T

FEATURES_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("plan_type", T.StringType()),
        T.StructField("total_events", T.LongType()),
        T.StructField("features_used", T.LongType()),
        T.StructField("total_session_mins", T.DoubleType()),
        T.StructField("days_since_active", T.LongType()),
        T.StructField("weekly_event_rate", T.DoubleType()),
        T.StructField("tenure_days", T.LongType()),
        T.StructField("days_to_renewal", T.LongType()),
        T.StructField("feature_breadth", T.DoubleType()),
        T.StructField("churned", T.IntegerType()),
    ]
)
