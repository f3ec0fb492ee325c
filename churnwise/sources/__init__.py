"""Declared-schema readers and writers."""

from churnwise.sources.tables import (
    CHURN_SCORES_SCHEMA,
    CUSTOMERS_SCHEMA,
    SCORE_REQUESTS_SCHEMA,
    USAGE_EVENTS_SCHEMA,
    load_churn_scores,
    load_customers,
    load_score_requests,
    load_usage_events,
    table_path,
)

__all__ = [
    "CHURN_SCORES_SCHEMA",
    "CUSTOMERS_SCHEMA",
    "SCORE_REQUESTS_SCHEMA",
    "USAGE_EVENTS_SCHEMA",
    "load_churn_scores",
    "load_customers",
    "load_score_requests",
    "load_usage_events",
    "table_path",
]
