"""Jobs that read the raw tables as they are: loads, quality reports and usage summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.config import DEFAULT_AS_OF, LOOKBACK_DAYS
from churnwise.functions.dates import to_date_value
from churnwise.operators import quality as Q
from churnwise.sources.tables import load_customers, load_usage_events, table_path, with_event_day

# Reference SQL (DuckDB): usage events whose customer is in no customers row.
ORPHAN_EVENTS_SQL = """
SELECT e.* FROM usage_events e
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = e.customer_id)
"""

# Reference SQL: the customer export as stored.
CUSTOMERS_LOAD_SQL = """
SELECT customer_id, plan_type, CAST(signup_date AS DATE) AS signup_date,
       CAST(contract_end_date AS DATE) AS contract_end_date, CAST(churned AS INTEGER) AS churned
FROM customers
"""

# Reference SQL: the usage log with the calendar day of each event.
USAGE_EVENTS_LOAD_SQL = """
SELECT event_id, customer_id, event_date, CAST(event_date AS DATE) AS event_day, feature_used,
       session_minutes, ingested_at
FROM usage_events
"""

# Reference SQL: defect counts of the customer export.
CUSTOMERS_QUALITY_REPORT_SQL = """
WITH d AS (SELECT customer_id, count(*) AS variants FROM (SELECT DISTINCT * FROM customers) GROUP BY customer_id),
v AS (
    SELECT (SELECT count(*) FROM customers) AS rows,
           (SELECT count(DISTINCT customer_id) FROM customers) AS distinct_ids,
           (SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS repeated_rows,
           (SELECT count(*) FROM d WHERE variants >= 2) AS conflicting_ids,
           count(*) FILTER (WHERE plan_type IS NULL) AS null_plan_type,
           count(*) FILTER (WHERE plan_type IS NOT NULL AND plan_type NOT IN ('free', 'pro', 'enterprise'))
               AS nonstandard_plan_type,
           count(*) FILTER (WHERE signup_date IS NULL) AS null_signup_date,
           count(*) FILTER (WHERE churned IS NULL) AS null_churned,
           count(*) FILTER (WHERE churned IS NOT NULL AND churned NOT IN (0, 1)) AS invalid_churned,
           count(*) FILTER (WHERE contract_end_date < signup_date) AS contract_before_signup
    FROM customers
)
SELECT name AS "check", CAST(value AS BIGINT) AS rows
FROM v UNPIVOT (value FOR name IN (rows, distinct_ids, repeated_rows, conflicting_ids, null_plan_type,
     nonstandard_plan_type, null_signup_date, null_churned, invalid_churned, contract_before_signup))
"""

# Reference SQL: defect counts of the usage log at as_of 2025-06-30.
USAGE_EVENTS_QUALITY_REPORT_SQL = """
WITH d AS (SELECT event_id, count(*) AS variants FROM (SELECT DISTINCT * FROM usage_events) GROUP BY event_id),
v AS (
    SELECT count(*) AS rows,
           (SELECT count(DISTINCT event_id) FROM usage_events) AS distinct_event_ids,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM usage_events)) AS repeated_rows,
           (SELECT count(*) FROM d WHERE variants >= 2) AS conflicting_event_ids,
           (SELECT count(*) FROM usage_events e
            WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = e.customer_id)) AS orphan_rows,
           count(*) FILTER (WHERE feature_used IS NULL) AS null_feature_used,
           count(*) FILTER (WHERE feature_used <> lower(regexp_replace(feature_used, '^\\s+|\\s+$', '', 'g'))) AS nonstandard_feature_used,
           count(*) FILTER (WHERE session_minutes IS NULL) AS null_session_minutes,
           count(*) FILTER (WHERE session_minutes < 0) AS negative_session_minutes,
           count(*) FILTER (WHERE session_minutes > 1440) AS over_day_session_minutes,
           count(*) FILTER (WHERE CAST(event_date AS DATE) > DATE '2025-06-30') AS after_as_of,
           count(*) FILTER (WHERE ingested_at > event_date + INTERVAL 1 HOUR) AS arrived_late,
           count(*) FILTER (WHERE ingested_at < event_date) AS arrived_before_event
    FROM usage_events
)
SELECT name AS "check", CAST(value AS BIGINT) AS rows
FROM v UNPIVOT (value FOR name IN (rows, distinct_event_ids, repeated_rows, conflicting_event_ids, orphan_rows,
     null_feature_used, nonstandard_feature_used, null_session_minutes, negative_session_minutes,
     over_day_session_minutes, after_as_of, arrived_late, arrived_before_event))
"""

# Reference SQL: share of named events per feature name.
FEATURE_USAGE_SHARES_SQL = """
SELECT feature_used AS feature, count(*) AS rows,
       count(*)::DOUBLE / (SELECT count(*) FROM usage_events WHERE feature_used IS NOT NULL) AS share
FROM usage_events WHERE feature_used IS NOT NULL GROUP BY feature_used
"""

# Reference SQL: distinct customers rows and churn rate per plan name.
CHURN_RATE_BY_PLAN_SQL = """
SELECT plan_type, count(*) AS customers, count(*) FILTER (WHERE churned = 1) AS churned,
       CASE WHEN count(churned) > 0 THEN (count(*) FILTER (WHERE churned = 1))::DOUBLE / count(churned) END
           AS churn_rate
FROM (SELECT DISTINCT customer_id, plan_type, signup_date, contract_end_date, churned FROM customers)
GROUP BY plan_type
"""


def customers_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer export read with its declared schema."""
    return load_customers(spark, table_path(tables_dir, "customers"))


def usage_events_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usage log read with its declared schema, plus each event's calendar day."""
    return with_event_day(load_usage_events(spark, table_path(tables_dir, "usage_events")))


def customers_quality_report(spark: SparkSession, tables_dir: str, limits: dict | None = None) -> DataFrame:
    """Defect counts of the customer export; fails when a check in ``limits`` is exceeded."""
    report = Q.customers_quality_report(customers_load(spark, tables_dir))
    Q.enforce_limits(report, limits or {})
    return report


def usage_events_quality_report(
    spark: SparkSession, tables_dir: str, as_of=None, limits: dict | None = None
) -> DataFrame:
    """Defect counts of the usage log; fails when a check in ``limits`` is exceeded."""
    events = load_usage_events(spark, table_path(tables_dir, "usage_events"))
    report = Q.usage_events_quality_report(events, customers_load(spark, tables_dir), to_date_value(as_of, DEFAULT_AS_OF))
    Q.enforce_limits(report, limits or {})
    return report


def orphan_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage events of unknown customers, which the activity join drops."""
    events = load_usage_events(spark, table_path(tables_dir, "usage_events"))
    return Q.orphan_events(events, customers_load(spark, tables_dir))


def feature_usage_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share of named usage events per feature name."""
    return Q.feature_usage_shares(load_usage_events(spark, table_path(tables_dir, "usage_events")))


def approx_daily_active_customers(spark: SparkSession, tables_dir: str, as_of=None, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Events and approximate distinct customers per day of the closed look-back."""
    events = load_usage_events(spark, table_path(tables_dir, "usage_events"))
    return Q.daily_active_customers(events, to_date_value(as_of, DEFAULT_AS_OF), days)


def session_minutes_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of session minutes per feature name."""
    return Q.session_minutes_quantiles(load_usage_events(spark, table_path(tables_dir, "usage_events")))


def churn_rate_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and churn rate per plan name."""
    return Q.churn_rate_by_plan(customers_load(spark, tables_dir))
