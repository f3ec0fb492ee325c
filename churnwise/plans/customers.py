"""Customer jobs: the clean customer table, spells of silence and cohort retention."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from churnwise.config import DEFAULT_AS_OF
from churnwise.functions.dates import to_date_value
from churnwise.operators import activity
from churnwise.operators.customers import clean_customers, conflicting_rows
from churnwise.plans.features import load_inputs
from churnwise.session import new_work_dir
from churnwise.sources.files import write_table
from churnwise.sources.tables import load_customers, table_path

# Reference SQL (DuckDB): one row per customer, with the values that its latest rows agree on.
CUSTOMERS_CLEAN_SQL = r"""
WITH named AS (
    SELECT *, lower(trim(plan_type, E' \t\n\r')) AS plan,
           max(contract_end_date) OVER (PARTITION BY customer_id) AS latest
    FROM customers
), counted AS (
    SELECT customer_id, count(*) AS source_rows,
           count(DISTINCT (plan_type, signup_date, contract_end_date, churned)) > 1 AS conflicting
    FROM customers GROUP BY customer_id
), kept AS (
    SELECT customer_id, any_value(latest) AS contract_end_date,
           list(DISTINCT plan) FILTER (WHERE plan IN ('free', 'pro', 'enterprise')) AS plans,
           list(DISTINCT signup_date) FILTER (WHERE signup_date IS NOT NULL) AS days,
           list(DISTINCT churned) FILTER (WHERE churned IN (0, 1)) AS labels
    FROM named WHERE contract_end_date IS NOT DISTINCT FROM latest GROUP BY customer_id
)
SELECT customer_id, CASE WHEN len(plans) = 1 THEN plans[1] END AS plan_type,
       CASE WHEN len(days) = 1 THEN days[1] END AS signup_date, contract_end_date,
       CASE WHEN len(labels) = 1 THEN labels[1] END AS churned, source_rows, conflicting
FROM kept JOIN counted USING (customer_id)
"""

# Reference SQL: spells of 30 silent days or more up to 2025-06-30.
INACTIVITY_SPELLS_SQL = """
WITH active AS (
    SELECT DISTINCT customer_id, event_date::DATE AS day FROM usage_events
    WHERE event_date::DATE <= DATE '2025-06-30' AND customer_id IN (SELECT customer_id FROM customers)
), spells AS (
    SELECT customer_id, day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next_day FROM active
)
SELECT customer_id, day AS last_active_day, next_day AS returned_on,
       (ifnull(next_day, DATE '2025-06-30') - day)::INTEGER AS silent_days
FROM spells WHERE ifnull(next_day, DATE '2025-06-30') - day >= 30
"""

# Reference SQL: active share of every signup month in every month from 2024-01 to 2025-06.
COHORT_RETENTION_SQL = """
WITH cohort AS (
    SELECT customer_id, date_trunc('month', min(signup_date))::DATE AS cohort_month
    FROM customers WHERE signup_date IS NOT NULL GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, count(*) AS customers FROM cohort GROUP BY cohort_month
), months AS (
    SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-06-01', INTERVAL 1 MONTH))::DATE AS activity_month
), active AS (
    SELECT cohort_month, date_trunc('month', event_date)::DATE AS activity_month, count(DISTINCT customer_id) AS n
    FROM usage_events JOIN cohort USING (customer_id) GROUP BY ALL
)
SELECT cohort_month, activity_month, date_diff('month', cohort_month, activity_month)::INTEGER AS months_since,
       customers, ifnull(n, 0) AS active_customers, ifnull(n, 0) / customers AS retention
FROM sizes JOIN months ON activity_month >= cohort_month LEFT JOIN active USING (cohort_month, activity_month)
"""


def customers_clean_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the clean customer table (``clean/``) and, for review, the rows that conflict (``conflicts/``)."""
    customers = load_customers(spark, table_path(tables_dir, "customers"))
    out = out_dir or new_work_dir(spark, "customers_clean")
    write_table(clean_customers(customers), f"{out}/clean")
    clean = spark.read.parquet(f"{out}/clean")
    write_table(conflicting_rows(customers, clean), f"{out}/conflicts")
    return clean


def customer_inactivity_spells(spark: SparkSession, tables_dir: str, as_of=None, min_days: int = 30) -> DataFrame:
    """Spells in which a customer went silent for ``min_days`` or more, and when it came back."""
    return activity.inactivity_spells(*load_inputs(spark, tables_dir), to_date_value(as_of, DEFAULT_AS_OF), min_days)


def cohort_retention_monthly(
    spark: SparkSession, tables_dir: str, first_month=_dt.date(2024, 1, 1), last_month=_dt.date(2025, 6, 1)
) -> DataFrame:
    """Active share of each signup month's customers in every later month."""
    months = (to_date_value(m, DEFAULT_AS_OF) for m in (first_month, last_month))
    return activity.cohort_retention(*load_inputs(spark, tables_dir), *months)
