"""Data-quality reports and usage summaries of the raw tables.

Each report is a single aggregate pass (plus one exchange where rows must be
compared with each other, such as repeated rows or orphans); results are one
row per check, all checks always present.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import LOOKBACK_DAYS
from churnwise.functions.dates import day_literal, lower_bound, upper_bound
from churnwise.functions.numeric import round_half_up
from churnwise.functions.text import strip
from churnwise.operators.single import with_single_row

STANDARD_PLANS = ("free", "pro", "enterprise")
MINUTES_PER_DAY = 1440.0
LATE_AFTER_SECONDS = 3600


def _checks_table(values: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row table of named counts into ``check, rows`` rows."""
    pairs = [F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("rows")) for n in names]
    return values.select(F.explode(F.array(*pairs)).alias("c")).select("c.check", "c.rows")


def _row_repeats(df: DataFrame, key: str) -> DataFrame:
    """One row per key: distinct rows of that key and the stored rows they account for.

    Distinct rows are counted with NULLs equal (grouping semantics).
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return distinct_rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("_variants"), F.sum("_copies").alias("_stored")
    )


def customers_quality_report(customers: DataFrame) -> DataFrame:
    """Counts of repeats, conflicting ids, odd plans, missing dates and labels."""
    per_id = _row_repeats(customers, "customer_id")
    repeats = per_id.agg(
        F.count(F.lit(1)).alias("distinct_ids"),
        F.sum("_variants").alias("distinct_rows"),
        F.count(F.when(F.col("_variants") >= 2, True)).alias("conflicting_ids"),
    )
    plan = F.col("plan_type")
    churned = F.col("churned")
    cells = customers.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(plan.isNull(), True)).alias("null_plan_type"),
        F.count(F.when(plan.isNotNull() & ~plan.isin(*STANDARD_PLANS), True)).alias("nonstandard_plan_type"),
        F.count(F.when(F.col("signup_date").isNull(), True)).alias("null_signup_date"),
        F.count(F.when(churned.isNull(), True)).alias("null_churned"),
        F.count(F.when(churned.isNotNull() & ~churned.isin(0, 1), True)).alias("invalid_churned"),
        F.count(F.when(F.col("contract_end_date") < F.col("signup_date"), True)).alias("contract_before_signup"),
    )
    both = with_single_row(cells, repeats).withColumn(
        "repeated_rows", F.col("rows") - F.coalesce(F.col("distinct_rows"), F.lit(0))
    )
    names = [
        "rows",
        "distinct_ids",
        "repeated_rows",
        "conflicting_ids",
        "null_plan_type",
        "nonstandard_plan_type",
        "null_signup_date",
        "null_churned",
        "invalid_churned",
        "contract_before_signup",
    ]
    return _checks_table(both, names)


class QualityCheckFailed(RuntimeError):
    """A quality check counted more defects than its limit allows."""


def enforce_limits(report: DataFrame, limits: dict[str, int]) -> None:
    """Fail when a chosen check of a ``check, rows`` report exceeds its limit."""
    if not limits:
        return
    found = {r["check"]: r["rows"] for r in report.where(F.col("check").isin(*limits)).collect()}
    broken = {k: (found.get(k), v) for k, v in limits.items() if found.get(k) is not None and found[k] > v}
    if broken:
        detail = ", ".join(f"{k}={n} (limit {lim})" for k, (n, lim) in sorted(broken.items()))
        raise QualityCheckFailed(f"quality checks over their limits: {detail}")


def orphan_events(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Events whose customer_id is in no customers row (a left-anti join)."""
    known = customers.select("customer_id").distinct()
    return events.join(known, "customer_id", "left_anti").select(*events.columns)


def usage_events_quality_report(events: DataFrame, customers: DataFrame, as_of: _dt.date) -> DataFrame:
    """Counts of repeats, orphans, odd feature names, bad minutes, future and late events."""
    per_id = _row_repeats(events, "event_id")
    repeats = per_id.agg(
        F.count(F.lit(1)).alias("distinct_event_ids"),
        F.sum("_variants").alias("distinct_rows"),
        F.count(F.when(F.col("_variants") >= 2, True)).alias("conflicting_event_ids"),
    )
    orphans = orphan_events(events, customers).agg(F.count(F.lit(1)).alias("orphan_rows"))
    feature = F.col("feature_used")
    minutes = F.col("session_minutes")
    after_day = day_literal(as_of + _dt.timedelta(days=1))
    cells = events.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(feature.isNull(), True)).alias("null_feature_used"),
        F.count(F.when(feature.isNotNull() & (feature != F.lower(strip(feature))), True)).alias(
            "nonstandard_feature_used"
        ),
        F.count(F.when(minutes.isNull(), True)).alias("null_session_minutes"),
        F.count(F.when(minutes < 0, True)).alias("negative_session_minutes"),
        F.count(F.when(minutes > F.lit(MINUTES_PER_DAY), True)).alias("over_day_session_minutes"),
        F.count(F.when(F.col("event_date") >= after_day.cast(events.schema["event_date"].dataType), True)).alias(
            "after_as_of"
        ),
        F.count(
            F.when(
                F.col("ingested_at") > F.col("event_date") + F.expr(f"INTERVAL {LATE_AFTER_SECONDS} SECONDS"), True
            )
        ).alias("arrived_late"),
        F.count(F.when(F.col("ingested_at") < F.col("event_date"), True)).alias("arrived_before_event"),
    )
    both = with_single_row(cells, repeats, orphans).withColumn(
        "repeated_rows", F.col("rows") - F.coalesce(F.col("distinct_rows"), F.lit(0))
    )
    names = [
        "rows",
        "distinct_event_ids",
        "repeated_rows",
        "conflicting_event_ids",
        "orphan_rows",
        "null_feature_used",
        "nonstandard_feature_used",
        "null_session_minutes",
        "negative_session_minutes",
        "over_day_session_minutes",
        "after_as_of",
        "arrived_late",
        "arrived_before_event",
    ]
    return _checks_table(both, names)


def feature_usage_shares(events: DataFrame) -> DataFrame:
    """Rows and share of all named events per feature name as stored."""
    named = events.where(F.col("feature_used").isNotNull())
    counts = named.groupBy(F.col("feature_used").alias("feature")).agg(F.count(F.lit(1)).alias("rows"))
    total = named.agg(F.count(F.lit(1)).alias("_total"))
    return with_single_row(counts, total).select(
        "feature", "rows", (F.col("rows").cast("double") / F.col("_total").cast("double")).alias("share")
    )


def importance_ranking(importances: DataFrame, feature: str = "feature", importance: str = "importance") -> DataFrame:
    """Round importances to 4 places, rank largest first (ties keep feature order),
    and give the text bar length ``floor(importance x 50)``.

    ``importances`` holds one row per model input (a handful), so the ranking
    window runs over a tiny table; ``position`` (when present) is the feature
    order, otherwise the names in code-point order.
    """
    order_col = F.col("position") if "position" in importances.columns else F.col(feature)
    rounded = importances.select(
        F.col(feature).alias("feature"), order_col.alias("_order"), round_half_up(F.col(importance), 4).alias("importance")
    )
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("_order").asc()))
    return rounded.select(
        rank.cast("int").alias("rank"),
        "feature",
        "importance",
        F.floor(F.col("importance") * F.lit(50.0)).cast("int").alias("bar_length"),
    )


def daily_active_customers(
    events: DataFrame, as_of: _dt.date, days: int = LOOKBACK_DAYS, relative_error: float = 0.01
) -> DataFrame:
    """Events (exact) and distinct customers (HyperLogLog++) per day of the closed window.

    ``approx_count_distinct`` keeps a fixed-size sketch per day, so a day with
    millions of customers costs no more memory than a quiet one.
    """
    start = as_of - _dt.timedelta(days=days)
    window = events.where(lower_bound(events, "event_date", start) & upper_bound(events, "event_date", as_of))
    return window.groupBy(F.col("event_date").cast("date").alias("event_day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("customer_id", relative_error).alias("active_customers"),
    )


def session_minutes_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sessions (exact), approximate median and 90th percentile of minutes per feature name."""
    rows = events.where(F.col("feature_used").isNotNull() & F.col("session_minutes").isNotNull())
    q = F.percentile_approx("session_minutes", [0.5, 0.9], accuracy).alias("q")
    agg = rows.groupBy("feature_used").agg(F.count(F.lit(1)).alias("sessions"), q)
    return agg.select("feature_used", "sessions", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def churn_rate_by_plan(customers: DataFrame) -> DataFrame:
    """Distinct customers rows, churners and churn rate per plan name as stored."""
    distinct_rows = customers.select("customer_id", "plan_type", "signup_date", "contract_end_date", "churned").distinct()
    agg = distinct_rows.groupBy("plan_type").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("churned") == 1, True)).alias("churned"),
        F.count("churned").alias("_labelled"),
    )
    rate: Column = F.when(
        F.col("_labelled") > 0, F.col("churned").cast("double") / F.col("_labelled").cast("double")
    )
    return agg.select("plan_type", "customers", "churned", rate.alias("churn_rate"))
