"""Behavioural features of each customer over a look-back window.

The rollup answers: for every customers row, how recent, frequent and broad
was the customer's activity in the window that ends on ``as_of``?

Plan shape.  Events are first reduced to one row per customer (count, first
and last day, distinct features, minutes).  Spark computes that aggregate
partially on the map side, so a customer who owns a large share of all events
(an integration account, say) never lands whole in one task.  The customer
side is reduced to its distinct rows with a copy count, and the two
customer-sized tables are joined on ``customer_id``.  Identical repeated
customers rows therefore merge and multiply their counts and sums, exactly as
joining first and grouping by the five customer columns afterwards would,
while rows that differ stay separate.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import CUSTOMER_COLUMNS, FEATURE_COLUMNS, LOOKBACK_DAYS, MODEL_INPUTS, WEEKLY_DIVISOR
from churnwise.functions.dates import day_literal, days_between, lower_bound, upper_bound
from churnwise.functions.numeric import round_half_up

EXTRACT_COLUMNS = (
    "customer_id",
    "plan_type",
    "signup_date",
    "contract_end_date",
    "total_events",
    "last_active_date",
    "first_event_date",
    "features_used",
    "total_session_mins",
    "churned",
)


def events_in_window(
    events: DataFrame,
    as_of: _dt.date,
    days: int = LOOKBACK_DAYS,
    closed_above: bool = False,
) -> DataFrame:
    """Events whose calendar day is on or after ``as_of - days``.

    The window is open at the top by default, so events dated after ``as_of``
    count; ``closed_above=True`` also drops them (point-in-time snapshots).
    The bounds compare the stored column with typed literals, so they reach
    the Parquet scan as pushed filters.
    """
    start = as_of - _dt.timedelta(days=days)
    cond = lower_bound(events, "event_date", start)
    if closed_above:
        cond = cond & upper_bound(events, "event_date", as_of)
    return events.where(cond)


def weekly_divisor(days: int) -> float:
    """Weeks in a look-back of ``days``, rounded to two places (12.86 for 90)."""
    if days == LOOKBACK_DAYS:
        return WEEKLY_DIVISOR
    return float(int(days / 7 * 100 + 0.5)) / 100


def customer_activity(events: DataFrame) -> DataFrame:
    """One row per customer_id of an event table: counts, days, breadth, minutes."""
    return events.groupBy("customer_id").agg(
        F.count("event_id").alias("event_count"),
        F.max(F.col("event_date").cast("date")).alias("last_active_date"),
        F.min(F.col("event_date").cast("date")).alias("first_event_date"),
        F.count_distinct("feature_used").alias("features_used"),
        F.sum("session_minutes").alias("minutes_sum"),
    )


def distinct_customer_rows(customers: DataFrame) -> DataFrame:
    """Distinct customers rows with ``copies``, the number of identical stored rows.

    Repartitioning by ``customer_id`` first lets the grouping and the later
    join on ``customer_id`` share one exchange.
    """
    return (
        customers.select(*CUSTOMER_COLUMNS)
        .repartition("customer_id")
        .groupBy(*CUSTOMER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def activity_extract(
    customers: DataFrame,
    events: DataFrame,
    as_of: _dt.date,
    days: int = LOOKBACK_DAYS,
    closed_above: bool = False,
) -> DataFrame:
    """Per customers row: the window's event count, first and last day, breadth and minutes.

    NULLs are kept where a customer had no counted event: last and first day
    and minutes are NULL, counts are 0.  Events of unknown customers drop.
    """
    recent = events_in_window(events, as_of, days, closed_above).select(
        "customer_id", "event_id", "event_date", "feature_used", "session_minutes"
    )
    return extract_from_activity(customers, customer_activity(recent))


def extract_from_activity(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Join per-customer activity (``event_count``, days, ``features_used``,
    ``minutes_sum``) to the distinct customers rows, multiplying counts and sums
    by the number of identical copies of each row."""
    rows = distinct_customer_rows(customers)
    joined = rows.join(activity, "customer_id", "left")
    copies = F.col("copies")
    return joined.select(
        "customer_id",
        "plan_type",
        "signup_date",
        "contract_end_date",
        F.coalesce(F.col("event_count") * copies, F.lit(0)).cast("bigint").alias("total_events"),
        "last_active_date",
        "first_event_date",
        F.coalesce(F.col("features_used"), F.lit(0)).cast("bigint").alias("features_used"),
        (F.col("minutes_sum") * copies).alias("total_session_mins"),
        "churned",
    )


def nullable_features(extract: DataFrame, as_of, days: int = LOOKBACK_DAYS, keep: tuple = ()) -> DataFrame:
    """The 11-column feature table derived from an extract, NULLs kept.

    ``as_of`` is a date, or a date column when each row has its own (snapshots);
    ``keep`` names extra columns carried in front.
    """
    today = as_of if isinstance(as_of, Column) else day_literal(as_of)
    total = F.col("total_events")
    return extract.select(
        *keep,
        F.col("customer_id"),
        F.col("plan_type"),
        total.alias("total_events"),
        F.col("features_used"),
        F.col("total_session_mins"),
        days_between(F.col("last_active_date"), today).alias("days_since_active"),
        round_half_up(total.cast("double") / F.lit(weekly_divisor(days)), 2).alias("weekly_event_rate"),
        days_between(F.col("signup_date"), today).alias("tenure_days"),
        days_between(today, F.col("contract_end_date")).alias("days_to_renewal"),
        round_half_up(
            F.try_divide(F.col("features_used").cast("double"), F.nullif(total, F.lit(0)).cast("double")), 3
        ).alias("feature_breadth"),
        F.col("churned"),
    )


def fill_feature_defaults(features: DataFrame, days: int = LOOKBACK_DAYS, keep: tuple = ()) -> DataFrame:
    """Fill the NULLs of idle customers: counts, minutes, rate and breadth 0, recency
    ``days``, renewal -1.  Tenure stays NULL where the signup day is unknown."""
    return features.select(
        *keep,
        "customer_id",
        "plan_type",
        F.coalesce("total_events", F.lit(0)).cast("bigint").alias("total_events"),
        F.coalesce("features_used", F.lit(0)).cast("bigint").alias("features_used"),
        F.coalesce("total_session_mins", F.lit(0.0)).alias("total_session_mins"),
        F.coalesce("days_since_active", F.lit(days).cast("bigint")).alias("days_since_active"),
        F.coalesce("weekly_event_rate", F.lit(0.0)).alias("weekly_event_rate"),
        "tenure_days",
        F.coalesce("days_to_renewal", F.lit(-1).cast("bigint")).alias("days_to_renewal"),
        F.coalesce("feature_breadth", F.lit(0.0)).alias("feature_breadth"),
        "churned",
    )


def features_from_activity(customers: DataFrame, activity: DataFrame, as_of, days: int = LOOKBACK_DAYS) -> DataFrame:
    """The filled feature table from per-customer activity of the window."""
    extract = extract_from_activity(customers, activity)
    return fill_feature_defaults(nullable_features(extract, as_of, days), days).select(*FEATURE_COLUMNS)


def customer_features(
    customers: DataFrame,
    events: DataFrame,
    as_of: _dt.date,
    days: int = LOOKBACK_DAYS,
    closed_above: bool = False,
) -> DataFrame:
    """The filled 11-column customer feature table, as one lazy plan."""
    extract = activity_extract(customers, events, as_of, days, closed_above)
    return fill_feature_defaults(nullable_features(extract, as_of, days), days).select(*FEATURE_COLUMNS)


def month_ends(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    """Every last day of a month from ``first`` to ``last``, both included."""
    out = []
    year, month = first.year, first.month
    while True:
        nxt = _dt.date(year + month // 12, month % 12 + 1, 1)
        end = nxt - _dt.timedelta(days=1)
        if end > last:
            return out
        if end >= first:
            out.append(end)
        year, month = nxt.year, nxt.month


def snapshot_features(
    customers: DataFrame, events: DataFrame, snapshot_days: list[_dt.date], days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Point-in-time filled feature tables for several ``as_of`` days in one pass.

    Each event is sent to the snapshots whose closed window [d - days, d]
    holds its day (at most a few), by filtering a literal array of the
    snapshot days and exploding it; then one aggregation keyed by
    ``(as_of, customer_id)`` serves every snapshot.  Customers rows join
    the snapshots they had signed up by.  No snapshot sees a later event.
    """
    day_array = F.array(*[F.lit(d) for d in snapshot_days])
    first = min(snapshot_days) - _dt.timedelta(days=days)
    last = max(snapshot_days)
    bounded = events.where(lower_bound(events, "event_date", first) & upper_bound(events, "event_date", last))
    event_day = F.col("event_date").cast("date")
    routed = bounded.select(
        F.explode(
            F.filter(day_array, lambda d: (d >= event_day) & (F.date_sub(d, days) <= event_day))
        ).alias("as_of"),
        "customer_id",
        "event_id",
        "event_date",
        "feature_used",
        "session_minutes",
    )
    activity = routed.groupBy("as_of", "customer_id").agg(
        F.count("event_id").alias("event_count"),
        F.max(F.col("event_date").cast("date")).alias("last_active_date"),
        F.min(F.col("event_date").cast("date")).alias("first_event_date"),
        F.count_distinct("feature_used").alias("features_used"),
        F.sum("session_minutes").alias("minutes_sum"),
    )
    rows = distinct_customer_rows(customers)
    per_snapshot = rows.select(
        F.explode(F.filter(day_array, lambda d: F.col("signup_date") <= d)).alias("as_of"), *rows.columns
    )
    joined = per_snapshot.join(activity, ["as_of", "customer_id"], "left")
    copies = F.col("copies")
    extract = joined.select(
        "as_of",
        "customer_id",
        "plan_type",
        "signup_date",
        "contract_end_date",
        F.coalesce(F.col("event_count") * copies, F.lit(0)).cast("bigint").alias("total_events"),
        "last_active_date",
        "first_event_date",
        F.coalesce(F.col("features_used"), F.lit(0)).cast("bigint").alias("features_used"),
        (F.col("minutes_sum") * copies).alias("total_session_mins"),
        "churned",
    )
    nullable = nullable_features(extract, F.col("as_of"), days, keep=("as_of",))
    return fill_feature_defaults(nullable, days, keep=("as_of",)).select("as_of", *FEATURE_COLUMNS)


# Numeric model inputs watched for drift (the plan code is categorical) and the
# percentiles reported for each.
DRIFT_INPUTS = MODEL_INPUTS[:-1]
DRIFT_LEVELS = (0.1, 0.5, 0.9)


def snapshot_input_drift(
    snapshots: DataFrame, inputs: tuple = DRIFT_INPUTS, levels: tuple = DRIFT_LEVELS, accuracy: int = 10000
) -> DataFrame:
    """Distribution of each numeric model input per snapshot day, and its month-on-month move.

    One aggregation keyed by ``as_of`` computes, for every input at once, the
    non-NULL count, mean, population deviation and ``percentile_approx``
    sketches (mergeable, so they are built partially on the map side); the
    per-input results are then unfolded into rows.  The change of the mean
    from the previous snapshot is a window over that small result table.

    Output: ``as_of, feature, rows, mean, stddev, p10, p50, p90, mean_change``.
    Percentiles are logged values whose rank is within ``1/accuracy`` of the
    target rank.
    """
    per_input = []
    for name in inputs:
        value = F.col(name).cast("double")
        per_input.append(
            F.struct(
                F.lit(name).alias("feature"),
                F.count(value).alias("rows"),
                F.avg(value).alias("mean"),
                F.stddev_pop(value).alias("stddev"),
                F.percentile_approx(value, list(levels), accuracy).alias("q"),
            ).alias(name)
        )
    wide = snapshots.groupBy("as_of").agg(*per_input)
    long = wide.select("as_of", F.explode(F.array(*[F.col(n) for n in inputs])).alias("s"))
    names = [f"p{round(level * 100):02d}" for level in levels]
    previous = Window.partitionBy("feature").orderBy("as_of")
    return long.select(
        "as_of",
        F.col("s.feature").alias("feature"),
        F.col("s.rows").cast("bigint").alias("rows"),
        F.col("s.mean").alias("mean"),
        F.col("s.stddev").alias("stddev"),
        *[F.col("s.q")[i].alias(n) for i, n in enumerate(names)],
    ).withColumn("mean_change", F.col("mean") - F.lag("mean").over(previous))
