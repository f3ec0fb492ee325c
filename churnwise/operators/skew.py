"""Model inputs as clients sent them, against those that the tables give for the same customer and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.config import LOOKBACK_DAYS
from churnwise.functions.dates import as_day
from churnwise.operators.features import fill_feature_defaults, nullable_features
from churnwise.operators.prepare import INPUT_FEATURES

TOLERANCE = 1e-6


def sent_inputs(items: DataFrame, customers: DataFrame) -> DataFrame:
    """Valid request items with the one stored row of their customer; others are left out.

    ``items`` has ``customer_id`` as text, perhaps after ``cust_``, ``as_of`` (the day of the
    request) and the inputs, which come out as ``sent_<input>``.
    """
    known = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("copies"), F.first(F.struct(customers.columns)).alias("stored"))
    known = known.where("copies = 1").select(F.col("customer_id").cast("string").alias("id_text"), "stored.*")
    text = F.regexp_replace("customer_id", "^cust_", "").alias("id_text")
    sent = items.select(text, "as_of", *[F.col(n).alias(f"sent_{n}") for n in INPUT_FEATURES])
    return sent.join(known, "id_text").drop("id_text")


def features_on_days(rows: DataFrame, events: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """The filled features of each distinct customer row and ``as_of`` in ``rows``, from no later event.

    Events are added up by customer, day and feature before they meet the requests.  A customer then
    has at most as many rows as the calendar has days and the product features, however busy it is.
    """
    customer = ["as_of", "customer_id", "plan_type", "signup_date", "contract_end_date", "churned"]
    wanted = rows.select(*customer).distinct()
    daily = events.groupBy("customer_id", as_day("event_date").alias("day"), "feature_used").agg(
        F.count("event_id").alias("events"), F.sum("session_minutes").alias("minutes")
    )
    in_window = (F.col("day") <= F.col("as_of")) & (F.col("day") >= F.date_sub("as_of", days))
    active = wanted.select("as_of", "customer_id").join(daily, "customer_id").where(in_window)
    activity = active.groupBy("as_of", "customer_id").agg(
        F.sum("events").alias("total_events"),
        F.max("day").alias("last_active_date"),
        F.count_distinct("feature_used").alias("features_used"),
        F.sum("minutes").alias("total_session_mins"),
    )
    extract = wanted.join(activity, ["as_of", "customer_id"], "left").fillna(0, ["total_events", "features_used"])
    nullable = nullable_features(extract, F.col("as_of"), days, keep=("as_of",))
    return fill_feature_defaults(nullable, days, keep=("as_of",))


def input_skew(sent: DataFrame, expected: DataFrame) -> DataFrame:
    """One row per numeric model input: how many sent values match the expected ones, both means and their mean distance.

    ``sent`` comes from ``sent_inputs``, ``expected`` from ``features_on_days``.  Items without an
    expected value do not count; an input without items has NULL means.
    """
    both = sent.select("as_of", "customer_id", *[f"sent_{n}" for n in INPUT_FEATURES]).join(
        expected.select("as_of", "customer_id", *INPUT_FEATURES), ["as_of", "customer_id"]
    )
    measures = []
    for name in INPUT_FEATURES:
        value = F.col(name).cast("double")
        counted = F.when(value.isNotNull(), F.col(f"sent_{name}"))
        distance = F.abs(counted - value)
        measures.append(
            F.struct(
                F.lit(name).alias("feature"),
                F.count(counted).alias("items"),
                F.count(F.when(distance <= TOLERANCE, True)).alias("matching"),
                F.avg(counted).alias("mean_sent"),
                F.avg(F.when(counted.isNotNull(), value)).alias("mean_expected"),
                F.avg(distance).alias("mean_abs_diff"),
            ).alias(name)
        )
    return both.agg(*measures).select(F.explode(F.array(*INPUT_FEATURES)).alias("m")).select("m.*")
