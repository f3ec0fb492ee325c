"""Customers' active days: spells of silence and the retention of signup cohorts.

Usage is first reduced to distinct customers and days (or months).  From then on a
customer has no more rows than the calendar has days, however many events it sent.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.dates import as_day, day_literal, lower_bound, upper_bound


def inactivity_spells(customers: DataFrame, events: DataFrame, as_of: _dt.date, min_days: int = 30) -> DataFrame:
    """Every spell of ``min_days`` or more without activity of the customers in ``customers``.

    A spell runs from an active day to the next one, or to ``as_of`` (``returned_on`` is then NULL).
    Repeated rows of either table change nothing; customers without an active day have no spell.
    """
    days = events.where(upper_bound(events, "event_date", as_of)).select(
        "customer_id", as_day("event_date").alias("last_active_day")
    )
    known = days.distinct().join(customers.select("customer_id"), "customer_id", "left_semi")
    following = F.lead("last_active_day").over(Window.partitionBy("customer_id").orderBy("last_active_day"))
    spells = known.withColumn("returned_on", following)
    silent = F.datediff(F.coalesce("returned_on", day_literal(as_of)), "last_active_day").alias("silent_days")
    return spells.select("customer_id", "last_active_day", "returned_on", silent).where(F.col("silent_days") >= min_days)


def cohort_retention(customers: DataFrame, events: DataFrame, first_month: _dt.date, last_month: _dt.date) -> DataFrame:
    """Share of each signup month's customers that are active in each month from ``first_month`` to ``last_month``.

    A customer belongs to the month of its earliest signup day; those without one are left out.
    Every cohort has a row for each month since it began, with 0 where nobody was active.
    """
    month = lambda day: F.trunc(day, "MM").cast("date")
    signups = customers.groupBy("customer_id").agg(month(F.min("signup_date")).alias("cohort_month")).where("cohort_month is not null")
    end = (last_month.replace(day=28) + _dt.timedelta(days=4)).replace(day=1) - _dt.timedelta(days=1)
    used = events.where(lower_bound(events, "event_date", first_month.replace(day=1)) & upper_bound(events, "event_date", end))
    months = used.select("customer_id", month(as_day("event_date")).alias("activity_month")).distinct()
    active = months.join(signups, "customer_id").groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("active_customers"))

    begin = F.greatest("cohort_month", day_literal(first_month.replace(day=1)))
    last = day_literal(last_month.replace(day=1))
    grid = (
        signups.groupBy("cohort_month")
        .agg(F.count(F.lit(1)).alias("customers"))
        .where(F.col("cohort_month") <= last)
        .select("cohort_month", "customers", F.explode(F.sequence(begin, last, F.expr("INTERVAL 1 MONTH"))).alias("activity_month"))
    )
    filled = grid.join(active, ["cohort_month", "activity_month"], "left").fillna(0, ["active_customers"])
    return filled.select(
        "cohort_month",
        "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
        "customers",
        "active_customers",
        (F.col("active_customers") / F.col("customers")).alias("retention"),
    )
