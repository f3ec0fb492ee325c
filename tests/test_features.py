import datetime as dt

import pytest
from pyspark.sql import functions as F
from churnwise.operators import features as feat
from churnwise.sources.tables import CUSTOMERS_SCHEMA, USAGE_EVENTS_SCHEMA

from helpers import  rows_of

AS_OF = dt.date(2025, 6, 30)
T = dt.datetime


def _customers(spark):
    rows = [
        (1, "pro", dt.date(2024, 1, 1), dt.date(2025, 12, 31), 0),
        (1, "pro", dt.date(2024, 1, 1), dt.date(2025, 12, 31), 0),  # identical repeat: merges, counts double
        (2, "free", None, None, 1),  # no signup day, no contract, no events
        (3, "Pro ", dt.date(2023, 5, 1), dt.date(2025, 1, 1), 1),  # expired contract
        (3, "enterprise", dt.date(2023, 5, 1), dt.date(2026, 1, 1), 1),  # differing row of id 3
        (4, None, dt.date(2025, 6, 1), None, None),
    ]
    return spark.createDataFrame(rows, CUSTOMERS_SCHEMA)


def _events(spark):
    rows = [
        (10, 1, T(2025, 6, 29, 10), "search", 1.25, T(2025, 6, 29, 10)),
        (10, 1, T(2025, 6, 29, 10), "search", 1.25, T(2025, 6, 29, 10)),  # repeated delivery counts
        (11, 1, T(2025, 4, 1, 0, 0, 1), "Search", None, T(2025, 4, 1, 1)),  # window edge, case variant
        (12, 1, T(2025, 3, 31, 23, 59), "export", 5.0, T(2025, 4, 1)),  # one day too early
        (13, 3, T(2025, 7, 2), None, 2.5, T(2025, 6, 30)),  # after as_of: counts, negative recency
        (14, 99, T(2025, 6, 1), "search", 3.0, T(2025, 6, 1)),  # unknown customer: dropped
    ]
    return spark.createDataFrame(rows, USAGE_EVENTS_SCHEMA)


def test_rollup_by_hand(spark):
    out = feat.customer_features(_customers(spark), _events(spark), AS_OF)
    got = {(r["customer_id"], r["plan_type"]): r for r in out.collect()}
    assert len(got) == 5
    one = got[(1, "pro")]
    # three events in window per stored copy, two identical copies
    assert one["total_events"] == 6
    assert one["features_used"] == 2
    assert one["total_session_mins"] == 5.0
    assert one["days_since_active"] == 1
    assert one["weekly_event_rate"] == 0.47  # 6 / 12.86 = 0.4666 -> 0.47
    assert one["feature_breadth"] == 0.333
    idle = got[(2, "free")]
    assert (idle["total_events"], idle["days_since_active"], idle["tenure_days"], idle["days_to_renewal"]) == (0, 90, None, -1)
    assert idle["feature_breadth"] == 0.0 and idle["total_session_mins"] == 0.0
    late = got[(3, "Pro ")]
    assert late["days_since_active"] == -2 and late["days_to_renewal"] == -180 and late["features_used"] == 0
    assert got[(3, "enterprise")]["total_events"] == 1
    assert got[(4, None)]["churned"] is None


def test_window_variant_of_90_days_equals_flagship(spark):
    customers, events = _customers(spark), _events(spark)
    a = rows_of(feat.customer_features(customers, events, AS_OF, 90))
    assert feat.weekly_divisor(90) == 12.86 and feat.weekly_divisor(30) == 4.29
    assert a == rows_of(feat.customer_features(customers, events, AS_OF))


def test_snapshots_see_no_later_event(spark):
    customers, events = _customers(spark), _events(spark)
    snaps = feat.snapshot_features(customers, events, [dt.date(2025, 5, 31), dt.date(2025, 6, 30)])
    may = {r["customer_id"]: r for r in snaps.where(F.col("as_of") == dt.date(2025, 5, 31)).collect()}
    assert 4 not in may  # signed up after the snapshot day
    assert may[1]["total_events"] == 4  # the 03-31 and 04-01 events, doubled by the repeat row
    june = {(r["customer_id"], r["plan_type"]): r for r in snaps.where(F.col("as_of") == AS_OF).collect()}
    assert june[(3, "Pro ")]["total_events"] == 0  # the 2025-07-02 event is after the snapshot


def test_month_ends():
    ends = feat.month_ends(dt.date(2024, 1, 1), dt.date(2025, 6, 30))
    assert len(ends) == 18 and ends[0] == dt.date(2024, 1, 31) and ends[1] == dt.date(2024, 2, 29)


def test_csv_round_trip_keeps_text_and_nulls(spark, work_dir):
    from churnwise.schemas import FEATURES_SCHEMA
    from churnwise.sources.files import read_csv, write_csv

    rows = [
        (1, ' pro, "x" ', 3, 1, 0.1 + 0.2, None, 1.0 / 3.0, None, -1, None, None),
        (2, "", 0, 0, None, 90, 0.0, 5, None, 0.0, 1),
        (3, None, 0, 0, 5e-324, -2, 1e300, 0, 7, 1.0, 0),
    ]
    df = spark.createDataFrame(rows, FEATURES_SCHEMA)
    write_csv(df, f"{work_dir}/csv")
    back = read_csv(spark, f"{work_dir}/csv", FEATURES_SCHEMA)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
