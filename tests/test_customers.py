"""The clean customer table, spells of silence and cohort retention."""

import datetime as dt
import os

import pytest
from helpers import norm, parquet_views, rows_of

from churnwise.operators import activity
from churnwise.operators.customers import clean_customers
from churnwise.plans import customers as jobs
from churnwise.sources.tables import CUSTOMERS_SCHEMA, USAGE_EVENTS_SCHEMA

D = dt.date


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.customers_clean_build, jobs.CUSTOMERS_CLEAN_SQL),
        (jobs.customer_inactivity_spells, jobs.INACTIVITY_SPELLS_SQL),
        (jobs.cohort_retention_monthly, jobs.COHORT_RETENTION_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_jobs_match_their_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    expected = [tuple(map(norm, r)) for r in parquet_views(path).execute(sql).fetchall()]
    assert rows_of(job(spark, path)) == sorted(expected, key=repr)


def test_latest_contract_decides_and_disagreement_gives_null(spark):
    day, end, later = D(2024, 1, 1), D(2025, 1, 1), D(2026, 1, 1)
    rows = [
        (1, " Pro\t", day, None, 0), (1, " Pro\t", day, None, 0),
        (2, "free", day, end, 0), (2, "PRO", day, later, 1), (2, None, None, later, 1),
        (3, "free", day, end, 0), (3, "pro", D(2024, 1, 2), end, 7),
        (4, "gold", None, None, None),
    ]
    table = spark.createDataFrame(rows, CUSTOMERS_SCHEMA)
    clean = {r[0]: tuple(r)[1:] for r in clean_customers(table).collect()}
    assert clean == {
        1: ("pro", day, None, 0, 2, False),
        2: ("pro", day, later, 1, 3, True),
        3: (None, None, end, 0, 2, True),
        4: (None, None, None, None, 1, False),
    }
    assert clean_customers(table.limit(0)).count() == 0


def test_conflicting_rows_are_stored_for_review(spark, data_root, work_dir):
    clean = jobs.customers_clean_build(spark, os.path.join(data_root, "odd"), work_dir)
    review = spark.read.parquet(f"{work_dir}/conflicts")
    ids = {r.customer_id for r in clean.where("conflicting").collect()}
    assert ids and {r.customer_id for r in review.collect()} == ids
    assert review.count() == clean.where("conflicting").agg({"source_rows": "sum"}).first()[0]


def _tables(spark, customers, events):
    rows = [(i, c, dt.datetime(*day, 23, 59), "search", 1.0, dt.datetime(2025, 7, 1)) for i, (c, day) in enumerate(events)]
    return spark.createDataFrame(customers, CUSTOMERS_SCHEMA), spark.createDataFrame(rows, USAGE_EVENTS_SCHEMA)


def test_spells_run_between_active_days_and_up_to_today(spark):
    events = [(1, (2025, 1, 1)), (1, (2025, 1, 1)), (1, (2025, 1, 31)), (1, (2025, 3, 1)), (1, (2025, 4, 5)), (9, (2025, 1, 1))]
    tables = _tables(spark, [(1, "pro", None, None, 0), (1, "pro", None, None, 0), (2, "pro", None, None, 0)], events)
    found = sorted(map(tuple, activity.inactivity_spells(*tables, D(2025, 3, 31)).collect()))
    assert found == [(1, D(2025, 1, 1), D(2025, 1, 31), 30), (1, D(2025, 3, 1), None, 30)]


def test_cohorts_keep_months_without_activity(spark):
    customers = [(1, "pro", D(2024, 12, 31), None, 0), (1, "pro", D(2025, 2, 1), None, 0), (2, "pro", D(2024, 12, 1), None, 0), (3, "pro", None, None, 0)]
    tables = _tables(spark, customers, [(1, (2025, 1, 5)), (1, (2025, 1, 6)), (2, (2025, 3, 31)), (3, (2025, 1, 1)), (2, (2024, 12, 2))])
    found = sorted(map(tuple, activity.cohort_retention(*tables, D(2025, 1, 1), D(2025, 3, 9)).collect()))
    cohort = D(2024, 12, 1)
    assert found == [(cohort, D(2025, 1, 1), 1, 2, 1, 0.5), (cohort, D(2025, 2, 1), 2, 2, 0, 0.0), (cohort, D(2025, 3, 1), 3, 2, 1, 0.5)]
