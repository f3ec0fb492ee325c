import datetime as dt

import pytest
from pyspark.sql import types as T

from churnwise.schemas import FEATURES_SCHEMA
from churnwise.sources.files import read_csv
from churnwise.sources.tables import CUSTOMERS_SCHEMA, SchemaMismatchError, conform, with_event_day


def test_dates_as_text_or_timestamps_are_taken_at_their_day(spark):
    raw = spark.createDataFrame(
        [(1, "pro", " 2024-02-03 ", dt.datetime(2025, 1, 2, 23, 59), 1), (2, None, None, None, None)],
        "customer_id long, plan_type string, signup_date string, contract_end_date timestamp_ntz, churned long",
    )
    out = conform(raw, CUSTOMERS_SCHEMA, "customers")
    assert out.schema == CUSTOMERS_SCHEMA
    rows = sorted(out.collect(), key=lambda r: r[0])
    assert rows[0]["signup_date"] == dt.date(2024, 2, 3) and rows[0]["contract_end_date"] == dt.date(2025, 1, 2)
    assert rows[1]["plan_type"] is None and rows[1]["signup_date"] is None


def test_missing_column_names_it(spark):
    raw = spark.createDataFrame([(1, "pro")], "customer_id long, plan_type string")
    with pytest.raises(SchemaMismatchError, match="signup_date"):
        conform(raw, CUSTOMERS_SCHEMA, "customers")


def test_unreadable_value_fails_naming_the_column(spark):
    raw = spark.createDataFrame(
        [(1, "pro", "not a date", None, 1)],
        "customer_id long, plan_type string, signup_date string, contract_end_date date, churned int",
    )
    with pytest.raises(Exception, match="signup_date"):
        conform(raw, CUSTOMERS_SCHEMA, "customers").collect()


def test_event_day_has_no_zone_shift(spark):
    raw = spark.createDataFrame([(1, dt.datetime(2025, 6, 30, 23, 30))], "event_id long, event_date timestamp_ntz")
    assert with_event_day(raw).first()["event_day"] == dt.date(2025, 6, 30)


def test_malformed_csv_line_fails(spark, work_dir):
    path = f"{work_dir}/bad"
    import os

    os.makedirs(path)
    header = ",".join(FEATURES_SCHEMA.fieldNames())
    with open(f"{path}/part-0.csv", "w") as fh:
        fh.write(header + "\n1,pro,notanumber,0,0,0,0,0,0,0,0\n")
    with pytest.raises(Exception):
        read_csv(spark, path, FEATURES_SCHEMA).collect()


def test_declared_schema_is_kept_for_integers(spark):
    raw = spark.createDataFrame([(1, "pro", None, None, 1)], "customer_id int, plan_type string, signup_date date, contract_end_date date, churned long")
    out = conform(raw, CUSTOMERS_SCHEMA, "customers")
    assert out.schema["customer_id"].dataType == T.LongType()
    assert out.schema["churned"].dataType == T.IntegerType()
