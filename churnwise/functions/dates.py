"""Calendar-day helpers.

Event times are timestamps without a time zone; every rule of the feature
jobs works on their calendar day, taken without any zone shift.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_day(col: Column | str) -> Column:
    """Calendar day of a date, timestamp or timestamp-without-zone column."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("date")


def day_literal(day: _dt.date | str) -> Column:
    """A DATE literal."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return F.lit(day).cast("date")


def days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` as bigint (negative if end is earlier)."""
    return F.datediff(end, start).cast("bigint")


def lower_bound(df: DataFrame, column: str, day: _dt.date) -> Column:
    """``column >= day`` written against the column's own type.

    Comparing the stored column with a literal of the same type keeps the
    predicate pushable to the Parquet scan; casting the column to a date
    first would hide it from the scan.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.DateType):
        return F.col(column) >= day_literal(day)
    return F.col(column) >= day_literal(day).cast(dtype)


def upper_bound(df: DataFrame, column: str, day: _dt.date) -> Column:
    """``calendar day of column <= day`` written against the column's own type."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.DateType):
        return F.col(column) <= day_literal(day)
    return F.col(column) < day_literal(day + _dt.timedelta(days=1)).cast(dtype)


def to_date_value(value: _dt.date | str | None, default: _dt.date) -> _dt.date:
    """Resolve an ``as_of`` argument once: a date, ISO text or None for the default."""
    if value is None:
        return default
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))
