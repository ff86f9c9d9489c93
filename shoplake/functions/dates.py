"""Date and time expressions of the order model.

Order times are zone-less wall-clock times (``TIMESTAMP_NTZ``), so every
literal here is built from text and never passes through a time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_FORMAT = "yyyy-MM"


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, independent of the session time zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def lookback_cutoff(as_of: dt.date, days_back: int, whole_months: bool = False) -> dt.datetime:
    """Midnight of ``as_of`` minus ``days_back`` days, optionally moved back to
    the first day of its month.  ``days_back`` of 0 or less is refused."""
    if isinstance(days_back, bool) or not isinstance(days_back, int):
        raise TypeError("days_back must be an integer")
    if days_back <= 0:
        raise ValueError(f"days_back must be positive, got {days_back}")
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    cutoff = as_of - dt.timedelta(days=days_back)
    if whole_months:
        cutoff = cutoff.replace(day=1)
    return dt.datetime.combine(cutoff, dt.time())


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp, as a DATE."""
    return F.trunc(F.to_date(ts), "month")


def month_text(ts: Column) -> Column:
    """The calendar month of a timestamp or date as ``yyyy-MM`` text."""
    return F.date_format(ts, MONTH_FORMAT)


def month_index(ts: Column) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    return F.year(ts) * 12 + F.month(ts) - 1


def order_month() -> Column:
    """:func:`month_index` of an order row."""
    return month_index(F.col("ordered_at"))


def month_from_index(index: Column) -> Column:
    """Inverse of :func:`month_index`, as the first day of that month."""
    return F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1))


def as_timestamp_ntz(ts: Column) -> Column:
    """Order times given as ISO text are parsed; malformed text raises."""
    return ts.cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` of two ``TIMESTAMP_NTZ`` values in seconds (DECIMAL,
    microsecond precision), independent of the session time zone.

    ``timestamp_diff`` resolves zone-less times through the session zone, so
    a wall-clock time inside a daylight-saving gap moves by an hour; the
    interval of a plain subtraction does not.
    """
    return (end - start).cast("decimal(38,6)")


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole microseconds (BIGINT), zone independent."""
    return (seconds_between(start, end) * F.lit(1_000_000)).cast("long")
