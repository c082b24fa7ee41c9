"""Date and time arithmetic on ``timestamp_ntz``, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TimestampLike = dt.datetime | dt.date | str


def timestamp_ntz_literal(timestamp: TimestampLike) -> Column:
    """Build a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def hours_interval(hours: int) -> Column:
    """Build an interval literal of the given number of hours."""
    return F.make_dt_interval(hours=F.lit(hours))


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the number of elapsed 24-hour days, rounded towards negative infinity.

    This is not a calendar date difference: 23:00 to 01:00 the next day returns 0, and an end one
    hour before the start returns -1.
    """
    elapsed = end - start
    whole_days = F.extract(F.lit("DAY"), elapsed)
    return (whole_days - (elapsed < F.make_dt_interval(whole_days)).cast("int")).cast(
        "long"
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's calendar month as a date."""
    return F.trunc(timestamp.cast("date"), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
