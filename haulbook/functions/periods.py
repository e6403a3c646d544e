"""Calendar arithmetic on timezone-naive timestamps, independent of the system clock and session time zone."""

from __future__ import annotations

from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.functions.money import int_div
from haulbook.tables import TIME

Closed = Literal["neither", "left", "right", "both"]


def wall_clock(moment: date) -> Column:
    """Convert a date or naive datetime to a timezone-naive timestamp literal."""
    return F.lit(moment.isoformat()).cast(TIME)


def interval_literal(duration: timedelta) -> Column:
    """Convert a duration to an interval literal that can be added to a timezone-naive timestamp."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def month_start(moment: Column | str) -> Column:
    """Return the first day of the month containing a timestamp or date."""
    return F.trunc(F.to_date(moment), "month")


def month_index(moment: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one across year boundaries."""
    return F.year(moment) * 12 + F.month(moment)


def settlement_period(moment: Column | str) -> tuple[Column, Column]:
    """Return the `settlement_year` and `settlement_month` for an order placed at the given time."""
    return F.year(moment).alias("settlement_year"), F.month(moment).alias(
        "settlement_month"
    )


def month_window(
    moment: Column | str, full_month: bool = False
) -> tuple[Column, Column]:
    """Return the load window for the month containing a timestamp.

    The window runs from 00:00 on the first day to 00:00 on the last day, which excludes most of that
    day. With `full_month`, it ends at 00:00 on the first day of the next month.
    """
    start = month_start(moment)
    end = F.add_months(start, 1) if full_month else F.last_day(start)
    return start.cast(TIME), end.cast(TIME)


def previous_month_window(
    as_of: Column | str, full_month: bool = False
) -> tuple[Column, Column]:
    """Return the load window for the month before the run date `as_of`."""
    return month_window(F.add_months(month_start(as_of), -1), full_month)


def in_time_range(
    moment: Column, start: Column, end: Column, closed: Closed = "neither"
) -> Column:
    """Check whether a timestamp is between `start` and `end`; `closed` sets which bounds are inclusive."""
    if closed not in ("neither", "left", "right", "both"):
        raise ValueError(f"unknown kind of range: {closed}")
    after_start = moment >= start if closed in ("left", "both") else moment > start
    before_end = moment <= end if closed in ("right", "both") else moment < end
    return after_start & before_end


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference in whole seconds, unaffected by daylight saving time."""
    return (end - start).cast("bigint")


def second_index(moment: Column) -> Column:
    """Return the number of whole seconds since the start of year 1."""
    return seconds_between(wall_clock(date.min), moment)


def time_bucket(moment: Column, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp. The width must be in whole seconds."""
    seconds, remainder = divmod(bucket_width, timedelta(seconds=1))
    if seconds < 1 or remainder:
        raise ValueError("a time slot is a positive number of whole seconds")
    return int_div(second_index(moment), seconds)
