"""Wall-clock date and time arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, dayofweek, lit

from mealmart.functions import ColumnOrName, as_column
from mealmart.functions.numbers import flag
from mealmart.policy import PEAK_HOURS

SUNDAY, SATURDAY = 1, 7


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed minutes, truncated toward zero.

    Uses subtraction because ``timestamp_diff`` converts through the session time zone and would
    shift timestamps that fall in a daylight-saving gap.
    """
    return (as_column(end) - as_column(start)).cast("interval minute").cast("long")


def on_or_after(timestamp: ColumnOrName, start_date: date) -> Column:
    """Check ``timestamp >= start_date`` without casting the column, to allow predicate pushdown."""
    return as_column(timestamp) >= lit(start_date.isoformat()).cast("timestamp_ntz")


def is_recent(timestamp: ColumnOrName, as_of: date, days: int) -> Column:
    """Match timestamps from midnight ``days`` before ``as_of``, including future bookings."""
    return on_or_after(timestamp, as_of - timedelta(days=days))


def days_since(timestamp: ColumnOrName, as_of: date) -> Column:
    """Return the calendar days from ``timestamp`` to ``as_of``, ignoring the time of day."""
    return datediff(lit(as_of.isoformat()).cast("date"), timestamp)


def time_slot_features(order_time: ColumnOrName) -> dict[str, Column]:
    """Return an order's hour, day of week (Sunday is 1), and weekend and peak-hour flags."""
    hour = F.hour(order_time)
    weekday = dayofweek(order_time)
    peak_hours = [h for first, last in PEAK_HOURS for h in range(first, last + 1)]
    return {
        "order_hour": hour,
        "order_dow": weekday,
        "is_weekend": flag(weekday.isin(SUNDAY, SATURDAY)),
        "is_peak": flag(hour.isin(peak_hours)),
    }
