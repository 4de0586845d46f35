"""Calendar truncation for dates and zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martkit.functions._cols import as_col

DATE_GRAINS = ("DAY", "WEEK", "MONTH", "QUARTER", "YEAR")
TIMESTAMP_GRAINS = ("RAW", "MINUTE", "HOUR", "DAY", "WEEK", "MONTH")


def truncate_to_day(c: Column | str) -> Column:
    """Midnight of the same calendar day, still a zone-less timestamp."""
    return F.to_date(as_col(c)).cast("timestamp_ntz")


def month_start(c: Column | str) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(as_col(c)), "month")


def week_start(c: Column | str) -> Column:
    """Monday on or before the day, as a date."""
    return F.trunc(F.to_date(as_col(c)), "week")


def time_grain(c: Column | str, grain: str, kind: str = "date") -> Column:
    """Truncate to a reporting grain.

    ``kind='date'`` accepts DAY, WEEK, MONTH, QUARTER and YEAR and returns a
    date.  ``kind='timestamp'`` accepts RAW, MINUTE, HOUR, DAY, WEEK and MONTH
    and returns a zone-less timestamp.  Weeks start on Monday.  An unknown
    grain raises instead of silently yielding NULL.
    """
    g = grain.upper()
    col = as_col(c)
    if kind == "date":
        if g not in DATE_GRAINS:
            raise ValueError(f"unknown date grain {grain!r}; expected one of {DATE_GRAINS}")
        day = F.to_date(col)
        return day if g == "DAY" else F.trunc(day, g.lower())
    if kind == "timestamp":
        if g not in TIMESTAMP_GRAINS:
            raise ValueError(f"unknown timestamp grain {grain!r}; expected one of {TIMESTAMP_GRAINS}")
        ts = col.cast("timestamp_ntz")
        if g == "RAW":
            return ts
        return F.date_trunc(g.lower(), ts).cast("timestamp_ntz")
    raise ValueError(f"unknown kind {kind!r}; expected 'date' or 'timestamp'")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Days from ``start`` to ``end`` as a double, exact to the microsecond.

    Zone-less timestamps are compared as written, so the result never moves
    with the session time zone or its daylight-saving changes.
    """
    micros = F.timestamp_diff("MICROSECOND", as_col(start), as_col(end))
    return micros / F.lit(86_400_000_000.0)
