"""Clock arithmetic on naive timestamps, and parsing of date texts.

Ages and recencies count fixed-length periods of elapsed microseconds from one
explicit ``as_of`` instant per run, never calendar months or the local clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_30_DAYS = 30 * MICROS_PER_DAY


def _col(c: "Column | str") -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_literal(value: "dt.datetime | str") -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def micros_between(start: "Column | str", end: Column) -> Column:
    """Elapsed microseconds from ``start`` to ``end`` (negative if end is earlier)."""
    return F.timestamp_diff("MICROSECOND", _col(start), end)


def floor_div(a: Column, period: int) -> Column:
    """Integer ``floor(a / period)`` of a long, exactly, for a positive period."""
    return ((a - F.pmod(a, F.lit(period))) / F.lit(period)).cast("long")


def trunc_div(a: Column, period: int) -> Column:
    """Integer division of a long truncated toward zero, exactly."""
    return F.when(a >= 0, floor_div(a, period)).otherwise(-floor_div(-a, period))


def age_in_months(registered: "Column | str", as_of: Column) -> Column:
    """Whole 30-day periods from registration to ``as_of``, truncated toward zero."""
    return trunc_div(micros_between(registered, as_of), MICROS_PER_30_DAYS)


def recency_days(issued: "Column | str", as_of: Column) -> Column:
    """Whole days from the last issue to ``as_of``, floored (1 hour after is -1)."""
    return floor_div(micros_between(issued, as_of), MICROS_PER_DAY)


# A date text: four-digit year, one- or two-digit month and day, optionally one
# space and a two-digit HH:MM:SS time.
DATE_TEXT_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}(?: \d{2}:\d{2}:\d{2})?\z"


def parse_date_text(text: "Column | str") -> Column:
    """Read a date text as a naive timestamp, or null when it is not valid.

    Surrounding spaces are ignored.  The text must match ``DATE_TEXT_PATTERN``
    and name a real calendar date and time of day (no year 0, no Feb 30, no
    hour 24, no second 60).  A null text gives null; callers tell null apart from invalid.
    """
    t = F.trim(_col(text))
    # The cast reads more forms than the pattern allows, and a year 0.
    return F.when(t.rlike(DATE_TEXT_PATTERN) & ~t.startswith("0000"), t.try_cast("timestamp_ntz"))
