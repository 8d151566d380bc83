"""Calendar attributes and durations for TIMESTAMP_NTZ values, independent of session time zone and locale."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    explode,
    get,
    lit,
    month,
    quarter,
    sequence,
    to_date,
    trunc,
    year,
)

from tallyhouse.schema import TIMESTAMP

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def timestamp_ntz_literal(value: date | None = None) -> Column:
    """Convert a date or datetime to a TIMESTAMP_NTZ literal, defaulting to the start of today.

    Casts from a string because ``F.lit`` would interpret a datetime in the Python process's local time zone.
    """
    return lit((value or date.today()).isoformat()).cast(TIMESTAMP)


def to_micros(interval: Column) -> Column:
    """Convert a day-time interval to signed microseconds."""
    return (interval.cast("decimal(20,6)") * 1_000_000).cast("bigint")


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in signed microseconds.

    Uses subtraction because ``timestamp_diff`` converts TIMESTAMP_NTZ values through the session time zone,
    shifting those that fall in a daylight-saving gap.
    """
    return to_micros(end - start)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive, for use in ``select``."""
    return explode(sequence(start, end))


def weekday_name(weekday: Column) -> Column:
    """Return the full English day name for an ``F.weekday`` index."""
    return get(lit(list(WEEKDAY_NAMES)), weekday)


def calendar_attributes(timestamp: Column | str) -> dict[str, Column]:
    """Return a timestamp's date dimension attributes, keyed by column name."""
    day = to_date(timestamp)
    return {
        "day": dayofmonth(day),
        "month": month(day),
        "month_name": get(lit(list(MONTH_NAMES)), month(day) - 1),
        "quarter": quarter(day),
        "year": year(day),
        "weekday_name": weekday_name(F.weekday(day)),
    }
