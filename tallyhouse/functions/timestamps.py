"""Parsing for timestamp columns with mixed formats.

Each value is matched against the supported layouts and rewritten as year-month-day. Spark's cast then parses
it and rejects invalid dates and times. Unlike trying each datetime format in turn, this takes one pass over
most values, avoids an exception per mismatch and never uses the session time zone.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    find_in_set,
    lit,
    lower,
    make_dt_interval,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

from tallyhouse.functions.binding import let
from tallyhouse.functions.calendar import MONTH_NAMES
from tallyhouse.schema import TIMESTAMP

_FIELDS = {
    # 1678 to 2261: the year range supported by tools that use nanosecond timestamps.
    "year": "2[01][0-9][0-9]|1[7-9][0-9][0-9]|16[89][0-9]|167[89]|22[0-5][0-9]|226[01]",
    "month": "1[0-2]|0?[1-9]",
    "day": "[0-9][0-9]?+",
    "time": r"(?:[ T][0-9][0-9]?+:[0-9][0-9](?::[0-9][0-9](?:\.[0-9]{1,6}+)?+)?+)?+",
}
_MONTH_NAME = "(?i:" + "|".join(f"{name}|{name[:3]}" for name in MONTH_NAMES) + ")"

_ISO = "<year>-<month>-<day>"
_YEAR_FIRST = (
    "<year>/<month>/<day>",
    r"<year>\.<month>\.<day>",
    "(?=[0-9]{8})<year><month><day>",
)
_MONTH_FIRST = (
    "<month>/<day>/<year>",
    "<month>-<day>-<year>",
    r"<month>\.<day>\.<year>",
)
_DAY_FIRST = ("<day>/<month>/<year>", "<day>-<month>-<year>", r"<day>\.<month>\.<year>")
_NAMED_MONTH = (
    f"{_MONTH_NAME} <day>, <year>",
    f"<day> {_MONTH_NAME} <year>",
    f"<day>-{_MONTH_NAME}-<year>",
)


def parse_timestamp(text: Column, day_first: bool = False) -> Column:
    """Parse a date with an optional 24-hour time as TIMESTAMP_NTZ, returning null if it is invalid.

    ``2024-03-01``, ``3/1/2024``, ``20240301``, ``March 1, 2024``, ``1 March 2024`` and ``1-Mar-2024`` are the same
    date. Numeric fields may be separated by hyphens, slashes or dots. Year-last dates are parsed month-first
    unless that is impossible or ``day_first`` is set. Two-digit years and time zone offsets are rejected.
    """
    numeric_layouts = (
        _DAY_FIRST + _MONTH_FIRST if day_first else _MONTH_FIRST + _DAY_FIRST
    ) + _YEAR_FIRST

    def parse(value: Column) -> Column:
        has_month_name = value.rlike("^ *+[0-9]*+[ -]?+[A-Za-z]{3}")
        normalized = when(has_month_name, _named_month_to_iso(value)).otherwise(
            _to_iso(value, numeric_layouts)
        )
        # A failed try_cast throws and catches an exception internally, so skip values that matched no layout.
        matched = let(normalized, lambda iso: when(~iso.startswith("-"), iso))
        return (
            when(value.rlike(_compile_layouts([_ISO])[0]), value)
            .otherwise(matched)
            .try_cast(TIMESTAMP)
        )

    return let(text, parse)


def parse_extended_timestamp(
    text: Column,
    day_first: bool,
    twelve_hour: bool,
    zone_offsets: bool,
    two_digit_years_from: int | None,
) -> Column:
    """Like ``parse_timestamp``, but with additional format options that can be combined.

    - ``twelve_hour``: a time with an hour from 1 to 12 may end in AM or PM, in any case, after one optional space.
    - ``zone_offsets``: ``Z``, ``+HH:mm`` or ``-HH:mm``, up to 18:00, may follow a time, which is converted to UTC.
    - ``two_digit_years_from``: a trailing two-digit year is mapped to the 100-year window starting at this year.
    """
    meridiem_pattern = "(?: ?([AaPp])[Mm])?" if twelve_hour else "()"
    offset_pattern = (
        "(?:Z|([+-])(0[0-9]|1[0-7]|18(?=:00)):([0-5][0-9]))?"
        if zone_offsets
        else "()()()"
    )
    time_pattern = (
        rf"([ T]([0-9]{{1,2}}):[0-9:.]++){meridiem_pattern}{offset_pattern} *+\z"
    )

    def parse(value: Column) -> Column:
        hour, meridiem, sign, tz_hours, tz_mins = (
            regexp_extract(value, time_pattern, group) for group in range(2, 7)
        )
        hour, tz_hours, tz_mins = (
            concat(lit("0"), digits).cast("int") for digits in (hour, tz_hours, tz_mins)
        )
        hour_24 = when(
            hour.between(1, 12),
            hour % 12 + when(lower(meridiem) == "p", 12).otherwise(0),
        )
        utc_offset_mins = when(sign == "-", -1).otherwise(1) * (60 * tz_hours + tz_mins)
        shift_mins = (
            60 * when(meridiem == "", 0).otherwise(hour_24 - hour) - utc_offset_mins
        )
        normalized = regexp_replace(value, time_pattern, "$1")
        if two_digit_years_from is not None:
            normalized = let(
                normalized,
                lambda date_text: _expand_two_digit_year(
                    date_text, two_digit_years_from
                ),
            )
        return parse_timestamp(normalized, day_first) + make_dt_interval(
            mins=shift_mins
        )

    return let(text, parse)


def has_year_last(text: Column) -> Column:
    """Check whether a date has three numeric fields with the year last, so day/month order may be ambiguous."""
    return text.rlike("^ *[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{4}")


def _expand_two_digit_year(text: Column, start_year: int) -> Column:
    pattern = r"^( *+[0-9]{1,2}+[-/.][0-9]{1,2}+)([-/.])([0-9]{2})(?![0-9])"
    year = start_year + pmod(
        regexp_extract(text, pattern, 3).try_cast("int") - start_year, lit(100)
    )
    return coalesce(regexp_replace(text, lit(pattern), concat(lit("$1$2"), year)), text)


def _compile_layouts(layouts: Sequence[str]) -> tuple[str, str]:
    """Build a regex that fully matches any of the layouts, and a replacement string that produces ISO format.

    The replacement references every layout's capture groups; groups from unmatched layouts are empty.
    """
    template = rf"^ *+(?:{'|'.join(layouts)})<time> *+\z"
    group_refs = dict.fromkeys(_FIELDS, "")
    for group_index, field in enumerate(re.findall(r"<(\w+)>", template), start=1):
        group_refs[field] += f"${group_index}"
    pattern = re.sub(r"<(\w+)>", lambda match: f"({_FIELDS[match[1]]})", template)
    return pattern, "{year}-{month}-{day}{time}".format(**group_refs)


def _to_iso(text: Column, layouts: Sequence[str]) -> Column:
    """Convert to ISO format. If no layout matches, all fields are empty and the result starts with a hyphen."""
    pattern, replacement = _compile_layouts(layouts)
    return regexp_replace(text, f"{pattern}|^(?s:.*+)", replacement)


def _named_month_to_iso(text: Column) -> Column:
    abbreviations = ",".join(name[:3].lower() for name in MONTH_NAMES)
    month = find_in_set(
        lower(regexp_extract(text, "[A-Za-z]{3}", 0)), lit(abbreviations)
    )
    return replace(
        _to_iso(text, _NAMED_MONTH), lit("--"), concat(lit("-"), month, lit("-"))
    )
