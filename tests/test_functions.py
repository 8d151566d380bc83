"""Tests for column expressions. The malformed values are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, date_add, lit, to_date

from tallyhouse.functions import calendar, money, text
from tallyhouse.functions.timestamps import parse_timestamp
from tests.helpers import parse_iso_datetime, make_df, settings, collect_tuples


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(collect_tuples(df.select("value", column_fn(col("value")))))


def test_parses_all_supported_timestamp_formats(spark):
    expected = {
        **dict.fromkeys(
            [
                "2024-03-01",
                "2024/3/1",
                "2024.03.1",
                "3/1/2024",
                "03-01-2024",
                "3.1.2024",
                "20240301",
                "  2024-3-1 ",
            ],
            parse_iso_datetime("2024-03-01"),
        ),
        **dict.fromkeys(
            [
                "March 1, 2024",
                "mar 01, 2024",
                "1 MARCH 2024",
                "1-Mar-2024",
                "1-March-2024",
            ],
            parse_iso_datetime("2024-03-01"),
        ),
        "03/04/2024": parse_iso_datetime("2024-03-04"),
        "13/04/2024": parse_iso_datetime("2024-04-13"),
        "29.02.2024 7:05": parse_iso_datetime("2024-02-29 07:05"),
        "May 5, 2024T23:59:59.000001": parse_iso_datetime("2024-05-05 23:59:59.000001"),
        "1 Oct 2024 0:00:00.5": parse_iso_datetime("2024-10-01 00:00:00.500"),
        "20241111T11:11": parse_iso_datetime("2024-11-11 11:11"),
        "2024-03-10 02:30": parse_iso_datetime("2024-03-10 02:30"),
        "1678-01-01": parse_iso_datetime("1678-01-01"),
        "12/31/2261": parse_iso_datetime("2261-12-31"),
    }
    assert evaluate(spark, parse_timestamp, expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_unparseable_timestamps_return_null(spark, ansi):
    bad_times = [
        "24:00",
        "10:60",
        "10:00:60",
        "10",
        "10:5",
        "10:00:00.",
        "10:00:00.1234567",
        "10:00Z",
        "10:00+02:00",
    ]
    values = [f"2024-03-01 {time}" for time in [*bad_times, "1:00 PM"]]
    values += [
        "02/30/2024",
        "2023-02-29",
        "13/13/2024",
        "0/1/2024",
        "2024-13-01",
        "32.1.2024",
    ]
    values += [
        "1677-12-31",
        "2262-01-01",
        "1/2/85",
        "2024-03/01",
        "2024-03",
        "2024031",
        "202403011",
    ]
    values += [
        "Sept 1, 2024",
        "March 1 2024",
        "1-Mar 2024",
        "soon",
        "now",
        "",
        " ",
        None,
        "9" * 5000,
    ]
    values += [
        "2024-03-01\n",
        "x\n2024-03-01",
        "\t2024-03-01",
        "2024-03-01t10:00",
        "2024-03-01T",
        "２０２４-03-01",
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parse_timestamp, values) == dict.fromkeys(values)


def test_formatted_timestamps_round_trip(spark):
    rng = random.Random(1)
    date_formats = [
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%Y%m%d",
        "%m.%d.%Y",
        "%B %d, %Y",
        "%d %b %Y",
        "%d-%B-%Y",
    ]
    expected = {}
    for _ in range(3000):
        timestamp = datetime(1678, 1, 1) + timedelta(
            microseconds=rng.randrange(583 * 365 * 86400 * 10**6)
        )
        date_format = rng.choice(date_formats + ["%d/%m/%Y"] * (timestamp.day > 12))
        expected[timestamp.strftime(f"{date_format}{rng.choice(' T')}%H:%M:%S.%f")] = (
            timestamp
        )
    assert evaluate(spark, parse_timestamp, expected) == expected


def test_day_first_changes_only_ambiguous_dates(spark):
    expected = {
        "03/04/2024": parse_iso_datetime("2024-04-03"),
        "04/13/2024": parse_iso_datetime("2024-04-13"),
        "2024-03-04": parse_iso_datetime("2024-03-04"),
    }
    assert (
        evaluate(spark, lambda value: parse_timestamp(value, day_first=True), expected)
        == expected
    )


def test_parse_amount_strips_thousands_separators_and_rounds_half_up(spark):
    cases = {
        "1.234,56": "1234.56",
        "1.000": "1000",
        "12.50": "1250",
        "1,234.56": "1.23",
        "1,005": "1.01",
        "-1,005": "-1.01",
        " +7 ": "7",
        "0" * 60 + "1,4" + "9" * 60: "1.50",
        "0,004" + "9" * 60: "0",
        "-9.999.999.999.999.999,994": "-9999999999999999.99",
    }
    assert evaluate(spark, money.parse_amount, cases) == {
        value: Decimal(amount) for value, amount in cases.items()
    }


def test_parse_amount_matches_decimal_arithmetic(spark):
    rng = random.Random(2)
    numbers = [
        Decimal(rng.randrange(-(10**19), 10**19)).scaleb(-rng.randrange(4, 16))
        for _ in range(2000)
    ]
    separator_map = str.maketrans(",.", ".,")
    expected = {
        f"{number:,f}".translate(separator_map): number.quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        for number in numbers
    }
    assert evaluate(spark, money.parse_amount, expected) == expected


def test_distinguishes_malformed_amounts_from_overflow(spark):
    malformed = [
        "1,2,3",
        "€5,00",
        "1 234,56",
        "1e3",
        "12,00-",
        "−5,00",
        ",5",
        "5,",
        "-",
        ".",
        "5\n",
        "٥",
        ". 5",
        "x" * 30,
    ]
    oversized = [
        "12.345.678.901.234.567,00",
        "-9999999999999999,995",
        "1" * 17,
        "1" * 80,
    ]
    assert evaluate(spark, money.parse_amount, malformed + oversized) == dict.fromkeys(
        malformed + oversized
    )
    overflows = evaluate(
        spark, money.amount_overflows, [*malformed, *oversized, "0" * 30 + "1"]
    )
    assert [
        value for value, is_overflow in overflows.items() if is_overflow
    ] == oversized


def test_parse_amount_with_custom_separators(spark):
    parsed = evaluate(
        spark, lambda value: money.parse_amount(value, ",", "."), ["1,234.56", "1x5"]
    )
    assert parsed == {"1,234.56": Decimal("1234.56"), "1x5": None}


def test_flags_and_missing_values(spark):
    flags = {
        "true": True,
        " FALSE ": False,
        "yes": None,
        "1": None,
        "t": None,
        None: None,
    }
    assert evaluate(spark, text.parse_flag, flags) == flags
    values = {
        **dict.fromkeys(text.MISSING_TOKENS),
        "na": "na",
        " NA": " NA",
        " ": " ",
        "02108": "02108",
    }
    assert evaluate(spark, text.null_if_missing, values) == values


def test_length_counts_code_points_without_trailing_spaces(spark):
    expected = {
        "abc": False,
        "abcd": True,
        "abc   ": False,
        " abc": True,
        "😀😀😀": False,
        "abc\t": True,
    }
    assert (
        evaluate(spark, lambda value: text.exceeds_length(value, 3), expected)
        == expected
    )


def test_duration_and_calendar_functions_ignore_session_time_zone(spark):
    # Samoa skipped 30 December 2011 altogether.
    df = make_df(
        spark, "time timestamp_ntz", [("2011-12-30 12:00:00.000001",), (None,)]
    )
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        elapsed = calendar.micros_between(
            calendar.timestamp_ntz_literal(date(2011, 12, 29)), col("time")
        )
        actual = collect_tuples(
            df.select(elapsed, *calendar.calendar_attributes("time").values())
        )
        days = collect_tuples(
            df.select(
                calendar.explode_date_range(
                    lit(date(2011, 12, 29)), date_add(to_date("time"), 1)
                )
            )
        )
    assert actual == [
        (36 * 3600 * 10**6 + 1, 30, 12, "December", 4, 2011, "Friday"),
        (None,) * 7,
    ]
    assert [day.day for (day,) in days] == [29, 30, 31]
