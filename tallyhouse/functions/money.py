"""Parsing and aggregation of monetary amounts with exact decimal arithmetic."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, replace, trim, when

from tallyhouse.functions.binding import let
from tallyhouse.schema import MONEY, MONEY_INTEGER_DIGITS, MONEY_TOTAL


def parse_amount(text: Column, thousands: str = ".", decimal_mark: str = ",") -> Column:
    """Parse an amount such as ``-1.234,56``, returning null if it is malformed or overflows.

    Rounds to the cent, half away from zero. Thousands separators are ignored in any position, so by default
    ``12.50`` parses as 1250.
    """
    return _normalize_amount(text, thousands, decimal_mark).try_cast(MONEY)


def amount_overflows(
    text: Column, thousands: str = ".", decimal_mark: str = ","
) -> Column:
    """Check whether a well-formed amount has more integer digits than the ``MONEY`` type allows."""
    normalized = _normalize_amount(text, thousands, decimal_mark)
    return (
        (octet_length(text) > MONEY_INTEGER_DIGITS)
        & normalized.isNotNull()
        & normalized.try_cast(MONEY).isNull()
    )


def amount_or_zero(amount: Column | str) -> Column:
    """Cast the amount to ``MONEY_TOTAL``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def total(amount: Column | str) -> Column:
    """Return an aggregate for the exact sum of the non-null amounts, or 0 if there are none."""
    return amount_or_zero(F.sum(amount))


def flow_aggregates(delta_col: str = "available_balance_delta") -> list[Column]:
    """Return aggregates that sum positive deltas as ``positive_flows`` and negative deltas as ``negative_flows``."""
    amount = col(delta_col)
    return [
        total(when(amount > 0, amount)).alias("positive_flows"),
        total(when(amount < 0, amount)).alias("negative_flows"),
    ]


def flow_rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up the results of ``flow_aggregates`` across groups."""
    return [total(name).alias(name) for name in ("positive_flows", "negative_flows")]


def _normalize_amount(text: Column, thousands: str, decimal_mark: str) -> Column:
    """Normalize an amount to Spark's numeric format, returning null if it is malformed.

    The format is validated first because a cast alone would also accept exponents and tabs.
    """
    amount_pattern = rf"^[+-]?+[0-9]++(?:{re.escape(decimal_mark)}[0-9]++)?+\z"
    return let(
        replace(trim(text), lit(thousands), lit("")),
        lambda digits: when(
            digits.rlike(amount_pattern), replace(digits, lit(decimal_mark), lit("."))
        ),
    )
