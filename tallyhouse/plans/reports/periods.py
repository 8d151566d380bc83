"""Helpers for reporting periods and cutoff dates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, to_date, when


def month_starts(end_date: date, count: int, step: int = 1) -> list[date]:
    """Return ``count`` month start dates, ``step`` months apart, ending with the month of ``end_date``."""
    end_month = end_date.year * 12 + end_date.month - 1
    return [
        date(month // 12, month % 12 + 1, 1)
        for month in range(end_month - (count - 1) * step, end_month + 1, step)
    ]


def next_cutoff(timestamp_column: str, cutoffs: Sequence[date]) -> Column:
    """Return the earliest cutoff date that starts strictly after the timestamp, or null if there is none."""
    return coalesce(
        *(
            when(to_date(timestamp_column) < lit(cutoff), lit(cutoff))
            for cutoff in sorted(cutoffs)
        )
    )
