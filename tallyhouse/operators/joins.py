"""Null-safe joins and first-row-per-key selection that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, unix_date, width_bucket

_RANGES_PER_COLUMN = 32


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on the shared columns ``on``, using null-safe equality.

    ``df`` may be skewed. Adaptive query execution (AQE) splits a skewed join partition only if both sides come
    directly from a shuffle and nothing downstream relies on the partitioning. A null-safe join shuffles on derived
    keys, so both conditions hold even if ``lookup_df`` was just grouped by ``on`` or the result is grouped by it next.
    """
    key_aliases = {name: f"_lookup_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join keys have a null-safe match in ``other``."""
    return lookup_join(df, other.select(*on).distinct(), on, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join keys have no null-safe match in ``other``."""
    return lookup_join(df, other.select(*on).distinct(), on, "left_anti")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the smallest ``order_by`` value for each key.

    Uses an aggregation, so each task shuffles at most one row per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_rows = df.groupBy(*keys).agg(
        min_by(struct(*value_cols), order_by).alias("_first")
    )
    return first_rows.select(
        *(name if name in keys else f"_first.{name}" for name in df.columns)
    )


def build_range_predicate(df: DataFrame, column: str) -> Column:
    """Build a pushdown predicate that covers every value of an integer or date column in ``df``.

    The column's range is split into a fixed number of buckets, each narrowed to its actual minimum and maximum, so
    sparse keys become point lookups. Nulls never match.
    """
    numeric_value = (
        unix_date(column) if dict(df.dtypes)[column] == "date" else col(column)
    ).cast("double")
    min_value, max_value = df.agg(F.min(numeric_value), F.max(numeric_value)).first()
    bucket = width_bucket(
        numeric_value, lit(min_value), lit(max_value), _RANGES_PER_COLUMN
    )
    ranges = (
        df.dropna(subset=column)
        .groupBy(bucket)
        .agg(F.min(column), F.max(column))
        .collect()
    )
    return reduce(
        or_,
        (col(column).between(lower, upper) for _, lower, upper in ranges),
        lit(False),
    )
