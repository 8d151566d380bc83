"""Feature preprocessing shared by the models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, stddev_pop

# Floating-point sums vary slightly with row order. Rounding to this many digits makes runs reproducible.
STABLE_DIGITS = 9


def standardize_features(
    df: DataFrame, features: Mapping[str, Column]
) -> dict[str, Column]:
    """Scale features to zero mean and unit variance over ``df``. Constant features become 0; nulls are preserved."""
    feature_stats = df.agg(
        *(array(avg(value), stddev_pop(value)) for value in features.values())
    ).first()
    scaled = {}
    for (name, value), stats in zip(features.items(), feature_stats, strict=True):
        mean, stddev = (round(stat or 0.0, STABLE_DIGITS) for stat in stats)
        scaled[name] = (value - mean) / stddev if stddev else value * 0.0
    return scaled
