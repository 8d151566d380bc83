"""A mergeable quantile sketch with bounded relative error, stored as DataFrame rows.

Based on Masson et al., "DDSketch" (2019): values are counted in buckets whose bounds grow geometrically.
Merging sums the counts, so results are independent of partitioning and task retries, sketches from several crawls
can be stored and combined, and a skewed group is spread over as many shuffle keys as it has buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    count,
    lit,
    log,
    when,
)

RELATIVE_ERROR = 0.005
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a per-group sketch of a non-negative column as ``bucket`` and ``weight`` rows. Nulls are ignored."""
    bucket = when(
        col(value_col) > 0, ceil(log(value_col) / math.log(_BUCKET_GROWTH_FACTOR))
    )
    return (
        df.dropna(subset=value_col)
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(count("*").alias("weight"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``. The result is identical to sketching each group's values directly."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("weight").alias("weight"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return the value count ``n`` and each named quantile, within ``RELATIVE_ERROR``, for each group of ``keys``.

    Each window partition holds only a group's buckets: 230 for each order of magnitude that its values span.
    """
    group_window = Window.partitionBy(*keys)
    ranked = merge(sketches, keys).withColumns(
        {
            "rank": F.sum("weight").over(
                group_window.orderBy(asc_nulls_first("bucket"))
            ),
            "n": F.sum("weight").over(group_window),
        }
    )
    bucket_value = coalesce(
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        lit(0.0),
    )
    return ranked.groupBy(*keys, "n").agg(
        *(
            F.min(when(col("rank") >= probability * col("n"), bucket_value)).alias(name)
            for name, probability in probabilities.items()
        )
    )
