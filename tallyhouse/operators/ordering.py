"""Row numbering, ranking and running totals over groups that are too large for one task.

A Spark window sends each group to a single task, and an unpartitioned window sends the whole table to one task.
These operators instead range-partition the rows into sorted slices of roughly equal size, so a skewed key can span
multiple slices. Window functions run within each slice, and the state a group needs from its other slices is passed
through a carry table with at most two rows per slice.

Range boundaries are sampled and may change each time a plan is evaluated. The slices are therefore staged before
they are read, which also keeps row numbers stable if an executor is lost.

The sort order must be unique within each group; tied rows stay in the same slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_first,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.staging import stage, stage_with_metric
from tallyhouse.session import get_shuffle_partition_count

SortOrder = Sequence[Column | str]

_SLICE_COL = "_slice"
_POSITION_COL = "_place"
# Number of low bits in which monotonically_increasing_id stores a row's position within its partition.
POSITION_BITS = 33


def position_in_partition() -> Column:
    """Return the row's zero-based position within its partition."""
    return monotonically_increasing_id().bitwiseAND((1 << POSITION_BITS) - 1)


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers, ordered by ``order_by`` and beginning at ``start``.

    The result is staged, so each reuse costs one scan and returns the same numbers.
    """
    slices, last_slice = _sort_into_slices(df, order_by)
    row_number = col(_POSITION_COL) + start
    if last_slice:
        # The offsets table has one row per slice, so at most one per shuffle partition.
        preceding_count = coalesce(
            F.sum("count").over(_preceding_frame(Window.orderBy(_SLICE_COL))), lit(0)
        )
        offsets = stage(
            slices.groupBy(_SLICE_COL)
            .count()
            .coalesce(1)
            .select(_SLICE_COL, preceding_count.alias("_offset"))
        )
        slices = slices.join(broadcast(offsets), _SLICE_COL)
        row_number = row_number + col("_offset")
    return slices.withColumn(output_col, row_number).drop(
        _SLICE_COL, _POSITION_COL, "_offset"
    )


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed slice by slice.

    ``summary`` aggregates a group's rows within one slice. ``carry`` combines those summaries using a window across
    the group's slices. ``finish`` computes each row's result from the carried value and a window within its slice.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def running_count() -> WindowMeasure:
    """Return a measure for the one-based row number within each group."""
    return WindowMeasure(
        count("*"),
        lambda counts, window: F.sum(counts).over(_preceding_frame(window)),
        lambda carry, window: F.row_number().over(window) + coalesce(carry, lit(0)),
    )


def running_sum(column: str) -> WindowMeasure:
    """Return a measure for the cumulative sum including the current row, treating nulls as 0."""
    value = coalesce(column, lit(0))
    return WindowMeasure(
        F.sum(value),
        lambda sums, window: F.sum(sums).over(_preceding_frame(window)),
        lambda carry, window: F.sum(value).over(_cumulative_frame(window))
        + coalesce(carry, lit(0)),
    )


def max_before(column: str) -> WindowMeasure:
    """Return a measure for the maximum value in the preceding rows."""
    return WindowMeasure(
        F.max(column),
        lambda max_values, window: F.max(max_values).over(_preceding_frame(window)),
        lambda carry, window: greatest(
            F.max(column).over(_preceding_frame(window)), carry
        ),
    )


def last_non_null_before(column: str) -> WindowMeasure:
    """Return a measure for the last non-null value in the preceding rows."""
    return WindowMeasure(
        max_by(column, when(col(column).isNotNull(), col(_POSITION_COL))),
        lambda last_values, window: F.last(last_values, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        lambda carry, window: coalesce(
            F.last(column, ignorenulls=True).over(_preceding_frame(window)), carry
        ),
    )


def lag_value(column: str) -> WindowMeasure:
    """Return a measure for the previous row's value, without skipping nulls."""
    return WindowMeasure(
        max_by(column, _POSITION_COL),
        lambda last_values, window: lag(last_values).over(window),
        lambda carry, window: when(
            lag(_POSITION_COL).over(window).isNull(), carry
        ).otherwise(lag(column).over(window)),
    )


def lead_value(column: str) -> WindowMeasure:
    """Return a measure for the next row's value, without skipping nulls."""
    return WindowMeasure(
        min_by(column, _POSITION_COL),
        lambda first_values, window: lead(first_values).over(window),
        lambda carry, window: when(
            lead(_POSITION_COL).over(window).isNull(), carry
        ).otherwise(lead(column).over(window)),
    )


def with_window_measures(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, computed over rows partitioned by ``keys`` and ordered by ``order_by``.

    If ``keys`` is empty, the whole table is one group. Example::

        with_window_measures(events, ["account"], ["time", "id"], line=running_count(), balance=running_sum("delta"))
    """
    slices = _sort_into_slices(df, [*keys, *order_by])
    return _add_measures(_partition_by_slice(slices.rows), slices, keys, measures).drop(
        _SLICE_COL, _POSITION_COL
    )


def rank_rows(
    df: DataFrame,
    value_col: str,
    output_col: str,
    id_col: str,
    keys: Sequence[str] = (),
    direction: Callable[[str], Column] = desc_nulls_first,
) -> DataFrame:
    """Add the SQL ``RANK`` of ``value_col`` within each group of ``keys``. Ties share a rank and leave a gap.

    ``id_col`` must be unique within each group, so that even a very large set of tied rows can span multiple slices.
    """
    slices = _sort_into_slices(df, [*keys, direction(value_col), id_col])
    numbered = _add_measures(
        _partition_by_slice(slices.rows), slices, keys, {"_in_group": running_count()}
    )
    numbered = _add_measures(
        numbered, slices, [*keys, value_col], {"_in_tie": running_count()}
    )
    return numbered.select(
        *df.columns, (col("_in_group") - col("_in_tie") + 1).alias(output_col)
    )


class _SortedSlices(NamedTuple):
    rows: DataFrame
    last: int | None


def _sort_into_slices(df: DataFrame, order_by: SortOrder) -> _SortedSlices:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = sorted_df.withColumns(
        {_SLICE_COL: spark_partition_id(), _POSITION_COL: position_in_partition()}
    )
    return _SortedSlices(*stage_with_metric(indexed_df, F.max(_SLICE_COL)))


def _partition_by_slice(slices: DataFrame) -> DataFrame:
    """Partition by slice ID so the planner knows the distribution. Hashing would put several slices in one task."""
    return slices.repartitionById(
        get_shuffle_partition_count(slices.sparkSession), _SLICE_COL
    )


def _add_measures(
    df: DataFrame,
    slices: _SortedSlices,
    keys: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    group_cols = [_SLICE_COL, *keys]
    # Each window partition has one summary row per slice, so it stays small even without keys.
    across_slices = Window.partitionBy(*keys).orderBy(_SLICE_COL)
    within_slice = Window.partitionBy(*group_cols).orderBy(_POSITION_COL)
    carry_cols = {name: f"_carried_{name}" for name in measures}

    aggregates = [
        measure.summary.alias(carry_cols[name]) for name, measure in measures.items()
    ]
    summaries = slices.rows.groupBy(*group_cols).agg(*aggregates)
    carry_df = summaries.withColumns(
        {
            carry_cols[name]: measure.carry(col(carry_cols[name]), across_slices)
            for name, measure in measures.items()
        }
        | {
            "_neighbour": coalesce(
                lag(_SLICE_COL).over(across_slices),
                lead(_SLICE_COL).over(across_slices),
            )
        }
    )
    # Only a slice's first and last groups can span other slices, which bounds the broadcast size.
    crosses_slices = col("_neighbour").isNotNull() if slices.last else lit(False)
    carry_df = carry_df.filter(crosses_slices).drop("_neighbour")

    measure_exprs = {
        name: measure.finish(col(carry_cols[name]), within_slice)
        for name, measure in measures.items()
    }
    return (
        lookup_join(df, broadcast(carry_df), group_cols)
        .withColumns(measure_exprs)
        .drop(*carry_cols.values())
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
