"""Data profiling for a raw export: column statistics, value formats and samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyhouse.functions.text import null_if_missing, format_pattern
from tallyhouse.operators.shaping import (
    explode_records,
    group_by_task,
    single_row_df,
    union_all,
)
from tallyhouse.operators.staging import stage
from tallyhouse.plans.load.cleaning import has_value, typed_value
from tallyhouse.schema import (
    AMOUNT_COLUMNS,
    EXPORT_COLUMNS,
    EXPORT_TYPES,
    STAR_TABLES,
    TIMESTAMP_COLUMNS,
)
from tallyhouse.sources.dataset import Dataset

GRAIN_COLUMNS = ("substring", "client_name", "birth_date", "registration_date")

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def compute_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``n_rows`` and ``n_columns`` for each table. ``tables`` maps table names to DataFrames."""
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            lit(len(df.columns)).alias("n_columns"),
        )
        for name, df in tables.items()
    )


def profile_column_quality(export: DataFrame) -> DataFrame:
    """Return each column's target type and its valid, missing and unparseable value counts, in a single pass."""
    counts = export.agg(
        count("*").alias("n_rows"),
        *(
            count_if(has_value(name)).alias(f"present_{name}")
            for name in EXPORT_COLUMNS
        ),
        *(count(typed_value(name)).alias(f"usable_{name}") for name in EXPORT_COLUMNS),
    )
    return counts.select(
        explode_records(
            {
                "position": position,
                "column_name": name,
                "data_type": data_type,
                "n_non_null": col(f"usable_{name}"),
                "n_missing": col("n_rows") - col(f"present_{name}"),
                "n_unreadable": col(f"present_{name}") - col(f"usable_{name}"),
            }
            for position, (name, data_type) in enumerate(EXPORT_TYPES.items(), start=1)
        )
    )


def get_distinct_values(export: DataFrame) -> DataFrame:
    """Return each column's distinct raw values with their ``first_pos``. Missing values collapse to a single null."""
    return (
        _unpivot_columns(export, EXPORT_COLUMNS)
        .groupBy("column_name", "value")
        .agg(F.min("src_pos").alias("first_pos"))
    )


def count_distinct_values(export: DataFrame) -> DataFrame:
    """Return the exact number of distinct raw values in each column, excluding missing values."""
    distinct_counts = (
        get_distinct_values(export)
        .groupBy("column_name")
        .agg(count("value").alias("n_distinct"))
    )
    all_columns = single_row_df(export.sparkSession).select(
        explode(lit(EXPORT_COLUMNS)).alias("column_name")
    )
    return all_columns.join(distinct_counts, "column_name", "left").fillna(
        0, ["n_distinct"]
    )


def estimate_distinct_counts(export: DataFrame) -> DataFrame:
    """Approximate ``count_distinct_values`` with HyperLogLog sketches to avoid shuffling the values.

    ``n_present`` is an exact count.
    """
    hashes = export.select(
        *(when(has_value(name), xxhash64(name)).alias(name) for name in EXPORT_COLUMNS)
    )
    partial_sketches = _group_for_sketch_merge(hashes).agg(
        *(count(name).alias(f"n_{name}") for name in EXPORT_COLUMNS),
        *(
            hll_sketch_agg(name, _HLL_LG_CONFIG_K).alias(name)
            for name in EXPORT_COLUMNS
        ),
    )
    sketches = partial_sketches.select(
        explode_records(
            {"column_name": name, "n": col(f"n_{name}"), "sketch": col(name)}
            for name in EXPORT_COLUMNS
        )
    )
    return sketches.groupBy("column_name").agg(
        F.sum("n").alias("n_present"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
    )


def find_frequent_values(export: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find each column's values with a relative frequency of at least ``min_support``, using frequent-item sketches.

    There are no false negatives, and no value below half the threshold is returned. The error in ``approx_count``
    is less than ``min_support / 4`` of the row count.
    """
    max_items_tracked = int(20 / min_support)
    top_k = int(2 / min_support)
    partial_sketches = _group_for_sketch_merge(export).agg(
        count("src_pos").alias("n"),
        *(
            expr(f"approx_top_k_accumulate(`{name}`, {max_items_tracked})").alias(name)
            for name in EXPORT_COLUMNS
        ),
    )
    top_items = (
        partial_sketches.unpivot("n", EXPORT_COLUMNS, "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        )
        .selectExpr(
            "column_name", "n_rows", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
    )
    is_frequent = col("count") >= col("n_rows") * min_support * 0.75
    return top_items.filter(
        is_frequent & null_if_missing(col("item")).isNotNull()
    ).select(
        "column_name", col("item").alias("value"), col("count").alias("approx_count")
    )


def count_events_by_key(
    export: DataFrame, keys: Sequence[str] = GRAIN_COLUMNS
) -> DataFrame:
    """Return ``n_events`` per combination of raw key values, excluding rows with a missing key value."""
    for key in keys:
        export = export.filter(has_value(key))
    return export.groupBy(*keys).agg(count("*").alias("n_events"))


def profile_value_formats(export: DataFrame) -> DataFrame:
    """Return the format patterns of date and amount columns, each with its ``n_rows`` and first ``example``.

    Examples are joined back by position, because aggregating strings would force a sort-based aggregation.
    """
    columns = [*TIMESTAMP_COLUMNS, *AMOUNT_COLUMNS]
    patterns = stage(
        _unpivot_columns(export, columns)
        .filter("value IS NOT NULL")
        .groupBy("column_name", format_pattern(col("value")).alias("pattern"))
        .agg(count("*").alias("n_rows"), F.min("src_pos").alias("src_pos"))
    )
    example = coalesce(
        *(when(col("column_name") == name, col(name)) for name in columns)
    )
    return export.join(patterns, "src_pos").select(
        "column_name", "pattern", "n_rows", example.alias("example")
    )


def get_client_events(export: DataFrame, client_name: str) -> DataFrame:
    """Return the raw dates and amounts for an exact client name. The filter is pushed down to the file scan."""
    return export.filter(col("client_name") == client_name).select(
        "src_pos",
        "registration_date",
        "balance_event_date",
        "available_balance",
        "available_balance_delta",
    )


def preview_export(
    export: DataFrame, n_rows: int = 20, sort_by: str = "client_name"
) -> DataFrame:
    """Return the export's first ``n_rows`` rows, with ``head_position`` and ``sorted_position`` within that subset."""
    head = export.orderBy("src_pos").limit(n_rows)
    return head.select(
        "src_pos",
        row_number().over(Window.orderBy("src_pos")).alias("head_position"),
        row_number()
        .over(Window.orderBy(asc_nulls_last(sort_by), "src_pos"))
        .alias("sorted_position"),
        *(name for name in export.columns if name != "src_pos"),
    )


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Return all rows for a random fraction of the non-null keys.

    Keys are selected by a seeded hash, so the sample is independent of row order.
    """
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(1 << 53)
    return df.filter(col(key).isNotNull() & (uniform_hash < fraction))


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the five stored warehouse tables."""
    dataset = Dataset(spark, data_dir)
    return compute_table_shapes(
        {spec.name: dataset.table(spec) for spec in STAR_TABLES}
    )


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each export column's target type and how many of its values are valid, missing or unparseable."""
    return profile_column_quality(Dataset(spark, data_dir).export)


def profile_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of every column in the raw export."""
    return count_distinct_values(Dataset(spark, data_dir).export)


def profile_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of every raw export column, with the position of their first occurrence."""
    return get_distinct_values(Dataset(spark, data_dir).export)


def profile_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the export's grain by counting events per raw account, name, birth date and registration date."""
    return count_events_by_key(Dataset(spark, data_dir).export_scan)


def profile_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date and amount formats used in the export, with their frequencies."""
    return profile_value_formats(Dataset(spark, data_dir).export)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every export column, as a low-cost profile of a large export."""
    return estimate_distinct_counts(Dataset(spark, data_dir).export_scan)


def approx_frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the most frequent values in every export column, such as high-volume accounts and placeholders."""
    return find_frequent_values(Dataset(spark, data_dir).export_scan, share)


def client_lookup(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Look up one client's raw events in the export for a spot check."""
    return get_client_events(Dataset(spark, data_dir).export_scan, name)


def preview_rows(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Preview the first rows of the export in source order, then rank that subset by client name."""
    preview_columns = [
        "src_pos",
        "substring",
        "client_name",
        "balance_event_date",
        "available_balance_delta",
    ]
    return preview_export(
        Dataset(spark, data_dir).export_scan.select(*preview_columns), rows
    )


def spot_check_sample(
    spark: SparkSession, data_dir: str, rate: float = 0.1, seed: int = 1
) -> DataFrame:
    """Draw a reproducible random sample of clients with all of their facts."""
    return sample_by_key(Dataset(spark, data_dir).facts, "client_id", rate, seed)


def _unpivot_columns(export: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per ``src_pos`` and ``column_name``, with the raw ``value`` or null if it is missing."""
    unpivoted = export.unpivot("src_pos", list(columns), "column_name", "value")
    return unpivoted.withColumn("value", null_if_missing(col("value")))


def _group_for_sketch_merge(export: DataFrame) -> GroupedData:
    """Group rows by task for partial sketch aggregation.

    An all-null row is appended so that an empty export still yields a group. It does not affect any counts.
    """
    return group_by_task(
        export.unionByName(single_row_df(export.sparkSession), allowMissingColumns=True)
    )
