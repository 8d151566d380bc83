"""Helpers for reshaping DataFrames and controlling query plans."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    array,
    from_json,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from tallyhouse.filesystem import count_files
from tallyhouse.session import get_fixed_partition_count

_SKETCH_MERGE_TASKS = 512


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Build a generator for ``select`` that explodes each input row into one row per record of columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def evaluate_once(*named_cols: Column) -> Column:
    """Wrap columns in a generator for ``select`` so that downstream filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the column's full expression into the predicate. It cannot
    do that through a generator. This generator emits exactly one row per input row.
    """
    return inline(array(struct(*named_cols)))


def ensure_parallelism(scan: DataFrame, *id_cols: str) -> DataFrame:
    """Repartition a Parquet scan before expensive per-row work, but only if it would leave most cores idle.

    This happens when there are few files with few row groups. The check reads only file footers, not column data.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if (
        count_files(scan) >= cores
        or 2 * scan.select(spark_partition_id()).distinct().count() >= cores
    ):
        return scan
    return scan.repartition(cores, *id_cols)


def repartition_for_fanout(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition across the whole cluster before a step that multiplies the row count.

    Adaptive query execution sizes tasks by their input and would otherwise coalesce the rows into too few partitions.
    """
    return df.repartition(get_fixed_partition_count(df.sparkSession), *partition_cols)


def group_by_task(df: DataFrame, *keys: Column | str) -> GroupedData:
    """Group by ``keys`` within buckets of partitions, as the first stage of a two-stage sketch merge.

    With a single stage, one task would have to merge the sketches from all other tasks.
    """
    return df.withColumn("_merger", spark_partition_id() % _SKETCH_MERGE_TASKS).groupBy(
        "_merger", *keys
    )


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return one row with no columns, for selecting literals. Unlike ``createDataFrame``, it needs no Python worker."""
    return spark.range(1, numPartitions=1).drop("id")


def literal_array(values: Iterable[Any], element_type: str) -> Column:
    """Build a constant array from a single literal, which keeps query planning cheap regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def literal_table(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame of constants. Unlike ``createDataFrame``, reading it needs no Python worker."""
    return single_row_df(spark).select(
        inline(literal_array(records, f"struct<{schema}>"))
    )
