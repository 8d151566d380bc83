"""Database-style integrity constraints, implemented as queries that return violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    bool_or,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    shiftright,
    when,
)

from tallyhouse.functions.text import exceeds_length
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.shaping import explode_records, union_all
from tallyhouse.schema import TableSpec


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return each null or duplicate ``key_value`` with its row count, ``n_rows``."""
    counts = df.groupBy(col(key).alias("key_value")).agg(F.count("*").alias("n_rows"))
    return counts.filter("n_rows > 1 OR key_value IS NULL")


def mark_orphans(
    child_df: DataFrame, parents: Mapping[str, DataFrame], output_col: str
) -> DataFrame:
    """Add ``output_col``, an array naming each row's non-null foreign keys that have no matching parent.

    ``parents`` maps each key column to the parent table in which it is unique.
    """
    joined = child_df
    for key, parent_df in parents.items():
        joined = lookup_join(
            joined, parent_df.select(key, lit(True).alias(f"_has_{key}")), [key]
        )
    orphan_keys = [
        when(col(key).isNotNull() & col(f"_has_{key}").isNull(), key) for key in parents
    ]
    return joined.select(
        *child_df.columns, array_compact(array(*orphan_keys)).alias(output_col)
    )


def count_violations(
    tables: Mapping[TableSpec, DataFrame], unique_cols: Mapping[TableSpec, str]
) -> dict[str, int]:
    """Return the number of offending values for each violated constraint. Tables must have integer IDs.

    Checks primary keys, foreign keys, text lengths, and one unique text column per table in ``unique_cols``. Each row
    is exploded into one record per check and all records are aggregated together, so valid tables are scanned only
    once. That aggregation packs 64 consecutive IDs into one bitmap. Per-value counts are computed only if it finds a
    violation.
    """
    counters: list[tuple[str, str]] = []

    def explode_checks(spec: TableSpec) -> Column:
        length_checks = (
            exceeds_length(col(name), limit) for name, limit in spec.text_limits.items()
        )
        is_too_long = reduce(or_, length_checks, lit(False))
        table_checks = [
            ("is_key", spec.id_column, lit(True)),
            ("is_overlong", spec.id_column, is_too_long),
        ]
        table_checks += [
            (parent.id_column, parent.id_column, isnotnull(parent.id_column))
            for parent in spec.parents
        ]
        table_checks += (
            [("is_unique", unique_cols[spec], lit(True))] if spec in unique_cols else []
        )
        records = []
        for check_type, name, condition in table_checks:
            value = {
                "number": None,
                "text": None,
                "text" if check_type == "is_unique" else "number": col(name),
            }
            records.append(
                {"column": name, **value, "counter": when(condition, len(counters))}
            )
            counters.append((spec.name, check_type))
        return explode_records(records)

    def get_count_col(spec: TableSpec, check_type: str) -> Column:
        return col(f"{spec.name}_{check_type}")

    checks_df = union_all(
        [df.select(explode_checks(spec)) for spec, df in tables.items()]
    ).dropna(subset="counter")
    if _all_constraints_hold(checks_df, [check_type for _, check_type in counters]):
        return {}
    value_counts = checks_df.groupBy("column", "number", "text").agg(
        *(
            count_if(col("counter") == index).alias("_".join(counter))
            for index, counter in enumerate(counters)
        )
    )
    checks = {
        f"{spec.name}: repeated {name}": get_count_col(spec, "is_unique") > 1
        for spec, name in unique_cols.items()
    }
    for spec in tables:
        max_allowed = isnotnull("number").cast("int")
        checks[f"{spec.name}: null or repeated {spec.id_column}"] = (
            get_count_col(spec, "is_key") > max_allowed
        )
        checks[f"{spec.name}: text too long"] = get_count_col(spec, "is_overlong") > 0
        for parent in spec.parents:
            is_orphan = (get_count_col(spec, parent.id_column) > 0) & (
                get_count_col(parent, "is_key") == 0
            )
            checks[f"{spec.name}: unknown {parent.id_column}"] = is_orphan
    counts = value_counts.agg(*map(count_if, checks.values())).first()
    return {check: count for check, count in zip(checks, counts) if count}


def _all_constraints_hold(checks_df: DataFrame, check_types: Sequence[str]) -> bool:
    """Return whether ``checks_df`` has no violations. Its ``counter`` column is an index into ``check_types``."""

    def has_check_type(*types: str) -> Column:
        return col("counter").isin(
            [
                index
                for index, check_type in enumerate(check_types)
                if check_type in types
            ]
        )

    is_primary_key = has_check_type("is_key")
    is_foreign_key = ~has_check_type("is_key", "is_overlong", "is_unique")
    bit = expr("coalesce(shiftleft(1L, int(number & 63)), 0L)")
    pk_bitmap, fk_bitmap = (
        bit_or(when(condition, bit).otherwise(0))
        for condition in (is_primary_key, is_foreign_key)
    )
    # A null or duplicate key increases the count without setting a new bit.
    has_violation = (count_if(is_primary_key) > bit_count(pk_bitmap)) | (
        fk_bitmap.bitwiseOR(pk_bitmap) != pk_bitmap
    )
    has_violation |= bool_or(has_check_type("is_overlong")) | (
        count_if(has_check_type("is_unique")) > 1
    )
    buckets = checks_df.groupBy("column", shiftright("number", 6), "text").agg(
        has_violation.alias("is_broken")
    )
    return not buckets.filter("is_broken").count()
