"""Sort a corpus into shards of equal byte size using histogram sort (Kalé and Krishnan, 1993).

Spark's range partitioning balances sampled row counts, which skews partition sizes when documents vary in size by
orders of magnitude. Here each pass counts the exact bytes between *probes* (candidate key boundaries). If no probe
is close enough to a target split, new probes are spaced between the minimum and maximum key of the bucket that
contains it. These passes read only keys and sizes; the documents are shuffled once, at the end.

Each shard is split into *parts* in the same way, so the shuffle has enough tasks for the cluster and the data volume
even when there are few shards. The exact row counts give each part its starting slot.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    floor,
    get,
    lit,
    lpad,
    octet_length,
    replace,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, IntegralType, StringType

from tallyhouse.llm.rows import PassthroughColumns, column
from tallyhouse.operators.shaping import literal_array, evaluate_once
from tallyhouse.operators.staging import scratch_scope, stage
from tallyhouse.session import get_fixed_partition_count

ROW_OVERHEAD = 16
TOLERANCE = 0.01
PART_BYTES = 2**30
_PART_TOLERANCE = 0.2
_PROBES_PER_SPLIT = 32
_PROBES_PER_PASS = 2**16
# Keys are uppercase hex, so these sentinels sort before and after every key.
_FIRST, _LAST = "", "G"


class Splitter(NamedTuple):
    """A key boundary, with the exact byte and row counts below it."""

    key: str
    size: int
    rows: int


class _KeyRange(NamedTuple):
    """A histogram bucket covering the rows from one probe up to the next."""

    probe: str
    smallest: str
    largest: str
    size: int
    rows: int


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    order_by: Sequence[Column | str] | None = None,
    tolerance: float = TOLERANCE,
    *,
    part_bytes: int = PART_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard``, and ``slot`` (contiguous zero-based position in the shard).

    A row's size is the UTF-8 byte length of its text plus 16. Shards and slots follow ``order_by``: integer, string or
    binary columns, ascending with nulls first. Ties are broken by the id hash, or the text hash if there is no id
    column, so that even a hot key can be split. The default order is text hash, then id hash, which mixes the corpus
    and keeps identical texts in one shard unless balancing requires splitting them.

    Each boundary is within ``tolerance`` times the mean shard size of its target, or as close as whole rows allow,
    and each task sorts at most about ``part_bytes``. Rows that also tie on the hash, such as duplicates, get adjacent
    slots in the same shard. Null text is sized as empty text. A text larger than a shard is not split and may leave
    other shards empty. Existing columns with the output names are replaced. Empty input gives empty output.
    """
    if n_shards < 1 or part_bytes < 1 or tolerance < 0:
        raise ValueError(
            "shards and part_bytes must be positive, and the tolerance cannot be negative"
        )
    tiebreaker = column(id_col if not order_by or id_col in docs.columns else text_col)
    key = _sort_key(
        docs, [*(order_by or [xxhash64(column(text_col))]), xxhash64(tiebreaker)]
    ).alias("key")
    size = (
        coalesce(octet_length(column(text_col)), lit(0)).cast("long") + ROW_OVERHEAD
    ).alias("size")
    with scratch_scope():
        keys = stage(docs.select(key, size))
        total_bytes = keys.agg(F.sum("size")).first()[0] or 0
        n_parts = math.ceil(
            max(get_fixed_partition_count(docs.sparkSession), total_bytes / part_bytes)
            / n_shards
        )
        splitters = find_splitters(keys, n_shards, n_parts, tolerance)
    slot_offsets = [
        splitter.rows - splitters[part - part % n_parts].rows
        for part, splitter in enumerate(splitters)
    ]

    passthrough = PassthroughColumns(docs)
    part = _find_probe_index([splitter.key for splitter in splitters], F.col("key"))
    keyed_df = docs.select(*passthrough.hidden(), key, size).withColumn("part", part)
    row_index = row_number().over(Window.partitionBy("part").orderBy("key")) - 1
    sharded_df = keyed_df.repartitionById(len(splitters), "part").withColumns(
        {
            "shard": floor(F.col("part") / n_parts).cast("int"),
            "slot": literal_array(slot_offsets, "long")[F.col("part")] + row_index,
        }
    )
    return passthrough.restored(sharded_df, "size", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new Parquet directory, partitioned by shard with one sorted file per part."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    keys: DataFrame, n_shards: int, n_parts: int = 1, tolerance: float = TOLERANCE
) -> list[Splitter]:
    """Find the lower boundary of each of the ``n_parts`` parts of every shard.

    ``keys`` must have a hex ``key`` and a positive ``size`` for every row.

    Each pass collects one row per probe, regardless of table size. It at least halves the key range of every bucket
    it refines, so the search terminates. Uniformly distributed keys need two or three passes.
    """
    n_ranges = n_shards * n_parts
    buckets = _compute_histogram(keys, {_FIRST: True})
    total_bytes = sum(bucket.size for bucket in buckets)
    targets = [total_bytes * i / n_ranges for i in range(n_ranges)]
    max_errors = [
        total_bytes
        * (_PART_TOLERANCE / n_ranges if i % n_parts else tolerance / n_shards)
        for i in range(n_ranges)
    ]
    while True:
        byte_offsets = list(accumulate((bucket.size for bucket in buckets), initial=0))
        bucket_indices = [bisect_right(byte_offsets, target) - 1 for target in targets]
        boundaries = [
            i
            + (
                i < len(buckets)
                and byte_offsets[i + 1] - target < target - byte_offsets[i]
            )
            for i, target in zip(bucket_indices, targets)
        ]
        unresolved = Counter(
            i
            for i, boundary, target, max_error in zip(
                bucket_indices, boundaries, targets, max_errors
            )
            if abs(byte_offsets[boundary] - target) > max_error
            and buckets[i].smallest != buckets[i].largest
        )
        if not unresolved:
            break
        buckets = _refine_ranges(keys, buckets, unresolved)
    probes = [*(bucket.probe for bucket in buckets), _LAST]
    row_offsets = list(accumulate((bucket.rows for bucket in buckets), initial=0))
    return [
        Splitter(probes[boundary], byte_offsets[boundary], row_offsets[boundary])
        for boundary in boundaries
    ]


def _refine_ranges(
    keys: DataFrame, buckets: list[_KeyRange], unresolved: Counter
) -> list[_KeyRange]:
    """Subdivide each bucket that contains unresolved splits."""
    probes_per_split = max(
        2, min(_PROBES_PER_SPLIT, _PROBES_PER_PASS // unresolved.total())
    )
    is_active = {_FIRST: False} | {
        buckets[i + 1].probe: False for i in unresolved if i + 1 < len(buckets)
    }
    for i, n_splits in unresolved.items():
        is_active |= dict.fromkeys(
            [
                buckets[i].probe,
                *_generate_probes(buckets[i], n_splits * probes_per_split),
            ],
            True,
        )
    return sorted(
        [bucket for i, bucket in enumerate(buckets) if i not in unresolved]
        + _compute_histogram(keys, is_active)
    )


def _generate_probes(bucket: _KeyRange, count: int) -> list[str]:
    """Generate evenly spaced keys in the bucket's ``(smallest, largest]`` range, treating keys as hex fractions."""
    n_digits = max(len(bucket.smallest), len(bucket.largest))
    low, high = (
        int(key.ljust(n_digits, "0"), 16) for key in (bucket.smallest, bucket.largest)
    )
    return [
        f"{high - (high - low) * step // (count + 1):0{n_digits}X}".rstrip("0")
        for step in range(1, count + 1)
    ]


def _compute_histogram(keys: DataFrame, is_active: dict[str, bool]) -> list[_KeyRange]:
    """Compute statistics for the non-empty buckets that start at an active probe."""
    probes = sorted(is_active)
    histogram_df = (
        keys.select(
            "key",
            "size",
            evaluate_once(_find_probe_index(probes, F.col("key")).alias("cell")),
        )
        .filter(literal_array(map(is_active.get, probes), "boolean")[F.col("cell")])
        .groupBy("cell")
        .agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"))
    )
    return [
        _KeyRange(probes[index], *stats) for index, *stats in histogram_df.collect()
    ]


def _find_probe_index(probes: Sequence[str], key: Column) -> Column:
    """Binary search the sorted probes for the index of the last one <= ``key``, or 0 if there is none."""
    probe_array = literal_array(probes, "string")
    strides = array(
        *(lit(1 << power) for power in reversed(range(len(probes).bit_length())))
    )
    return aggregate(
        strides,
        lit(0),
        lambda i, stride: when(
            get(probe_array, i + stride) <= key, i + stride
        ).otherwise(i),
    )


def _sort_key(docs: DataFrame, order_by: Sequence[Column | str]) -> Column:
    """Encode the sort columns as an order-preserving, prefix-free hex string."""
    sort_cols = [column(col) if isinstance(col, str) else col for col in order_by]
    encoded_cols = []
    for col, field in zip(sort_cols, docs.select(*sort_cols).schema):
        if isinstance(field.dataType, IntegralType):
            encoded = lpad(F.hex(col.cast("long").bitwiseXOR(lit(-(2**63)))), 16, "0")
        elif isinstance(field.dataType, (StringType, BinaryType)):
            escaped = replace(col.cast("string"), lit("\0"), lit("\0\1"))
            encoded = concat(F.hex(escaped), lit("0000"))
        else:
            raise TypeError(
                f"shards cannot be ordered by {field.simpleString()}; convert it to an integer or string"
            )
        encoded_cols.append(coalesce(concat(lit("1"), encoded), lit("0")))
    return concat(*encoded_cols)
