"""Tests for histogram-sort sharding, checked against the best shard boundaries achievable with a full sort."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, groupby
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import assign_shards, write_shards
from tests.helpers import collect_multiset, make_df, collect_tuples
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)


def assert_balanced_and_gapless(rows, n_shards, tolerance=0.01):
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    for shard, shard_rows in groupby(rows, lambda row: row.shard):
        slots = [row.slot for row in shard_rows]
        assert 0 <= shard < n_shards and slots == list(range(len(slots)))
    row_boundaries = list(accumulate((row["size"] for row in rows), initial=0))
    for shard in range(n_shards):
        target_offset = row_boundaries[-1] * shard / n_shards
        min_error = min(abs(boundary - target_offset) for boundary in row_boundaries)
        actual_offset = sum(row["size"] for row in rows if row.shard < shard)
        assert abs(actual_offset - target_offset) <= max(
            min_error, tolerance * row_boundaries[-1] / n_shards
        )
    return rows


def test_every_document_is_assigned_a_shard_and_slot(spark, typical_dir):
    rows = assert_balanced_and_gapless(
        queries.shard_slots(spark, typical_dir).collect(), 40
    )
    docs = pq.read_table(f"{typical_dir}/documents.parquet").to_pylist()
    texts = {doc["doc_id"]: doc["text"].encode() for doc in docs}
    assert sorted(
        (row.doc_id, row["size"], row.text_crc32, row.law, row.grown_shard)
        for row in rows
    ) == sorted(
        (doc_id, len(text) + 16, crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    )


def test_hot_key_is_split_across_shards_and_small_groups_are_colocated(spark):
    texts = [
        generate_text("dominant" if doc_id % 3 == 0 else doc_id // 6, 10)
        for doc_id in range(9000)
    ]
    rows = assert_balanced_and_gapless(
        assign_shards(documents(spark, enumerate(texts)), 12).collect(), 12
    )
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert len(shards_by_text.pop(texts[0])) >= 4
    assert {len(shards) for shards in shards_by_text.values()} == {1}


def test_skewed_source_is_split_into_balanced_shards_and_bounded_partitions(spark):
    rows = [
        (i, generate_text(i, 10), "en", "dominant" if i % 2 else f"source {i % 50}")
        for i in range(3000)
    ]
    sharded_df = assign_shards(documents(spark, rows), 6, ["source"], part_bytes=8000)
    result = assert_balanced_and_gapless(
        sharded_df.withColumn("task", spark_partition_id()).collect(), 6
    )
    assert [row.source for row in result] == sorted(row[3] for row in rows)
    bytes_per_task = Counter()
    for row in result:
        bytes_per_task[row.task] += row["size"]
    assert max(bytes_per_task.values()) < 1.5 * 8000


def test_skewed_keys_are_sorted_and_split_at_optimal_row_boundaries(spark):
    rng = random.Random(1)
    names = [
        None,
        "",
        "a",
        "a\0",
        "a\0\0",
        "a\1",
        "ab",
        "é",
        "\N{GRINNING FACE}",
        *("p" * 50 + suffix for suffix in "0123"),
    ]
    numbers = {
        None,
        -(2**63),
        2**63 - 1,
        *(rng.choice([-1, 1]) * int(2 ** rng.uniform(0, 62)) for _ in range(60)),
    }
    rows = [
        (name, number, "x" * int(rng.paretovariate(1)))
        for name in names
        for number in numbers
    ]
    docs = make_df(
        spark, "name string, number bigint, text string", rng.sample(rows, len(rows))
    )
    result = assert_balanced_and_gapless(
        assign_shards(docs, 3, ["name", "number"], 0).collect(), 3, 0
    )
    expected = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row[:2]]
    )
    assert [row[:3] for row in result] == expected


def test_handles_edge_case_texts_duplicate_rows_and_colliding_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, None, None, None),
        *[(77, "repeated")] * 5,
    ]
    result = assign_shards(
        with_colliding_columns(documents(spark, rows), "size", "shard"), 40
    ).collect()
    assert Counter(
        row[:2] for row in assert_balanced_and_gapless(result, 40)
    ) == Counter(row[:2] for row in rows)
    assert {row["size"] for row in result if not row.text} == {16}
    assert len({row.shard for row in result if row.doc_id == 77}) == 1
    assert_colliding_columns_preserved(result)


def test_documents_are_shuffled_once_and_written_partitioned_by_shard(spark, tmp_path):
    sharded_df = assign_shards(
        documents(
            spark, ((doc_id, generate_text(doc_id, 20)) for doc_id in range(400))
        ),
        2,
    )
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == collect_multiset(sharded_df)
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(len(slots)))


def test_empty_input(spark):
    assert collect_tuples(assign_shards(documents(spark, []), 40)) == []


def test_rejects_unsupported_sort_key_type(spark):
    with pytest.raises(TypeError, match="score:double"):
        assign_shards(make_df(spark, "score double, text string", []), 4, ["score"])
