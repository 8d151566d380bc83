"""Tests for scalability on a cluster, based on Spark's executed plans and stage metrics."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when, xxhash64

from tallyhouse import session
from tallyhouse.catalog import named_jobs, build_sql_query
from tallyhouse.operators.constraints import count_violations
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.load import derived, star
from tallyhouse.plans.reports.balances import aggregate_daily_changes
from tallyhouse.plans.reports.statements import build_statement_lines
from tallyhouse.schema import DATES, FACTS, TableSpec
from tallyhouse.sources.dataset import Dataset, account_events, timed_facts
from tests.helpers import (
    assert_matches_sql,
    collect_multiset,
    make_df,
    count_shuffled_rows,
    settings,
)

# Simulate cluster-scale data: no dimension is small enough to broadcast, and a hot key's partition counts as skewed.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def executed_plan(df):
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.fixture
def skewed_facts(spark):
    """Return facts in which half the rows share the same date, account and client keys."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    amount = (xxhash64("id") % 10**9).cast("decimal(18,2)")
    columns = dict.fromkeys(["dim_date_id", "dim_account_id", "client_id"], key)
    columns |= dict.fromkeys(["available_balance_delta", "available_balance"], amount)
    return (
        spark.range(60_000, numPartitions=8)
        .withColumns(columns)
        .withColumnRenamed("id", "transaction_id")
    )


def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(
    spark, skewed_facts
):
    with settings(spark, LARGE_TABLE_CONF):
        first_ids_df = skewed_facts.groupBy("client_id").agg(
            F.min("transaction_id").alias("first")
        )
        id_spans_df = (
            lookup_join(skewed_facts, first_ids_df, ["client_id"])
            .groupBy("client_id")
            .agg(F.max(col("transaction_id") - col("first")))
        )
        assert "skew=true" in executed_plan(id_spans_df)


def test_statement_lines_for_skewed_account_are_spread_across_partitions(
    spark, skewed_facts
):
    tied_events_df = skewed_facts.withColumn(
        "event_date", lit("2024-01-01").cast("timestamp_ntz")
    )
    with settings(spark, LARGE_TABLE_CONF):
        lines_df = build_statement_lines(tied_events_df)
        partition_stats = (
            lines_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("event_no"))
            .collect()
        )
    assert max(stats[2] for stats in partition_stats) == 30_000
    assert max(stats[1] for stats in partition_stats) < 2 * 60_000 / 32


def test_materialized_timed_facts_avoid_join_unless_stale(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    warehouse = dataset.working_copy([FACTS, DATES])
    new_facts_df = dataset.staged_facts.withColumnRenamed("load_pos", "transaction_id")

    def needs_join():
        timed_facts_df = Dataset(spark, warehouse.path).timed_facts
        assert collect_multiset(timed_facts_df) == collect_multiset(
            timed_facts(warehouse.read(FACTS), dataset.dates)
        )
        return "Join" in executed_plan(timed_facts_df)

    derived.store_timed_facts(warehouse)
    assert not needs_join()
    for write_facts in (warehouse.table(FACTS).append, warehouse.table(FACTS).replace):
        write_facts(new_facts_df)
        assert needs_join()
        derived.refresh_derived_tables(warehouse)
        assert not needs_join()


def test_filters_on_typed_ledger_do_not_reparse_timestamps(spark, typical_dir):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = executed_plan(named_jobs()["duplicate_events"](spark, typical_dir))
    assert plan.count("as timestamp_ntz") == 3
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_shuffle_partitions_scale_with_input_size_unless_configured(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "input").write_bytes(bytes(5000))
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 10)
    new_session = spark.newSession()
    session.tune_shuffle_partitions(new_session, str(tmp_path))
    assert session.get_shuffle_partition_count(new_session) == 8
    new_session.conf.unset("spark.sql.shuffle.partitions")
    session.tune_shuffle_partitions(
        new_session, str(tmp_path), str(tmp_path / "not written yet")
    )
    assert session.get_shuffle_partition_count(new_session) == 500


def test_tiled_join_for_high_fanout_accounts_matches_sql(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(star, "_FACTS_PER_TILE", 200)
    facts_df = star.fact_transactions(spark, awkward_dir)
    assert_matches_sql(
        facts_df.toArrow(), build_sql_query("fact_transactions"), awkward_dir
    )


OWNERS = TableSpec("owners", {"owner_id": "bigint", "name": "varchar(3)"})
ITEMS = TableSpec("items", {"item_id": "bigint", "owner_id": "bigint"}, (OWNERS,))


def test_valid_keys_are_checked_without_full_shuffle(spark):
    items_df = spark.range(64_000).selectExpr("id AS item_id", "1L AS owner_id")

    def assert_no_violations():
        assert (
            count_violations(
                {OWNERS: make_df(spark, OWNERS.ddl, [(1, "a")]), ITEMS: items_df},
                {OWNERS: "name"},
            )
            == {}
        )

    assert count_shuffled_rows(spark, assert_no_violations) < 2000


@pytest.mark.parametrize(
    ("spec", "row", "expected"),
    [
        (ITEMS, (63, 0), "items: null or repeated item_id"),
        (ITEMS, (None, 0), "items: null or repeated item_id"),
        (ITEMS, (5, 1), "items: unknown owner_id"),
        (ITEMS, (5, 64), "items: unknown owner_id"),
        (OWNERS, (5, "a"), "owners: repeated name"),
        (OWNERS, (5, None), "owners: repeated name"),
        (OWNERS, (5, "long"), "owners: text too long"),
    ],
)
def test_single_violation_is_detected_among_valid_rows(spark, spec, row, expected):
    rows_by_table = {
        OWNERS: [(0, "a"), (-1, None)],
        ITEMS: [(0, None), (63, 0), (64, -1)],
    }
    rows_by_table[spec].append(row)
    tables = {
        table: make_df(spark, table.ddl, rows) for table, rows in rows_by_table.items()
    }
    assert count_violations(tables, {OWNERS: "name"}) == {expected: 1}
