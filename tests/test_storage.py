"""Tests for table storage and staging of intermediate results."""

import random
from datetime import date, timedelta
from glob import glob
from pathlib import Path
from unittest import mock

import pyarrow.dataset as ds
import pytest

from tallyhouse.catalog import named_jobs
from tallyhouse.errors import (
    MissingTableError,
    TallyhouseError,
    TargetExistsError,
    IncompleteBuildError,
)
from tallyhouse.filesystem import TempFolder
from tallyhouse.operators import staging
from tallyhouse.schema import FACTS, STAR_TABLES
from tallyhouse.sources import tables
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import Table, fingerprint
from tallyhouse.sources.warehouse import Warehouse
from tests.helpers import collect_multiset, make_df, stopping_at, collect_tuples


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "key bigint, value string", rows)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "pairs"), key=["key"])


def test_named_batch_append_is_idempotent_and_matches_columns_by_name(table, pairs):
    table.append(pairs((1, "a")), "first")
    for _ in range(2):
        table.append(
            pairs((2, "b")).selectExpr("value", "CAST(key AS int) AS key"), "second"
        )
    assert sorted(collect_tuples(table.read())) == [(1, "a"), (2, "b")]
    assert collect_tuples(table.read_batches("second")) == [(2, "b")]
    with pytest.raises(ValueError, match="columns"):
        table.append(pairs().drop("value"))
    with pytest.raises(ValueError, match="batch name"):
        table.append(pairs(), "../elsewhere")


def test_reserved_column_name_is_rejected(table, pairs):
    with pytest.raises(ValueError, match="named Commit"):
        table.replace(pairs((1, "a")).withColumnRenamed("value", "Commit"))
    assert not table.exists()


def test_upsert_replaces_all_existing_rows_with_matching_keys(spark, table, pairs):
    table.replace(pairs((1, "a"), (1, "b"), (2, "c"), (None, "d")))
    table.upsert(pairs((1, "e"), (3, "f")))
    table.upsert(pairs((3, "g"), (3, "h"), (None, "i")))
    table.append(pairs((1, "j")))
    assert collect_multiset(table.read()) == collect_multiset(
        pairs((1, "e"), (1, "j"), (2, "c"), (3, "g"), (3, "h"), (None, "i"))
    )
    with pytest.raises(ValueError, match="key"):
        Table(spark, table.path).read()


def test_upsert_with_date_key_replaces_only_matching_days(spark, tmp_path):
    table, rng, expected = (
        Table(spark, str(tmp_path), key=["account", "day"]),
        random.Random(4),
        {},
    )
    days = [
        None,
        *(date(1970, 1, 1) + timedelta(offset) for offset in range(-130, 130)),
    ]
    keys = [(account, day) for account in (None, 1, 2) for day in days]
    for version in range(4):
        updates = dict.fromkeys([*rng.sample(keys, 300), (None, None)], version)
        table.upsert(
            make_df(
                spark,
                "account bigint, day date, bits int",
                [(*key, version) for key in updates],
            )
        )
        expected |= updates
    assert collect_multiset(table.read()) == {
        (*key, version): 1 for key, version in expected.items()
    }


def test_pending_upserts_are_compacted_and_remain_idempotent(table, pairs, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    for batch_id in range(4):
        table.upsert(pairs((batch_id % 3, f"v{batch_id}")), f"batch-{batch_id}")
    assert len(table.obsolete_files()) == 2
    for obsolete_file in [
        file for pattern in table.obsolete_files() for file in glob(pattern)
    ]:
        Path(obsolete_file).unlink()

    reopened = Table(table.spark, table.path, table.key)
    reopened.upsert(pairs((0, "v0")), "batch-0")
    assert sorted(collect_tuples(reopened.read())) == [(0, "v3"), (1, "v1"), (2, "v2")]


def test_replace_is_atomic_and_preserves_reader_snapshots(spark, table, pairs):
    with pytest.raises(MissingTableError):
        table.read()
    snapshot_df = table.replace(pairs((1, "old")))
    with stopping_at("pairs"):
        table.replace(pairs((1, "lost")))
    assert collect_tuples(Table(spark, table.path).read()) == [(1, "old")]
    assert collect_tuples(table.replace(pairs((1, "new")), retire=False)) == [
        (1, "new")
    ]
    assert collect_tuples(snapshot_df) == [(1, "old")]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        ("daily_balances", "mv_daily_balances"),
    ],
)
def test_parquet_readers_see_single_version_after_overwrite(
    spark, awkward_dir, tmp_path, job, name
):
    def run_job():
        return named_jobs()[job](spark, awkward_dir, output=str(tmp_path))

    first_run_df = run_job()
    columns = first_run_df.columns
    expected_rows = collect_multiset(first_run_df)
    table_dir = str(tmp_path / name)
    with stopping_at(name):
        run_job()
    assert collect_multiset(Table(spark, table_dir).read(), *columns) == expected_rows
    run_job()
    assert collect_multiset(spark.read.parquet(table_dir), *columns) == expected_rows
    assert ds.dataset(table_dir).count_rows() == expected_rows.total()
    assert len(glob(Table(spark, table_dir).obsolete_files()[0])) == 2
    if "event_month" in columns:
        month, n_facts = (
            spark.read.parquet(table_dir)
            .groupBy("event_month")
            .count()
            .dropna()
            .first()
        )
        assert (
            spark.read.parquet(f"{table_dir}/commit=*/event_month={month}").count()
            == n_facts
        )


def test_fingerprint_depends_on_content_not_row_order(pairs):
    rows = [(1, "a"), (2, None), (2, None)]
    assert fingerprint(pairs(*rows)) == fingerprint(pairs(*rows[::-1]).repartition(2))
    assert (
        len(
            {
                fingerprint(pairs(*variant))
                for variant in (rows, rows[:2], [(1, "b"), *rows[1:]], [])
            }
        )
        == 4
    )


def test_new_warehouse_has_empty_tables_with_declared_schemas(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create()
    for spec in STAR_TABLES:
        stored_df = Table(spark, str(tmp_path / spec.name)).read()
        assert stored_df.dtypes == list(spec.types.items()) and stored_df.isEmpty()
    assert warehouse.next_id(FACTS) == 1
    with pytest.raises(TargetExistsError):
        warehouse.create()


def test_reading_partially_overwritten_warehouse_raises(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create()
    table_dfs = {spec: warehouse.read(spec) for spec in STAR_TABLES}
    with stopping_at(FACTS.name):
        warehouse.store(table_dfs)
    with pytest.raises(IncompleteBuildError):
        Dataset(spark, str(tmp_path))
    warehouse.store(table_dfs)
    assert Dataset(spark, str(tmp_path)).facts.isEmpty()


def test_staged_results_are_removed_from_checkpoint_dir_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_scope_df = staging.stage(spark.range(3))
    initial_paths = set(checkpoint_dir.iterdir())
    with staging.scratch_scope():
        staging.run_in_parallel(
            spark,
            lambda: staging.stage(spark.range(1)),
            lambda: staging.stage(spark.range(2)),
        )
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 2
    assert (
        set(checkpoint_dir.iterdir()) == initial_paths and outer_scope_df.count() == 3
    )


def test_temp_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TempFolder(spark, str(tmp_path))


def test_cluster_without_checkpoint_dir_raises():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(TallyhouseError, match="spark.checkpoint.dir"):
        staging.get_checkpoint_dir(session)
