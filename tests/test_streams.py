"""Tests that streaming jobs match batch results despite out-of-order rows and mid-batch failures."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tallyhouse.catalog import build_sql_query
from tallyhouse.errors import TargetExistsError
from tallyhouse.operators.staging import stage
from tallyhouse.plans.load.derived import refresh_snapshot
from tallyhouse.schema import CLIENT_ATTRIBUTES, EVENT_KEY_COLUMNS, EXPORT_DDL, FACTS
from tallyhouse.sources.dataset import Dataset, get_batch_events
from tallyhouse.streaming import exports, facts
from tallyhouse.streaming.base import read_file_stream
from tests.helpers import (
    assert_matches_sql,
    events,
    export,
    count_shuffled_rows,
    settings,
    capture_completed_stages,
    stopping_at,
    collect_tuples,
)


class InboxFeeder:
    """Split a table's rows randomly into three files and deliver them one at a time to a stream's input directory."""

    def __init__(self, spark, table_path, ddl, inbox):
        self.spark = spark
        self.ddl = ddl
        self.inbox = inbox
        table = pq.read_table(table_path)
        shuffled_indices = random.Random(9).sample(
            range(table.num_rows), table.num_rows
        )
        self.parts = [
            table.take(shuffled_indices[part_index::3]) for part_index in range(3)
        ]
        inbox.mkdir()

    def send(self, part_index, job):
        path = self.inbox / f"part-{part_index}.parquet"
        pq.write_table(self.parts[part_index], path)
        os.utime(path, (1e9 + part_index, 1e9 + part_index))
        job.start(
            read_file_stream(self.spark, str(self.inbox), self.ddl, 1)
        ).awaitTermination()


def run_with_failures(feeder, job_factory, last_table, checkpoint_dir):
    """Run a stream with two simulated failures: one between a batch write and its checkpoint commit, one mid-write."""
    feeder.send(0, job_factory())
    for commit_file in (checkpoint_dir / "commits").iterdir():
        commit_file.unlink()
    with stopping_at(last_table):
        feeder.send(1, job_factory())
    feeder.send(2, job_factory())
    return job_factory()


@pytest.mark.parametrize(
    ("job_class", "last_table", "name"),
    [
        (facts.DailyBalances, "mv_daily_balances", "stream_daily_balances"),
        (facts.Inactivity, "days", "stream_inactivity"),
        (facts.ActivitySpells, "spells", "stream_activity_spells"),
    ],
)
def test_fact_streams_resume_after_failure(
    spark, awkward_dir, tmp_path, job_class, last_table, name
):
    feeder = InboxFeeder(
        spark, f"{awkward_dir}/wh_transactions.parquet", FACTS.ddl, tmp_path / "inbox"
    )
    dates_df = Dataset(spark, awkward_dir).dates
    job = run_with_failures(
        feeder,
        lambda: job_class(spark, dates_df, str(tmp_path)),
        last_table,
        tmp_path / "checkpoint",
    )
    assert_matches_sql(job.result().toArrow(), build_sql_query(name), awkward_dir)


@pytest.fixture
def deliveries(spark, awkward_dir, tmp_path):
    return InboxFeeder(
        spark, f"{awkward_dir}/ledger_export.parquet", EXPORT_DDL, tmp_path / "inbox"
    )


@pytest.mark.parametrize(
    ("job_class", "last_table", "sql", "kept"),
    [
        (
            exports.LedgerIngest,
            "ledger",
            f"SELECT * EXCLUDE (client_id) FROM ({build_sql_query('clean_ledger')})",
            "true",
        ),
        (
            exports.EventDeduplication,
            "events",
            build_sql_query("stream_dedup_events"),
            "account_id NOTNULL AND balance_event_date NOTNULL",
        ),
        (
            exports.FundMovement,
            "daily_flows",
            build_sql_query("stream_fund_movement"),
            None,
        ),
        (
            exports.LatestBalance,
            "latest_balances",
            build_sql_query("stream_latest_balance"),
            None,
        ),
    ],
    ids=["ledger", "events", "daily_flows", "latest_balances"],
)
def test_export_streams_resume_after_failure(
    spark, awkward_dir, tmp_path, deliveries, job_class, last_table, sql, kept
):
    job = run_with_failures(
        deliveries,
        lambda: job_class(spark, str(tmp_path)),
        last_table,
        tmp_path / "checkpoint",
    )
    assert_matches_sql(job.result().toArrow(), sql, awkward_dir)
    if kept:
        quarantine_sql = f"FROM ledger_export ANTI JOIN (FROM ({build_sql_query('clean_ledger')}) WHERE {kept}) USING (src_pos)"
        assert_matches_sql(
            job.table("quarantine").read().drop("problems").toArrow(),
            quarantine_sql,
            awkward_dir,
        )


def test_client_ids_are_stable_across_micro_batches(
    spark, awkward_dir, tmp_path, deliveries
):
    job = exports.ClientUpserts(spark, str(tmp_path))
    deliveries.parts = [
        deliveries.parts[0][:6],
        *deliveries.parts[1:],
        deliveries.parts[0][6:],
    ]
    deliveries.send(0, job)
    initial_ids = set(collect_tuples(job.result(), "name", "client_id"))
    with stopping_at("dim_clients"):
        deliveries.send(1, job)
    deliveries.send(2, job)
    deliveries.send(3, job)

    final_ids = set(collect_tuples(job.result(), "name", "client_id"))
    assert initial_ids < final_ids and sorted(
        client_id for _, client_id in final_ids
    ) == list(range(1, len(final_ids) + 1))
    latest_clients_sql = f"""SELECT DISTINCT ON (account_holder) account_holder AS name, {", ".join(CLIENT_ATTRIBUTES)}
                 FROM ({build_sql_query("clean_ledger")}) ORDER BY src_pos"""
    assert_matches_sql(
        job.result().drop("client_id").toArrow(), latest_clients_sql, awkward_dir
    )


def test_replay_uses_multiple_batches_and_requires_new_output_dir(spark, tmp_path):
    job = exports.EventDeduplication(spark, str(tmp_path))
    export_df = export(spark, *[{}] * 30)
    assert job.replay(export_df).count() == 1
    assert len(job.target.batches()) == 3
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    with pytest.raises(TargetExistsError):
        job.replay(export_df)


def test_deduplication_state_stores_only_event_keys(spark, tmp_path):
    export_df = export(
        spark,
        {},
        {"is_active": "maybe"},
        {},
        {"substring": None},
        {"available_balance": "20"},
        {},
    )
    job = exports.EventDeduplication(spark, str(tmp_path))
    assert job.replay(export_df).count() == job.table("quarantine").read().count() == 2
    state_df = spark.read.format("statestore").load(str(tmp_path / "checkpoint"))
    assert state_df.select("key.*").columns == EVENT_KEY_COLUMNS
    assert sorted(collect_tuples(state_df.select("value.*"))) == [(1,), (3,)]


def count_scanned_rows(spark, action):
    """Return the number of rows an action reads from files, according to Spark's stage metrics."""
    return sum(
        stage_metrics.inputRecords()
        for stage_metrics in capture_completed_stages(spark, action)
    )


@pytest.mark.parametrize(
    "job_class", [facts.DailyBalances, facts.Inactivity, facts.ActivitySpells]
)
def test_single_account_batch_scans_small_fraction_of_state(spark, tmp_path, job_class):
    n_accounts = 400_000
    timestamp_expr = "timestamp_ntz'2024-01-01' + id % 50 * interval 1 day"
    dates_df = stage(
        spark.range(n_accounts, numPartitions=40).selectExpr(
            "id AS dim_date_id", f"{timestamp_expr} AS event_date"
        )
    )
    history_df = spark.range(n_accounts).selectExpr(
        "id AS dim_account_id",
        "id AS dim_date_id",
        "CAST(1 AS decimal(18,2)) AS available_balance_delta",
    )
    job = job_class(spark, dates_df, str(tmp_path))
    single_account_df = stage(history_df.filter("dim_account_id = 123456"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job.store(history_df, "history")
        job.store(history_df.filter("dim_account_id % 4 = 0"), "restated")
        n_stored = (
            sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
            + dates_df.count()
        )
        assert (
            0
            < count_scanned_rows(spark, lambda: job.store(single_account_df, "small"))
            < n_stored / 10
        )
        if job_class is facts.DailyBalances:
            n_scanned = count_scanned_rows(
                spark,
                lambda: refresh_snapshot(
                    job.target, get_batch_events(single_account_df, dates_df), "refresh"
                ),
            )
            assert 0 < n_scanned < n_stored / 10
            assert collect_tuples(
                job.target.read(col("dim_account_id") == 123456), "closing_balance"
            ) == [(4,)]


def test_inactive_days_are_shuffled_only_to_resolve_upserts_on_read(spark, tmp_path):
    n_accounts, n_days = 20, 3653
    job = facts.DailyBalances(spark, None, str(tmp_path))

    def make_events(*days):
        return events(
            spark,
            *((account, day, 1, None) for account in range(n_accounts) for day in days),
        )

    def assert_closing_balances():
        counts_by_balance = dict(
            collect_tuples(job.result().groupBy("closing_balance").count())
        )
        assert counts_by_balance == {2: n_accounts * (n_days - 1), 3: n_accounts}

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job.apply(make_events("2010-01-01", "2020-01-01"), "history")
        assert (
            count_shuffled_rows(
                spark, lambda: job.apply(make_events("2010-01-01"), "late")
            )
            < n_accounts * n_days / 100
        )
        assert (
            count_shuffled_rows(spark, assert_closing_balances)
            < 1.1 * n_accounts * n_days
        )
