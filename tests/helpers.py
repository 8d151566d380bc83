"""Test helpers for comparing Spark results against DuckDB and building small inputs."""

import threading
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tallyhouse.schema import EXPORT_COLUMNS, EXPORT_DDL
from tallyhouse.sources.tables import Table

EVENT_DDL = (
    "transaction_id bigint, dim_account_id bigint, event_date timestamp_ntz, "
    "available_balance_delta decimal(18,2), available_balance decimal(18,2)"
)

# A valid export row. The person and all details are fictional.
EXPORT_ROW = {
    "substring": "A-1",
    "client_name": "Ada Lind",
    "birth_date": "1990-04-05",
    "registration_date": "2024-02-26 08:00:00",
    "balance_event_date": "2024-03-01",
    "available_balance_delta": "10,00",
    "available_balance": "10,00",
    "acc_currency_code": "EUR",
    "email": "ada@example.com",
    "phone_number": "555-0101",
    "is_active": "True",
    "preferred_contact_method": "email",
    "customer_segment": "Retail",
    "marketing_opt_in": "True",
    "address": "1 Quay Rd",
    "city": "Hamburg",
    "state_province": "HH",
    "zip_code": "20095",
    "country": "DE",
}

_REPORTS_AS_OF = (
    "kpi_inactivity_rank client_inactivity_ranks dormancy_spells inactivity_rank_history reengagement_list "
    "balances_as_of database_kpi_report"
)


def parse_iso_datetime(text):
    return datetime.fromisoformat(text)


def make_arrow_table(ddl, rows):
    """Build an Arrow table from rows. Timestamps may be ISO strings, and decimals may be strings or integers."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def coerce_value(value, field):
        if value is not None and pa.types.is_decimal(field.type):
            return Decimal(value)
        return (
            parse_iso_datetime(value)
            if isinstance(value, str) and pa.types.is_timestamp(field.type)
            else value
        )

    records = [
        {
            field.name: coerce_value(value, field)
            for value, field in zip(row, schema, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, ddl, rows):
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def make_export_rows(*row_overrides):
    """Build one export row per mapping of overrides, in order, using ``EXPORT_ROW`` for the defaults."""
    return [
        (
            overrides.get("src_pos", position),
            *((EXPORT_ROW | overrides)[name] for name in EXPORT_COLUMNS),
        )
        for position, overrides in enumerate(row_overrides, start=1)
    ]


def export(spark, *row_overrides):
    return make_df(spark, EXPORT_DDL, make_export_rows(*row_overrides))


def events(spark, *rows):
    """Build an account events DataFrame from (account, time, delta, balance) tuples. Transaction ids start at 1."""
    return make_df(
        spark,
        EVENT_DDL,
        [(transaction_id, *row) for transaction_id, row in enumerate(rows, start=1)],
    )


def collect_tuples(df, *columns):
    """Collect the rows as plain tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_multiset(df, *columns):
    """Collect the rows as a multiset of tuples."""
    return Counter(collect_tuples(df, *columns))


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration values."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def capture_query_plans(spark, action):
    """Run ``action`` and return the initial and final physical plans of its queries from Spark's status store."""
    sc = spark.sparkContext
    job_description = uuid.uuid4().hex
    sc.setJobDescription(job_description)
    try:
        action()
    finally:
        sc.setJobDescription(None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    queries = spark._jsparkSession.sharedState().statusStore().executionsList()
    queries = map(queries.apply, range(queries.size()))
    return [
        query.physicalPlanDescription()
        for query in queries
        if query.description() == job_description
    ]


def capture_completed_stages(spark, action):
    """Run ``action`` and return its completed stages from Spark's status store, which evicts skipped stages early."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    completed_stages = [
        stage for stage in stages if stage.status().name() == "COMPLETE"
    ]
    assert len(completed_stages) == sum(
        status_store.job(job_id).numCompletedStages() for job_id in job_ids
    )
    return completed_stages


def count_shuffled_rows(spark, action):
    return sum(
        stage.shuffleWriteRecords() for stage in capture_completed_stages(spark, action)
    )


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_matches_sql(result, sql, data_dir):
    """Assert that an Arrow table matches the query's schema and rows, in any row order. Doubles are rounded to 12 decimals."""
    connection = connect_duckdb(data_dir)
    connection.register("actual", result)
    connection.execute(f"CREATE TABLE expected AS {sql}")
    expected_schema = connection.execute(
        "SELECT column_name, column_type FROM (DESCRIBE expected)"
    ).fetchall()
    assert (
        connection.execute(
            "SELECT column_name, column_type FROM (DESCRIBE actual)"
        ).fetchall()
        == expected_schema
    )

    columns = ", ".join(
        f'round("{name}", 12)' if dtype == "DOUBLE" else f'"{name}"'
        for name, dtype in expected_schema
    )
    actual_sql, expected_sql = (
        f"SELECT {columns} FROM {name}" for name in ("actual", "expected")
    )
    unexpected_rows = connection.execute(
        f"{actual_sql} EXCEPT ALL {expected_sql} ORDER BY ALL"
    ).fetchmany(3)
    missing_rows = connection.execute(
        f"{expected_sql} EXCEPT ALL {actual_sql} ORDER BY ALL"
    ).fetchmany(3)
    assert (
        not unexpected_rows and not missing_rows
    ), f"unexpected rows: {unexpected_rows}\nmissing rows: {missing_rows}"


class SimulatedFailure(Exception):
    """Raised to simulate a failure partway through a run."""


@contextmanager
def stopping_at(table_name, after_writes=0):
    """Inject a failure into a write to ``table_name``, leaving its files without a ``_SUCCESS`` marker."""
    original_write = Table._write
    write_counter = count()

    def write_with_failure(table, *args, **kwargs):
        original_write(table, *args, **kwargs)
        if Path(table.path).name == table_name and next(write_counter) == after_writes:
            (max(Path(table.path).iterdir()) / "_SUCCESS").unlink()
            raise SimulatedFailure(f"stopped at {table_name}")

    expected_failure = pytest.raises(
        (SimulatedFailure, StreamingQueryException), match=f"stopped at {table_name}"
    )
    with mock.patch.object(Table, "_write", write_with_failure), expected_failure:
        yield


@contextmanager
def losing_shuffle_output(spark, max_losses=20):
    """Simulate executor loss by periodically unregistering all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output():
        for _ in range(max_losses):
            if stop_event.wait(0.3):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()
