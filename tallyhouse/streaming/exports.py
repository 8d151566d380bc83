"""Streaming jobs that consume the raw export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from tallyhouse.functions.money import flow_aggregates
from tallyhouse.operators.joins import first_per_key
from tallyhouse.plans.load.cleaning import (
    get_invalid_rows,
    parse_export,
    parse_valid_rows,
    get_valid_rows,
)
from tallyhouse.plans.load.merges import merge_clients
from tallyhouse.plans.load.star import CLIENT_VARIANT_COLUMNS
from tallyhouse.schema import AMOUNT_COLUMNS, CLIENTS, EVENT_KEY_COLUMNS
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.warehouse import Warehouse, empty_table
from tallyhouse.streaming.base import ROCKSDB_STATE_CONF, StreamJob


class LedgerIngest(StreamJob):
    """Appends typed rows to ``ledger`` and unparseable rows to ``quarantine``."""

    table_name = "ledger"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_export(stream_df)

    def store(self, batch_df: DataFrame, batch: str) -> None:
        self.table("quarantine").append(get_invalid_rows(batch_df), batch)
        self.target.append(get_valid_rows(batch_df), batch)


class EventDeduplication(StreamJob):
    """Appends each event to ``events`` once, even if its duplicates are formatted differently or arrive much later.

    Rows that are unparseable or missing an account or timestamp go to ``quarantine``.

    ``dropDuplicates`` would shuffle all duplicates of an event to one task, whereas an aggregation combines them
    map-side first. The state holds each event's key and occurrence count, and an event is new if all its occurrences
    are in the current batch. The input rows themselves, including invalid ones, bypass the state store.
    """

    table_name = "events"
    settings = ROCKSDB_STATE_CONF

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        parsed = parse_export(stream_df, required=["substring", "balance_event_date"])
        error_details = when(
            col("problems") != "", struct("src_pos", "problems", "raw")
        )
        running_counts = (
            get_valid_rows(parsed)
            .groupBy(*EVENT_KEY_COLUMNS)
            .agg(count("*").alias("sightings"))
        )
        batch_decrements = parsed.select(
            *EVENT_KEY_COLUMNS, lit(-1).alias("sightings"), error_details.alias("fault")
        )
        return running_counts.unionByName(batch_decrements, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch: str) -> None:
        self.table("quarantine").append(
            get_invalid_rows(batch_df.select("fault.*")), batch
        )
        events = (
            batch_df.filter("fault IS NULL")
            .groupBy(*EVENT_KEY_COLUMNS)
            .agg(F.sum("sightings").alias("seen_before"))
        )
        self.target.append(
            events.filter("seen_before = 0").select(*EVENT_KEY_COLUMNS), batch
        )


class FundMovement(StreamJob):
    """Maintains ``daily_flows``: event count, inflow and outflow per currency and day, including null keys."""

    table_name = "daily_flows"
    key = ("acc_currency_code", "event_day")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        events = parse_valid_rows(stream_df).withColumn(
            "event_day", to_date("balance_event_date")
        )
        return events.groupBy(*self.key).agg(
            count("*").alias("n_events"), *flow_aggregates()
        )


class LatestBalance(StreamJob):
    """Maintains ``latest_balances``: each account's latest balance by event time, ties broken by lowest ``src_pos``."""

    table_name = "latest_balances"
    key = ("account_id",)
    settings = ROCKSDB_STATE_CONF

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        balances = parse_valid_rows(stream_df).dropna(
            subset=["account_id", "balance_event_date", "available_balance"]
        )
        record = struct(
            "src_pos", "balance_event_date", "available_balance", "acc_currency_code"
        )
        sort_key = struct("balance_event_date", bitwise_not("src_pos"))
        return (
            balances.groupBy(*self.key)
            .agg(max_by(record, sort_key).alias("latest"))
            .select(*self.key, "latest.*")
        )


class ClientUpserts(StreamJob):
    """Maintains ``dim_clients``: one row per name, with a stable ID and the attributes from its lowest ``src_pos``."""

    table_name = CLIENTS.name
    key = CLIENTS.key
    settings = ROCKSDB_STATE_CONF

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return first_per_key(
            parse_valid_rows(stream_df).select("src_pos", *CLIENT_VARIANT_COLUMNS),
            ["account_holder"],
            "src_pos",
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        # The merge compares row contents, so retrying a batch is a no-op.
        if not self.target.exists():
            self.target.replace(empty_table(self.spark, CLIENTS))
        merge_clients(Warehouse(self.spark, self.folder), batch_df)


def stream_ingest_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the export into a cleaned, typed ledger table with exactly-once semantics and return its events."""
    ledger = LedgerIngest(spark, output).replay(Dataset(spark, data_dir).export_scan)
    return ledger.select(
        "src_pos",
        "account_id",
        "account_holder",
        "balance_event_date",
        *AMOUNT_COLUMNS,
        "acc_currency_code",
    )


def stream_dedup_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the export and deduplicate events, including those redelivered with different formatting."""
    return EventDeduplication(spark, output).replay(
        Dataset(spark, data_dir).export_scan
    )


def stream_fund_movement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the export and keep daily inflow and outflow per currency up to date."""
    return FundMovement(spark, output).replay(Dataset(spark, data_dir).export_scan)


def stream_latest_balance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the export and maintain each account's latest reported balance, handling late-arriving data."""
    return LatestBalance(spark, output).replay(Dataset(spark, data_dir).export_scan)


def stream_upsert_clients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the export and upsert the client dimension, keeping IDs stable."""
    return ClientUpserts(spark, output).replay(Dataset(spark, data_dir).export_scan)
