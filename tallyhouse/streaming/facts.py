"""Streaming jobs over incoming facts, with event times looked up in a static date dimension.

A late-arriving fact can change any part of an account's history, so these jobs store their state in tables, and each
micro-batch recomputes only the affected accounts. The batch's date key, account and day ranges are pushed down to the
date dimension and state table scans, so the amount of data read scales with the batch rather than the full history.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date

from tallyhouse.functions.calendar import to_micros
from tallyhouse.functions.money import total
from tallyhouse.operators.gaps import (
    count_instants,
    day_bucket,
    merge_stretches,
    summarize_instants,
)
from tallyhouse.operators.joins import semi_join, build_range_predicate
from tallyhouse.operators.staging import stage
from tallyhouse.plans.reports.balances import (
    ACCOUNT_KEY,
    compute_daily_balances,
    aggregate_daily_changes,
    restate_balances,
)
from tallyhouse.schema import DAILY_BALANCES
from tallyhouse.sources.dataset import Dataset, get_batch_events
from tallyhouse.streaming.base import StreamJob


class FactStream(StreamJob):
    """Base class for fact streams. Only facts with an account and an event time in ``dates`` are processed.

    ``dates`` is static: restart the stream after adding rows to the dimension, before facts that reference them arrive.
    """

    def __init__(
        self, spark: SparkSession, dates: DataFrame, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir)
        self.dates = dates

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(ACCOUNT_KEY, "dim_date_id", "available_balance_delta")

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        events_df = get_batch_events(batch_df, self.dates).select(
            ACCOUNT_KEY, "event_date", "available_balance_delta"
        )
        self.apply(stage(events_df), batch_id)

    @abstractmethod
    def apply(self, events_df: DataFrame, batch_id: str) -> None:
        """Apply one micro-batch of account events to the tables."""


class DailyBalances(FactStream):
    """Maintains ``mv_daily_balances``, restating all subsequent days when a late fact arrives."""

    table_name = DAILY_BALANCES.name
    key = DAILY_BALANCES.key

    def apply(self, events_df: DataFrame, batch_id: str) -> None:
        changes_df = aggregate_daily_changes(events_df)
        if self.target.exists():
            balances_df = restate_balances(
                self.target.read(build_range_predicate(events_df, ACCOUNT_KEY)),
                changes_df,
            )
        else:
            balances_df = compute_daily_balances(changes_df)
        self.target.upsert(balances_df.select(*DAILY_BALANCES.columns), batch_id)


class Inactivity(FactStream):
    """Maintains ``inactivity``: each account's fact count, first and latest event, and longest gap between events.

    A late fact can split any gap, so every event timestamp is retained. Only the days affected by a batch are
    re-aggregated; each account is then rolled up from its daily summaries, regardless of how many facts it has.
    """

    table_name = "inactivity"
    key = (ACCOUNT_KEY,)

    def apply(self, events_df: DataFrame, batch_id: str) -> None:
        daily_key = [ACCOUNT_KEY, "event_day"]
        instants_table = self.table("instants", daily_key)
        days_table = self.table("days", daily_key)
        dated_df = events_df.withColumn("event_day", to_date("event_date"))
        account_filter, day_filter = (
            build_range_predicate(dated_df, name) for name in daily_key
        )

        instants_table.append(
            count_instants(dated_df, daily_key, "event_date").sortWithinPartitions(
                *daily_key
            ),
            batch_id,
        )
        affected_df = semi_join(
            instants_table.read(account_filter & day_filter), dated_df, daily_key
        )
        days_table.upsert(
            summarize_instants(affected_df, daily_key, "event_date"), batch_id
        )
        inactivity_df = merge_stretches(
            semi_join(days_table.read(account_filter), dated_df, [ACCOUNT_KEY]),
            [ACCOUNT_KEY],
        ).select(
            ACCOUNT_KEY,
            col("n_events").alias("n_facts"),
            "first_event",
            "latest_event",
            to_micros(col("longest_gap")).alias("max_inactivity_us"),
        )
        self.target.upsert(inactivity_df, batch_id)


class ActivitySpells(FactStream):
    """Maintains ``spells``: each account's facts, sessionized on inactivity gaps longer than ``silence_days``.

    A new fact can merge two spells, so all spells of an affected account are replaced together.
    """

    table_name = "spells"
    key = (ACCOUNT_KEY,)

    def __init__(
        self,
        spark: SparkSession,
        dates: DataFrame,
        output_dir: str | None = None,
        max_gap_days: int = 30,
    ):
        super().__init__(spark, dates, output_dir)
        self.silence_days = max_gap_days

    def apply(self, events_df: DataFrame, batch_id: str) -> None:
        # Pre-aggregate by time bucket. Each is as wide as the gap threshold, so its facts all belong to one spell.
        spells_df = events_df.groupBy(
            ACCOUNT_KEY, day_bucket("event_date", self.silence_days).alias("period")
        ).agg(
            F.min("event_date").alias("first_event"),
            F.max("event_date").alias("last_event"),
            count("*").alias("n_facts"),
            total("available_balance_delta").alias("net_change"),
        )
        spells_df = spells_df.drop("period")
        if self.target.exists():
            existing_df = self.target.read(
                build_range_predicate(events_df, ACCOUNT_KEY)
            )
            spells_df = spells_df.unionByName(
                semi_join(existing_df, events_df, [ACCOUNT_KEY])
            )
        self.target.upsert(
            merge_spells(spells_df, timedelta(days=self.silence_days)), batch_id
        )


def merge_spells(spells_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge an account's spells that overlap or are at most ``max_gap`` apart."""
    account_window = Window.partitionBy(ACCOUNT_KEY).orderBy("first_event")
    prev_max_end = F.max("last_event").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells_df.withColumn(
            "starts_anew", col("first_event") - prev_max_end > lit(max_gap)
        )
        .withColumn("spell", count_if("starts_anew").over(account_window))
        .groupBy(ACCOUNT_KEY, "spell")
        .agg(
            F.min("first_event").alias("first_event"),
            F.max("last_event").alias("last_event"),
            F.sum("n_facts").alias("n_facts"),
            F.sum("net_change").alias("net_change"),
        )
        .drop("spell")
    )


def stream_daily_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the facts and maintain the daily-balance table, restating subsequent days after a late fact."""
    dataset = Dataset(spark, data_dir)
    return DailyBalances(spark, dataset.dates, output_dir).replay(dataset.facts)


def stream_inactivity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the facts and maintain each account's first event, latest event and longest inactivity gap."""
    dataset = Dataset(spark, data_dir)
    return Inactivity(spark, dataset.dates, output_dir).replay(dataset.facts)


def stream_activity_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the facts and sessionize each account's events into spells, splitting on gaps longer than 30 days."""
    dataset = Dataset(spark, data_dir)
    return ActivitySpells(spark, dataset.dates, output_dir).replay(dataset.facts)
