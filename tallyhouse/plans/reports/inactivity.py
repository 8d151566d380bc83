"""Inactivity and dormancy reports for clients and accounts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc_nulls_last, explode, lead, lit, when

from tallyhouse.functions.calendar import micros_between, timestamp_ntz_literal
from tallyhouse.operators.gaps import activity_summary, long_gaps
from tallyhouse.operators.ordering import rank_rows
from tallyhouse.plans.reports.dimensions import get_latest_addresses
from tallyhouse.plans.reports.kpis import with_inactivity_rank
from tallyhouse.plans.reports.periods import month_starts, next_cutoff
from tallyhouse.schema import TIMESTAMP
from tallyhouse.sources.dataset import Dataset

DORMANCY_DAYS = 90


def rank_clients_by_inactivity(
    events: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Rank clients, across their accounts, by their longest gap and by the time since their last event.

    A client with a single event has no gap, so ``longest_gap_rank`` is null.
    """
    client_activity = activity_summary(
        events.filter("client_id IS NOT NULL"), "client_id", "event_date"
    )
    ranked = rank_rows(
        client_activity,
        "max_inactivity_us",
        "gap_rank",
        "client_id",
        direction=desc_nulls_last,
    )
    return with_inactivity_rank(ranked, "client_id", as_of).select(
        "client_id",
        "max_inactivity_us",
        when(col("max_inactivity_us").isNotNull(), col("gap_rank")).alias(
            "longest_gap_rank"
        ),
        "since_latest_activity_us",
        "inactivity_rank",
    )


def rank_inactivity_at_cutoffs(
    accounts: DataFrame, events: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Rank accounts by inactivity as of the start of each cutoff date, using only earlier events."""
    validity_intervals = (
        events.groupBy(
            "dim_account_id", next_cutoff("event_date", cutoffs).alias("valid_from")
        )
        .agg(F.max("event_date").alias("latest_event"))
        .join(accounts, "dim_account_id", "left_semi")
        .withColumn(
            "superseded",
            lead("valid_from").over(
                Window.partitionBy("dim_account_id").orderBy("valid_from")
            ),
        )
    )
    snapshots = (
        validity_intervals.withColumn("as_of", explode(lit(sorted(set(cutoffs)))))
        .filter("as_of >= valid_from AND (superseded IS NULL OR as_of < superseded)")
        .select("as_of", "dim_account_id", "latest_event")
    )
    ranked = rank_rows(
        snapshots,
        "latest_event",
        "inactivity_rank",
        "dim_account_id",
        keys=["as_of"],
        direction=asc,
    )
    inactivity_us = micros_between(col("latest_event"), col("as_of").cast(TIMESTAMP))
    return ranked.select(
        *snapshots.columns,
        inactivity_us.alias("since_latest_activity_us"),
        "inactivity_rank",
    )


def find_reengagement_candidates(
    clients: DataFrame, addresses: DataFrame, events: DataFrame, since: date
) -> DataFrame:
    """Return contact details of active clients who opted in to marketing and have no event on or after ``since``."""
    latest_events = events.groupBy("client_id").agg(
        F.max("event_date").alias("latest_event")
    )
    return (
        clients.filter("is_active AND marketing_opt_in")
        .select(
            "client_id", "name", "preferred_contact_method", "email", "phone_number"
        )
        .join(
            get_latest_addresses(addresses, ["address", "city", "zip_code"]),
            "client_id",
            "left",
        )
        .join(latest_events, "client_id", "left")
        .filter(
            col("latest_event").isNull()
            | (col("latest_event") < timestamp_ntz_literal(since))
        )
    )


def client_inactivity_ranks(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Rank clients, rather than accounts, by their longest inactivity gap and by the time since their last event."""
    return rank_clients_by_inactivity(Dataset(spark, data_dir).events, as_of)


def dormancy_spells(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    days: int = DORMANCY_DAYS,
) -> DataFrame:
    """List each account's inactivity gaps of at least ``days``, including those still open at ``as_of``."""
    return long_gaps(
        Dataset(spark, data_dir).account_events,
        "dim_account_id",
        "event_date",
        days,
        timestamp_ntz_literal(as_of),
    )


def inactivity_rank_history(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Backfill the inactivity ranking at the start of each of the twelve months up to ``as_of``."""
    dataset = Dataset(spark, data_dir)
    return rank_inactivity_at_cutoffs(
        dataset.accounts,
        dataset.account_events,
        month_starts(as_of or date.today(), count=12),
    )


def reengagement_list(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    days: int = DORMANCY_DAYS,
) -> DataFrame:
    """List active, opted-in clients without an event since ``days`` before ``as_of``, with their contact details."""
    dataset = Dataset(spark, data_dir)
    return find_reengagement_candidates(
        dataset.clients,
        dataset.addresses,
        dataset.events,
        (as_of or date.today()) - timedelta(days=days),
    )
