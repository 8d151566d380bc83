"""Running and point-in-time account balances."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when

from tallyhouse.functions.money import amount_or_zero
from tallyhouse.operators.ordering import (
    lag_value,
    running_count,
    with_window_measures,
    running_sum,
)
from tallyhouse.plans.reports.periods import month_starts, next_cutoff
from tallyhouse.schema import MONEY_TOTAL
from tallyhouse.sources.dataset import Dataset

# Sort order of an account's events: event time, with arrival order as the tiebreaker.
HISTORY_ORDER = ["event_date", "transaction_id"]


def reported_balance() -> Column:
    """Return an event's reported balance in a struct that sorts by ``HISTORY_ORDER``, or null if it has none."""
    return when(
        col("available_balance").isNotNull(),
        struct(*HISTORY_ORDER, "available_balance"),
    )


def build_statement_lines(events: DataFrame) -> DataFrame:
    """Return each event with its per-account sequence number, previous event time and running balance."""
    lines = with_window_measures(
        events.select("dim_account_id", *HISTORY_ORDER, "available_balance_delta"),
        ["dim_account_id"],
        HISTORY_ORDER,
        event_no=running_count(),
        prev_activity_date=lag_value("event_date"),
        running_balance=running_sum("available_balance_delta"),
    )
    return lines.select(
        "transaction_id",
        "dim_account_id",
        "event_no",
        "event_date",
        "prev_activity_date",
        "available_balance_delta",
        col("running_balance").cast(MONEY_TOTAL),
    )


def compute_balances_as_of(
    accounts: DataFrame, events: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Return each account's computed and last reported balance just before the start of each cutoff date.

    Each event is aggregated once, under the next cutoff, so the running sum covers only a few rows per account.
    """
    period_summaries = (
        events.withColumn("as_of", next_cutoff("event_date", cutoffs))
        .groupBy("as_of", "dim_account_id")
        .agg(
            F.sum("available_balance_delta").alias("change"),
            F.max(reported_balance()).alias("reported"),
        )
    )
    cutoff_spine = accounts.select(
        explode(lit(sorted(set(cutoffs)))).alias("as_of"), "dim_account_id"
    )
    cumulative_window = Window.partitionBy("dim_account_id").orderBy("as_of")
    last_reported = F.max("reported").over(cumulative_window)
    return cutoff_spine.join(
        period_summaries, ["as_of", "dim_account_id"], "left"
    ).select(
        "as_of",
        "dim_account_id",
        amount_or_zero(F.sum("change").over(cumulative_window)).alias(
            "computed_balance"
        ),
        last_reported["available_balance"].alias("reported_balance"),
        last_reported["event_date"].alias("reported_at"),
    )


def running_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce statement lines: every event with its per-account sequence number and running balance."""
    return build_statement_lines(Dataset(spark, data_dir).account_events)


def balances_as_of(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Report each account's computed and last reported balance at four quarterly cutoffs up to ``as_of``."""
    dataset = Dataset(spark, data_dir)
    return compute_balances_as_of(
        dataset.accounts,
        dataset.account_events,
        month_starts(as_of or date.today(), count=4, step=3),
    )
