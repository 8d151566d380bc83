"""Audits of the stored facts: late arrivals, and consistency of reported balances with the deltas."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, struct, when

from tallyhouse.functions.calendar import to_micros
from tallyhouse.functions.money import flow_aggregates, amount_or_zero
from tallyhouse.operators.joins import lookup_join, anti_join
from tallyhouse.operators.ordering import (
    lead_value,
    last_non_null_before,
    max_before,
    lag_value,
    running_count,
    with_window_measures,
)
from tallyhouse.operators.staging import stage
from tallyhouse.operators.trails import trace_trails
from tallyhouse.plans.reports.balances import (
    ACCOUNT_KEY,
    daily_window,
    compute_closing_balances,
    aggregate_daily_changes,
    get_latest_opening_balances,
)
from tallyhouse.plans.reports.statements import HISTORY_ORDER, reported_balance
from tallyhouse.schema import AMOUNT_COLUMNS, MONEY_TOTAL
from tallyhouse.sources.dataset import Dataset


def find_late_arrivals(events: DataFrame, tolerance: timedelta) -> DataFrame:
    """Return events more than ``tolerance`` older than the latest previously received event across all accounts."""
    arrivals = events.select("transaction_id", ACCOUNT_KEY, "event_date")
    lateness = col("newest_before") - col("event_date")
    return (
        with_window_measures(
            arrivals, [], ["transaction_id"], newest_before=max_before("event_date")
        )
        .filter(lateness > lit(tolerance))
        .withColumn("lateness_us", to_micros(lateness))
    )


def find_balance_chain_breaks(events: DataFrame) -> DataFrame:
    """Return events whose reported balance differs from the previous event's balance plus their delta.

    Events are skipped if any of the three values is null.
    """
    with_previous = with_window_measures(
        events.select(ACCOUNT_KEY, *HISTORY_ORDER, *AMOUNT_COLUMNS),
        [ACCOUNT_KEY],
        HISTORY_ORDER,
        previous_transaction_id=lag_value("transaction_id"),
        previous_balance=lag_value("available_balance"),
    )
    expected = (col("previous_balance") + col("available_balance_delta")).cast(
        MONEY_TOTAL
    )
    return with_previous.filter(col("available_balance") != expected).select(
        "transaction_id",
        ACCOUNT_KEY,
        "event_date",
        "previous_transaction_id",
        expected.alias("expected_balance"),
        "available_balance",
        (col("available_balance") - expected).alias("difference"),
    )


def reconcile_balances(events: DataFrame) -> DataFrame:
    """Compare each day's last reported balance with the computed closing balance.

    ``drift`` is the change in ``difference`` since the previous day with a reported balance. It cancels out the
    constant offset of an opening balance, which would otherwise mask the days with missing data.
    """
    daily = compute_closing_balances(
        aggregate_daily_changes(events, F.max(reported_balance()).alias("reported"))
    )
    reported = col("reported.available_balance")
    compared = daily.filter("reported IS NOT NULL").select(
        ACCOUNT_KEY,
        "balance_date",
        reported.alias("reported_balance"),
        "closing_balance",
        (reported - col("closing_balance")).alias("difference"),
    )
    return compared.withColumn(
        "drift", col("difference") - lag("difference").over(daily_window())
    )


def find_opening_discrepancies(events: DataFrame, openings: DataFrame) -> DataFrame:
    """Return accounts whose implied opening balance differs from the supplied one (0 by default).

    The implied opening is the first reported balance minus the deltas up to and including that event. Any earlier
    event must have a null balance, so only that small subset is read again.
    """
    reported_events = events.filter("available_balance IS NOT NULL")
    first_reported = stage(
        reported_events.groupBy(ACCOUNT_KEY).agg(
            F.min(struct(*HISTORY_ORDER, *AMOUNT_COLUMNS)).alias("first")
        )
    )
    prior_deltas = (
        lookup_join(
            events.filter("available_balance IS NULL"),
            first_reported,
            [ACCOUNT_KEY],
            "inner",
        )
        .filter(
            struct(*HISTORY_ORDER)
            < struct(*(f"first.{name}" for name in HISTORY_ORDER))
        )
        .groupBy(ACCOUNT_KEY)
        .agg(F.sum("available_balance_delta").alias("unreported"))
    )
    implied_opening = (
        col("first.available_balance")
        - amount_or_zero("first.available_balance_delta")
        - amount_or_zero("unreported")
    )
    return (
        first_reported.join(prior_deltas, ACCOUNT_KEY, "left")
        .join(openings, ACCOUNT_KEY, "left")
        .select(
            ACCOUNT_KEY,
            implied_opening.alias("implied_opening"),
            col("opening").alias("supplied_opening"),
        )
        .withColumn(
            "difference", col("implied_opening") - amount_or_zero("supplied_opening")
        )
        .filter("difference != 0")
    )


def find_duplicate_facts(events: DataFrame) -> DataFrame:
    """Return events that duplicate the account, timestamp and amounts of one with a lower id (``original_id``).

    Reports include these duplicates, so balances and flows are overstated by their deltas.
    """
    dedup_key = [ACCOUNT_KEY, "event_date", *AMOUNT_COLUMNS]
    key_counts = events.groupBy(*dedup_key).agg(
        F.min("transaction_id").alias("original_id"), count("*").alias("n")
    )
    duplicates = lookup_join(
        events, stage(key_counts.filter("n > 1")), dedup_key, "inner"
    ).filter("transaction_id > original_id")
    return duplicates.select("transaction_id", "original_id", *dedup_key)


def find_non_holder_bookings(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate facts by account and client where the client holds no account with that account number.

    If the account has no known holder, every client counts as a non-holder. Facts with a null client are excluded.
    """
    booking_totals = (
        facts.dropna(subset="client_id")
        .groupBy(ACCOUNT_KEY, "client_id")
        .agg(count("*").alias("n_facts"), *flow_aggregates())
    )
    holders = accounts.select(
        ACCOUNT_KEY, "account_id", col("client_id").alias("holder_id")
    )
    holder_mismatches = lookup_join(
        booking_totals, holders, [ACCOUNT_KEY], "inner"
    ).filter("client_id IS DISTINCT FROM holder_id")
    return anti_join(
        holder_mismatches,
        accounts.filter("account_id IS NOT NULL"),
        ["account_id", "client_id"],
    ).select(ACCOUNT_KEY, "account_id", "holder_id", *booking_totals.columns[1:])


def resolve_timestamp_ties(events: DataFrame) -> DataFrame:
    """Order events with the same account and timestamp so that each starts from the previous reported balance.

    Returns the tied events with a 1-based ``tie_position``. If an ordering exists that chains all distinct events
    in a tie, one such ordering is returned. Otherwise the chain that continues the account's history comes first,
    followed by the other chains in arrival order. An event with the same amounts as an earlier one is flagged
    ``is_repeat`` and placed directly after it. For all other events, ``is_linked`` indicates whether the starting
    balance matches the previous reported balance.
    """
    tie_key = [ACCOUNT_KEY, "event_date"]
    starting_balance = (col("available_balance") - col("available_balance_delta")).cast(
        MONEY_TOTAL
    )
    with_neighbours = with_window_measures(
        events.select(ACCOUNT_KEY, *HISTORY_ORDER, *AMOUNT_COLUMNS),
        [ACCOUNT_KEY],
        HISTORY_ORDER,
        time_before=lag_value("event_date"),
        time_after=lead_value("event_date"),
        balance_before=last_non_null_before("available_balance"),
    )
    tied_events = stage(
        with_neighbours.filter("event_date IN (time_before, time_after)")
    )
    entry_balances = tied_events.filter(
        "event_date IS DISTINCT FROM time_before"
    ).select(*tie_key, col("balance_before").alias("entry"))

    edges = tied_events.groupBy(*tie_key, *AMOUNT_COLUMNS).agg(
        F.min("transaction_id").alias("step")
    )
    edges = lookup_join(edges, entry_balances, tie_key).withColumns(
        {
            "source": starting_balance,
            "target": col("available_balance").cast(MONEY_TOTAL),
            "priority": struct(
                coalesce(starting_balance != col("entry"), lit(True)).alias(
                    "is_detached"
                ),
                "step",
            ),
        }
    )
    edges = stage(edges)
    with_positions = lookup_join(
        tied_events,
        edges.join(trace_trails(edges, tie_key), "step"),
        [*tie_key, *AMOUNT_COLUMNS],
    )

    ordered = with_window_measures(
        with_positions.select(
            "transaction_id",
            *tie_key,
            *AMOUNT_COLUMNS,
            "step",
            "entry",
            "trail",
            "position",
        ),
        tie_key,
        ["trail", "position", "transaction_id"],
        tie_position=running_count(),
        reached=last_non_null_before("available_balance"),
    )
    is_duplicate = col("transaction_id") != col("step")
    return ordered.select(
        "transaction_id",
        *tie_key,
        *AMOUNT_COLUMNS,
        "tie_position",
        is_duplicate.alias("is_repeat"),
        when(~is_duplicate, starting_balance == coalesce("reached", "entry")).alias(
            "is_linked"
        ),
    )


def late_events(spark: SparkSession, data_dir: str, hours: int = 168) -> DataFrame:
    """Find late-arriving facts, which would change reports that are already published."""
    return find_late_arrivals(Dataset(spark, data_dir).events, timedelta(hours=hours))


def balance_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts whose reported balance differs from the previous balance plus their delta."""
    return find_balance_chain_breaks(Dataset(spark, data_dir).account_events)


def reconcile_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile computed closing balances with reported balances and show the daily drift."""
    return reconcile_balances(Dataset(spark, data_dir).account_events)


def audit_opening_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose supplied or default opening balance is inconsistent with their first reported balance."""
    dataset = Dataset(spark, data_dir)
    return find_opening_discrepancies(
        dataset.account_events, get_latest_opening_balances(dataset.initial_balances)
    )


def repeated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored facts that duplicate earlier ones under a new id."""
    return find_duplicate_facts(Dataset(spark, data_dir).account_events)


def audit_account_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions booked for a client who is not a holder of the account."""
    dataset = Dataset(spark, data_dir)
    return find_non_holder_bookings(dataset.facts, dataset.accounts)


def order_tied_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the order of an account's facts that share a timestamp from their reported balances."""
    return resolve_timestamp_ties(Dataset(spark, data_dir).account_events)
