"""Client activation, engagement and retention reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    to_date,
    trunc,
    when,
)

from tallyhouse.functions.calendar import (
    explode_date_range,
    micros_between,
    month_start,
    calendar_months_between,
)
from tallyhouse.functions.money import flow_aggregates, amount_or_zero
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import add_row_numbers
from tallyhouse.operators.staging import stage
from tallyhouse.sources.dataset import Dataset

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def compute_account_spans(events: DataFrame) -> DataFrame:
    """Return each account's first and latest event time, and ``n_days``, its row count in the daily balances."""
    first_event = F.min("event_date")
    latest_event = F.max("event_date")
    n_days = datediff(to_date(latest_event), to_date(first_event)) + 1
    return events.groupBy("dim_account_id").agg(
        first_event.alias("first_event"),
        latest_event.alias("latest_event"),
        n_days.alias("n_days"),
    )


def summarize_clients(
    clients: DataFrame, accounts: DataFrame, timed_facts: DataFrame
) -> DataFrame:
    """Return each client's account and fact counts, flows and time from first registration to first event."""
    account_stats = accounts.groupBy("client_id").agg(
        count_distinct("account_id").alias("n_accounts"),
        F.min("registration_date").alias("first_registration"),
    )
    activity_stats = timed_facts.groupBy("client_id").agg(
        count("*").alias("n_facts"),
        *flow_aggregates(),
        F.min("event_date").alias("first_event"),
        F.max("event_date").alias("latest_event"),
    )
    return (
        clients.select("client_id")
        .join(account_stats, "client_id", "left")
        .join(activity_stats, "client_id", "left")
        .fillna(0, ["n_accounts", "n_facts"])
        .withColumns(
            {
                name: amount_or_zero(name)
                for name in ("positive_flows", "negative_flows")
            }
        )
        .withColumn(
            "first_event_interval_us",
            micros_between(col("first_registration"), col("first_event")),
        )
    )


def compute_onboarding_percentiles(
    accounts: DataFrame, clients: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute the exact median and 90th percentile of time to first event, per segment and registration quarter.

    Spark's exact percentiles buffer a whole group in memory. To avoid that, assign row numbers to all accounts in
    one distributed sort and look up each group's two percentiles by row number.
    """
    group_keys = ["customer_segment", "registration_quarter"]
    first_events = events.groupBy("dim_account_id").agg(
        F.min("event_date").alias("first_event")
    )
    onboarding_times = lookup_join(
        accounts.join(first_events, "dim_account_id", "left"), clients, ["client_id"]
    ).select(
        "customer_segment",
        trunc(to_date("registration_date"), "quarter").alias("registration_quarter"),
        micros_between(col("registration_date"), col("first_event")).alias("wait"),
        "dim_account_id",
    )
    numbered = add_row_numbers(
        onboarding_times,
        [*group_keys, asc_nulls_last("wait"), "dim_account_id"],
        "number",
    )
    report = numbered.groupBy(*group_keys).agg(
        count("*").alias("n_accounts"),
        count("wait").alias("n_measured"),
        count_if(col("wait") < 0).alias("n_negative"),
        F.min("number").alias("first_number"),
    )
    for name, percentile in (("median_us", 50), ("p90_us", 90)):
        # Nearest rank: ceil(n * p), 1-based. A group with no measurements uses its first row, where "wait" is null.
        row_number = col("first_number") + expr(
            f"greatest(n_measured * {percentile} - 1, 0) div 100"
        )
        values = numbered.select("number", col("wait").alias(name))
        report = report.withColumn("number", row_number).join(values, "number")
    return report.drop("number", "first_number")


def compute_cohort_retention(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the monthly share of active accounts per registration cohort, through the month of the last event."""
    account_cohorts = accounts.select(
        "dim_account_id", month_start("registration_date").alias("cohort_month")
    ).dropna()
    active_months = events.select(
        "dim_account_id", month_start("event_date").alias("month")
    ).distinct()
    # Keep unmatched events under a null cohort, because they can also determine the last month.
    cohort_activity = stage(
        active_months.join(account_cohorts, "dim_account_id", "left")
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("n_active"))
    )
    cohorts = (
        account_cohorts.groupBy("cohort_month")
        .agg(count("*").alias("cohort_size"))
        .withColumn("last_month", cohort_activity.agg(F.max("month")).scalar())
        .filter("cohort_month <= last_month")
    )
    month_offsets = explode(
        sequence(lit(0), calendar_months_between("cohort_month", "last_month"))
    )
    cohort_spine = cohorts.select(
        "cohort_month", month_offsets.alias("months_since"), "cohort_size"
    )
    active_counts = cohort_activity.select(
        "cohort_month",
        calendar_months_between("cohort_month", "month").alias("months_since"),
        "n_active",
    )
    return (
        cohort_spine.join(active_counts, ["cohort_month", "months_since"], "left")
        .fillna(0, ["n_active"])
        .withColumn("retention", col("n_active") / col("cohort_size"))
    )


def estimate_active_accounts(
    events: DataFrame, windows: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate each day's distinct active accounts over the trailing ``windows``, given in days.

    Events are scanned once to build one HyperLogLog sketch per day. The sketches are then merged per window.
    """
    daily_sketches = stage(
        events.groupBy(to_date("event_date").alias("active_day")).agg(
            hll_sketch_agg("dim_account_id", _HLL_LG_CONFIG_K).alias("accounts")
        )
    )
    age_days = datediff("event_day", "active_day")
    estimates = {
        f"active_{days}d": hll_sketch_estimate(
            hll_union_agg(when(age_days < days, col("accounts")), True)
        )
        for days in windows
    }
    daily_estimates = (
        daily_sketches.withColumn(
            "event_day",
            explode_date_range("active_day", date_add("active_day", max(windows) - 1)),
        )
        .groupBy("event_day")
        .agg(*(estimate.alias(name) for name, estimate in estimates.items()))
    )
    date_bounds = daily_sketches.agg(
        F.min("active_day").alias("first_day"), F.max("active_day").alias("last_day")
    )
    date_spine = date_bounds.select(
        explode_date_range("first_day", "last_day").alias("event_day")
    )
    return date_spine.join(daily_estimates, "event_day", "left").fillna(
        0, list(estimates)
    )


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each account's span of activity, which shows where a mistyped year would inflate the daily balances."""
    return compute_account_spans(Dataset(spark, data_dir).account_events)


def client_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each client across all accounts: time to first event, activity and flows."""
    dataset = Dataset(spark, data_dir)
    return summarize_clients(dataset.clients, dataset.accounts, dataset.timed_facts)


def onboarding_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how quickly accounts become active across customer segments and registration quarters."""
    dataset = Dataset(spark, data_dir)
    return compute_onboarding_percentiles(
        dataset.accounts, dataset.clients, dataset.account_events
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly account retention for each registration-month cohort."""
    dataset = Dataset(spark, data_dir)
    return compute_cohort_retention(dataset.accounts, dataset.events)


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active accounts for every day."""
    return estimate_active_accounts(Dataset(spark, data_dir).account_events)
