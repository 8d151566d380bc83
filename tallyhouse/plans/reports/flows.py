"""Inflow and outflow reports by period, market and account.

Facts are pre-aggregated per account before any dimension join to reduce skew from high-volume accounts.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    dayofmonth,
    desc,
    explode,
    floor,
    greatest,
    grouping,
    hour,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lag,
    lit,
    log10,
    map_from_arrays,
    month,
    quarter,
    row_number,
    to_date,
    unix_date,
    weekday,
    when,
    year,
)

from tallyhouse.functions.calendar import month_start, weekday_name
from tallyhouse.functions.money import flow_rollup_aggregates, flow_aggregates, total
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.shaping import group_by_task
from tallyhouse.operators.staging import stage
from tallyhouse.plans.reports.dimensions import build_client_profiles, with_currency
from tallyhouse.schema import MONEY
from tallyhouse.sources.dataset import Dataset

PERCENTILES = (1, 25, 50, 75, 95, 99)

# A sketch of this size has a rank error below 0.04% with 99% confidence.
_SKETCH_SIZE = 8192


def aggregate_flows_by_period(timed_facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roll up flows per currency at each ``level``: month, quarter, year and currency. Null keys form groups too."""
    per_account = timed_facts.groupBy(
        "dim_account_id", month_start("event_date").alias("first_day")
    ).agg(count("*").alias("n_facts"), *flow_aggregates())
    rollup_aggs = [F.sum("n_facts").alias("n_facts"), *flow_rollup_aggregates()]
    monthly_flows = (
        with_currency(per_account, accounts)
        .groupBy("acc_currency_code", "first_day")
        .agg(*rollup_aggs)
        .withColumns(
            {
                "year": year("first_day"),
                "quarter": quarter("first_day"),
                "month": month("first_day"),
            }
        )
    )
    group_keys = ["acc_currency_code", "year", "quarter", "month"]
    level_labels = [
        when(grouping(name) == 0, name) for name in ("month", "quarter", "year")
    ]
    level = coalesce(*level_labels, lit("currency")).alias("level")
    rollup = monthly_flows.groupingSets(
        [group_keys[:depth] for depth in (4, 3, 2, 1)], *group_keys
    ).agg(level, *rollup_aggs)
    return rollup.select(
        "level", *group_keys, "n_facts", "positive_flows", "negative_flows"
    )


def aggregate_flows_by_market(
    facts: DataFrame, accounts: DataFrame, clients: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Aggregate flows by country, customer segment and currency, counting each event once.

    Facts are duplicated across dimension rows that share an ``account_id``, so only the first row is counted.
    """
    accounts_with_id = accounts.filter("account_id IS NOT NULL")
    first_rows = accounts_with_id.groupBy("account_id").agg(
        F.min("dim_account_id").alias("first_row")
    )
    account_lookup = lookup_join(accounts, first_rows, ["account_id"]).select(
        "dim_account_id",
        "acc_currency_code",
        (col("dim_account_id") > col("first_row")).alias("is_double"),
    )
    account_client_flows = facts.groupBy("dim_account_id", "client_id").agg(
        count("*").alias("n_facts"), *flow_aggregates()
    )
    deduplicated = lookup_join(
        account_client_flows, account_lookup, ["dim_account_id"]
    ).filter("is_double IS NOT TRUE")
    return (
        lookup_join(
            deduplicated,
            build_client_profiles(clients, addresses, ["country"]),
            ["client_id"],
        )
        .groupBy("country", "customer_segment", "acc_currency_code")
        .agg(
            F.sum("n_facts").alias("n_facts"),
            count_distinct("client_id").alias("n_clients"),
            *flow_rollup_aggregates(),
        )
    )


def aggregate_flows_by_weekday_and_hour(events: DataFrame) -> DataFrame:
    """Aggregate fact counts, distinct accounts and flows by weekday and hour. Subtotals have one or both keys null."""
    per_account = events.groupBy(
        weekday(to_date("event_date")).alias("weekday"),
        hour("event_date").alias("event_hour"),
        "dim_account_id",
    ).agg(count("*").alias("n_facts"), *flow_aggregates())
    activity_cube = per_account.cube("weekday", "event_hour").agg(
        F.sum("n_facts").alias("n_facts"),
        count_distinct("dim_account_id").alias("n_accounts"),
        *flow_rollup_aggregates(),
    )
    return activity_cube.select(
        weekday_name(col("weekday")).alias("weekday_name"), *activity_cube.columns[1:]
    )


def compute_rolling_flows(events: DataFrame, days: int = 30) -> DataFrame:
    """Compute fact counts and flows over the trailing ``days``, for each day on which an account was active."""
    daily_flows = events.groupBy(
        "dim_account_id", to_date("event_date").alias("event_day")
    ).agg(count("*").alias("n_facts"), *flow_aggregates())
    # Spark recomputes a sliding frame per row but updates an expanding one incrementally, so subtract two running sums.
    account_window = Window.partitionBy("dim_account_id").orderBy("day_number")
    cumulative_window, expired_window = (
        account_window.rangeBetween(Window.unboundedPreceding, end)
        for end in (0, -days)
    )
    rolling_sums = [
        (
            F.sum(name).over(cumulative_window)
            - coalesce(F.sum(name).over(expired_window), lit(0))
        ).alias(f"{name}_{days}d")
        for name in ("n_facts", "positive_flows", "negative_flows")
    ]
    return daily_flows.withColumn("day_number", unix_date("event_day")).select(
        "dim_account_id", "event_day", *rolling_sums
    )


def rank_accounts_by_turnover(
    events: DataFrame, accounts: DataFrame, top: int = 10
) -> DataFrame:
    """Return the ``top`` accounts by turnover per currency and month, including ties, with their turnover share.

    Turnover is the sum of absolute deltas. Filtering on rank lets Spark keep only each task's top rows before the
    window shuffle.
    """
    group_keys = ["acc_currency_code", "event_month"]
    turnovers = (
        events.groupBy("dim_account_id", month_start("event_date").alias("event_month"))
        .agg(total(F.abs("available_balance_delta")).alias("turnover"))
        .filter("turnover > 0")
    )
    turnovers = stage(with_currency(turnovers, accounts, "inner"))
    # Rank distinct amounts so that even a tie among millions of accounts is a single row.
    distinct_turnovers = turnovers.groupBy(*group_keys, "turnover").agg(
        count("*").alias("n_tied")
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("turnover"))
    top_turnovers = (
        distinct_turnovers.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top)
        .withColumn(
            "turnover_rank", F.sum("n_tied").over(rank_window) - col("n_tied") + 1
        )
        .filter(col("turnover_rank") <= top)
    )
    top_turnovers = lookup_join(
        top_turnovers,
        turnovers.groupBy(*group_keys).agg(F.sum("turnover").alias("overall")),
        group_keys,
    )
    share = col("turnover").cast("double") / col("overall").cast("double")
    return lookup_join(
        turnovers, top_turnovers, [*group_keys, "turnover"], "inner"
    ).select(
        *group_keys,
        "dim_account_id",
        "turnover",
        "turnover_rank",
        share.alias("turnover_share"),
    )


def find_recurring_payments(
    events: DataFrame, min_months: int = 3, tolerance_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_months`` equal payments spaced one month apart, within ``tolerance_days``.

    Typical matches are salaries, rent and subscriptions. An off-cycle payment of the same amount ends a run.
    ``is_fixed_day`` flags runs that always fall on the same day of the month.

    A randomly repeated amount matches a monthly cadence at most about 10% of the time. To limit false positives on
    high-volume accounts, the minimum run length grows by one month per tenfold increase in off-cycle repeats.
    """
    account_key = "dim_account_id"
    series_keys = ["dim_account_id", "available_balance_delta"]
    daily_counts = (
        events.filter("available_balance_delta != 0")
        .groupBy(*series_keys, to_date("event_date").alias("day"))
        .count()
    )
    series_window = Window.partitionBy(*series_keys).orderBy("day")
    is_off_cycle = (
        F.abs(datediff("day", add_months(lag("day").over(series_window), 1)))
        > tolerance_days
    )
    runs = stage(
        daily_counts.withColumn("is_off_beat", is_off_cycle)
        .withColumn("run", count_if("is_off_beat").over(series_window))
        .groupBy(*series_keys, "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("n_months"),
            F.sum("count").alias("n_facts"),
            (F.min(dayofmonth("day")) == F.max(dayofmonth("day"))).alias(
                "is_fixed_day"
            ),
        )
        .filter((col("run") > 0) | (col("n_months") >= min_months))
    )
    extra_months = floor(log10(greatest(count_if(col("run") > 0), lit(1))))
    min_run_lengths = runs.groupBy(account_key).agg(
        (min_months + extra_months).alias("needed")
    )
    candidate_runs = runs.filter(col("n_months") >= min_months)
    return (
        lookup_join(candidate_runs, min_run_lengths, [account_key])
        .filter("n_months >= needed")
        .drop("run", "needed")
    )


def estimate_amount_quantiles(
    facts: DataFrame, accounts: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of absolute inflow and outflow amounts per currency, within 0.1% rank error.

    KLL sketches of integer cents return amounts that occur in the data, which sketches of doubles would not.
    """
    group_keys = ["acc_currency_code", "direction"]
    delta = col("available_balance_delta")
    movements = with_currency(facts.filter(delta != 0), accounts).withColumns(
        {
            "direction": when(delta > 0, "in").otherwise("out"),
            "cents": (F.abs(delta) * 100).cast("bigint"),
        }
    )
    sketches = (
        group_by_task(movements, *group_keys)
        .agg(
            count("*").alias("n_facts"),
            kll_sketch_agg_bigint("cents", _SKETCH_SIZE).alias("sketch"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("n_facts").alias("n_facts"),
            kll_merge_agg_bigint("sketch", _SKETCH_SIZE).alias("sketch"),
        )
    )
    quantile_cents = kll_sketch_get_quantile_bigint(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    estimates = explode(map_from_arrays(lit(list(percentiles)), quantile_cents)).alias(
        "percentile", "cents"
    )
    amount = (col("cents") * lit(Decimal("0.01"))).cast(MONEY)
    return sketches.select("*", estimates).select(
        *group_keys, "percentile", "n_facts", amount.alias("amount")
    )


def fund_movement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inflows and outflows per currency by month, quarter, year and overall."""
    dataset = Dataset(spark, data_dir)
    return aggregate_flows_by_period(dataset.timed_facts, dataset.accounts)


def fund_movement_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flows by country, customer segment and currency."""
    dataset = Dataset(spark, data_dir)
    return aggregate_flows_by_market(
        dataset.facts, dataset.accounts, dataset.clients, dataset.addresses
    )


def weekday_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report account activity by weekday and hour, with subtotals."""
    return aggregate_flows_by_weekday_and_hour(Dataset(spark, data_dir).events)


def rolling_flows(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Track each account's inflow, outflow and number of events over the trailing days."""
    return compute_rolling_flows(Dataset(spark, data_dir).account_events, days)


def top_accounts_by_turnover(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """List the accounts with the highest turnover in each currency and month."""
    dataset = Dataset(spark, data_dir)
    return rank_accounts_by_turnover(dataset.account_events, dataset.accounts, top)


def recurring_payments(
    spark: SparkSession, data_dir: str, min_months: int = 3
) -> DataFrame:
    """Find each account's recurring monthly inflows and outflows, with the start and end date of each series."""
    return find_recurring_payments(Dataset(spark, data_dir).account_events, min_months)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of inflow and outflow amounts in each currency."""
    dataset = Dataset(spark, data_dir)
    return estimate_amount_quantiles(dataset.facts, dataset.accounts)
