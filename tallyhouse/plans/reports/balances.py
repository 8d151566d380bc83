"""Daily balances and the reports derived from them.

Every report first aggregates events by account and day. This limits even the busiest account to one row per
calendar day, so windows partitioned by account are safe from skew. Running totals are computed over active days
only, and idle days are forward-filled last, where needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    first,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    to_date,
    when,
)

from tallyhouse.functions.calendar import (
    explode_date_range,
    month_start,
    calendar_months_between,
)
from tallyhouse.functions.money import flow_aggregates, amount_or_zero, total
from tallyhouse.operators.joins import semi_join
from tallyhouse.operators.shaping import repartition_for_fanout
from tallyhouse.operators.staging import stage
from tallyhouse.plans.reports.dimensions import with_currency
from tallyhouse.schema import DAILY_BALANCES, MONEY_TOTAL
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import open_output_table

ACCOUNT_KEY = "dim_account_id"


def daily_window(key: str = ACCOUNT_KEY) -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by ``balance_date``.

    The input must have at most one row per key and day.
    """
    return Window.partitionBy(key).orderBy("balance_date")


def aggregate_daily_changes(
    events: DataFrame,
    *aggregates: Column,
    account: str = ACCOUNT_KEY,
    time: str = "event_date",
) -> DataFrame:
    """Compute the net ``balance_delta`` and any extra aggregates per account and active day (``balance_date``).

    Every event must have a non-null account and timestamp.
    """
    grouped = events.groupBy(account, to_date(time).alias("balance_date"))
    return grouped.agg(
        total("available_balance_delta").alias("balance_delta"), *aggregates
    )


def get_latest_opening_balances(initial_balances: DataFrame) -> DataFrame:
    """Return each account's latest non-null initial balance as ``opening``, breaking ties by highest amount."""
    valid_balances = initial_balances.dropna(subset=[ACCOUNT_KEY, "initial_balance"])
    latest = F.max(struct("recorded_at", "initial_balance"))
    return valid_balances.groupBy(ACCOUNT_KEY).agg(
        latest["initial_balance"].alias("opening")
    )


def compute_closing_balances(
    changes: DataFrame, openings: DataFrame | None = None, account: str = ACCOUNT_KEY
) -> DataFrame:
    """Add ``closing_balance`` and ``held_until`` to the output of ``aggregate_daily_changes``.

    Balances start from the account's row in ``openings``, or from 0. ``held_until`` is the day before the next
    change, or the ``balance_date`` itself on an account's last row.
    """
    opening = lit(0)
    if openings is not None:
        changes = changes.join(openings, account, "left")
        opening = amount_or_zero("opening")
    day_before_next = date_sub(lead("balance_date").over(daily_window(account)), 1)
    return changes.withColumns(
        {
            "closing_balance": (
                F.sum("balance_delta").over(daily_window(account)) + opening
            ).cast(MONEY_TOTAL),
            "held_until": coalesce(day_before_next, "balance_date"),
        }
    ).drop("opening")


def compute_daily_balances(
    changes: DataFrame, openings: DataFrame | None = None, account: str = ACCOUNT_KEY
) -> DataFrame:
    """Compute the daily starting balance, net change and closing balance from an account's first change to its last."""
    return _fill_idle_days(
        compute_closing_balances(
            repartition_for_fanout(changes, account), openings, account
        ),
        account,
    ).drop("is_idle")


def restate_balances(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows to upsert into a ``compute_daily_balances`` snapshot for new ``aggregate_daily_changes`` rows.

    The snapshot contains each day's net change and each account's opening balance, so historical facts are not
    reread. Only changed accounts are selected from it. Idle days are collapsed before any shuffle, including the
    one for that semi join.
    """
    balance_date = col("balance_date")
    stored_changes = semi_join(
        _extract_snapshot_changes(snapshot), changes, [ACCOUNT_KEY]
    )
    all_changes = stored_changes.unionByName(
        changes.withColumnRenamed("balance_delta", "new"), allowMissingColumns=True
    )
    merged_changes = (
        repartition_for_fanout(all_changes, ACCOUNT_KEY)
        .groupBy(ACCOUNT_KEY, balance_date)
        .agg(*(F.max(name).alias(name) for name in ("old", "new", "start")))
        .withColumn("balance_delta", amount_or_zero("old") + amount_or_zero("new"))
    )

    unbounded_window = daily_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    opening = amount_or_zero(first("start", ignorenulls=True).over(unbounded_window))
    stored_date = when(col("old").isNotNull(), balance_date)
    tracking_columns = {
        "stored_from": F.min(stored_date).over(unbounded_window),
        "stored_until": F.max(stored_date).over(unbounded_window),
        "close_moved": F.sum("new").over(daily_window()) != 0,
        "delta_moved": col("new") != 0,
    }
    restated = compute_closing_balances(merged_changes).withColumns(
        tracking_columns | {"closing_balance": col("closing_balance") + opening}
    )

    is_inserted = col("stored_from").isNull() | ~balance_date.between(
        col("stored_from"), col("stored_until")
    )
    is_updated = col("close_moved") | (col("delta_moved") & ~col("is_idle"))
    change_type = (
        when(is_inserted, "inserted").when(is_updated, "updated").alias("change")
    )
    return (
        _fill_idle_days(restated, ACCOUNT_KEY, *tracking_columns)
        .select(*DAILY_BALANCES.columns, change_type)
        .dropna(subset="change")
    )


def summarize_account_months(events: DataFrame) -> DataFrame:
    """Compute the flows and the opening, closing, minimum and average daily balance per account and month.

    Each closing balance is weighted by the days it is in effect within the month, which avoids generating idle days.
    """
    balances = compute_closing_balances(
        aggregate_daily_changes(events, *flow_aggregates())
    )
    month = col("statement_month")
    closing = col("closing_balance")
    n_days = (
        datediff(
            least("held_until", F.last_day(month)), greatest("balance_date", month)
        )
        + 1
    )
    changed_this_month = col("balance_date") >= month
    statements = (
        balances.withColumn(
            "months_on",
            explode(
                sequence(lit(0), calendar_months_between("balance_date", "held_until"))
            ),
        )
        .withColumn(
            "statement_month", add_months(month_start("balance_date"), "months_on")
        )
        .groupBy(ACCOUNT_KEY, month)
        .agg(
            F.sum(n_days).cast("int").alias("n_days"),
            total(when(changed_this_month, col("positive_flows"))).alias(
                "positive_flows"
            ),
            total(when(changed_this_month, col("negative_flows"))).alias(
                "negative_flows"
            ),
            max_by(closing, "balance_date").alias("closing_balance"),
            F.min(closing).alias("min_balance"),
            (F.sum(closing * n_days) / F.sum(n_days))
            .cast(MONEY_TOTAL)
            .alias("average_balance"),
        )
    )
    opening = (closing - col("positive_flows") - col("negative_flows")).alias(
        "opening_balance"
    )
    return statements.select(*statements.columns[:3], opening, *statements.columns[3:])


def compute_bank_position(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute accounts to date, overdrawn accounts, total deposits and total overdrafts per currency and day.

    An account affects these totals only on its active days. The increments are summed per currency and day and
    then accumulated into running totals, so the cost never scales with accounts times days.
    """
    currency = "acc_currency_code"
    closing = col("closing_balance")
    previous_closing = closing - col("balance_delta")
    increments = {
        "n_accounts": (row_number().over(daily_window()) == 1).cast("int"),
        "n_overdrawn": (closing < 0).cast("int") - (previous_closing < 0).cast("int"),
        "deposits": greatest(closing, lit(0)) - greatest(previous_closing, lit(0)),
        "overdrafts": least(closing, lit(0)) - least(previous_closing, lit(0)),
    }
    account_increments = with_currency(
        compute_closing_balances(aggregate_daily_changes(events)).withColumns(
            increments
        ),
        accounts,
    )
    daily_increments = stage(
        account_increments.groupBy(currency, "balance_date").agg(
            *(F.sum(name).alias(name) for name in increments)
        )
    )

    last_day = daily_increments.agg(F.max("balance_date")).scalar()
    held_until = coalesce(
        date_sub(lead("balance_date").over(daily_window(currency)), 1), last_day
    )
    running_totals = {
        name: F.sum(name).over(daily_window(currency)) for name in increments
    }
    return daily_increments.withColumns(
        running_totals | {"held_until": held_until}
    ).select(
        currency,
        explode_date_range("balance_date", "held_until").alias("balance_date"),
        *increments,
    )


def overdrafts(events: DataFrame, openings: DataFrame | None = None) -> DataFrame:
    """Return each period of consecutive days on which an account had a negative closing balance.

    ``is_open`` is true if the period includes the account's last balance date.
    """
    is_overdrawn = col("closing_balance") < 0
    balances = compute_closing_balances(
        aggregate_daily_changes(events), openings
    ).withColumns(
        {
            "recoveries": count_if(~is_overdrawn).over(daily_window()),
            "is_last": lead(ACCOUNT_KEY).over(daily_window()).isNull(),
        }
    )
    first_day = F.min("balance_date")
    last_day = F.max("held_until")
    overdraft_periods = balances.filter(is_overdrawn).groupBy(ACCOUNT_KEY, "recoveries")
    return overdraft_periods.agg(
        first_day.alias("first_day"),
        last_day.alias("last_day"),
        (datediff(last_day, first_day) + 1).alias("n_days"),
        F.min("closing_balance").alias("lowest_balance"),
        bool_or("is_last").alias("is_open"),
    ).drop("recoveries")


def daily_balances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every account's balances for each calendar day to ``mv_daily_balances`` and return them."""
    balances = compute_daily_balances(
        aggregate_daily_changes(Dataset(spark, data_dir).account_events)
    )
    return open_output_table(spark, output, DAILY_BALANCES.name).replace(balances)


def daily_balances_with_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily balances that start from the supplied initial balances instead of zero."""
    dataset = Dataset(spark, data_dir)
    return compute_daily_balances(
        aggregate_daily_changes(dataset.account_events),
        get_latest_opening_balances(dataset.initial_balances),
    )


def daily_net_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each account's deltas per active day. Omitting idle days makes this much smaller than the daily balances."""
    return aggregate_daily_changes(Dataset(spark, data_dir).account_events)


def opening_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the opening balance of each account with facts, and whether it was supplied or defaulted to 0."""
    dataset = Dataset(spark, data_dir)
    accounts = dataset.facts.select(ACCOUNT_KEY).dropna().distinct()
    return accounts.join(
        get_latest_opening_balances(dataset.initial_balances), ACCOUNT_KEY, "left"
    ).select(
        ACCOUNT_KEY,
        amount_or_zero("opening").alias("initial_balance"),
        isnotnull("opening").alias("is_supplied"),
    )


def monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account by month: opening and closing balance, flows, minimum and average daily balance."""
    return summarize_account_months(Dataset(spark, data_dir).account_events)


def daily_bank_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bank's total deposits and overdrafts per currency and day."""
    dataset = Dataset(spark, data_dir)
    return compute_bank_position(dataset.account_events, dataset.accounts)


def overdraft_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's overdraft periods, computing balances from its supplied opening balance."""
    dataset = Dataset(spark, data_dir)
    return overdrafts(
        dataset.account_events, get_latest_opening_balances(dataset.initial_balances)
    )


def _extract_snapshot_changes(snapshot: DataFrame) -> DataFrame:
    """Reduce a snapshot to the rows needed to rebuild it.

    Keeps every day with a non-zero delta (``old``), plus each account's first and last zero-delta day.
    ``start`` on an account's earliest row is its opening balance.
    """
    delta = col("balance_delta")
    balance_date = col("balance_date")
    collapsed = snapshot.groupBy(ACCOUNT_KEY, when(delta != 0, balance_date)).agg(
        array(F.min(balance_date), F.max(balance_date)).alias("ends"),
        F.max(delta).alias("old"),
        min_by("starting_balance", balance_date).alias("start"),
    )
    return collapsed.select(
        ACCOUNT_KEY,
        explode(array_distinct("ends")).alias("balance_date"),
        "old",
        "start",
    )


def _fill_idle_days(
    balances: DataFrame, account: str, *passthrough_columns: str
) -> DataFrame:
    """Forward-fill each ``compute_closing_balances`` row through ``held_until``, flagging added rows as ``is_idle``."""
    daily = balances.withColumn(
        "_starting", col("closing_balance") - col("balance_delta")
    )
    daily = daily.withColumn("_day", explode_date_range("balance_date", "held_until"))
    is_idle = col("_day") > col("balance_date")
    return daily.select(
        account,
        col("_day").alias("balance_date"),
        when(is_idle, col("closing_balance"))
        .otherwise(col("_starting"))
        .alias("starting_balance"),
        when(is_idle, 0).otherwise(col("balance_delta")).alias("balance_delta"),
        "closing_balance",
        is_idle.alias("is_idle"),
        *passthrough_columns,
    )
