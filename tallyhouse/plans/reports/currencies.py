"""Flows converted to the base currency using daily exchange rates."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    struct,
    to_date,
    translate,
    trim,
    when,
)

from tallyhouse.functions.calendar import explode_date_range
from tallyhouse.functions.money import flow_rollup_aggregates, flow_aggregates
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.staging import stage
from tallyhouse.sources.dataset import Dataset

BASE_CURRENCY = "EUR"
_CURRENCY_CODE_COLUMN = "currency_code"


def forward_fill_daily_rates(quotes: DataFrame) -> DataFrame:
    """Return each currency's closing ``rate`` for every ``day`` from its first valid quote to its last.

    Forward-filling days without quotes turns an as-of join into an equi-join.
    """
    valid_quotes = (
        quotes.withColumn(
            _CURRENCY_CODE_COLUMN, _normalize_currency_code(_CURRENCY_CODE_COLUMN)
        )
        .dropna(subset=[_CURRENCY_CODE_COLUMN, "quoted_at"])
        .filter("eur_per_unit > 0")
    )
    closing_rates = valid_quotes.groupBy(
        _CURRENCY_CODE_COLUMN, to_date("quoted_at").alias("day")
    ).agg(max_by("eur_per_unit", struct("quoted_at", "rate_id")).alias("rate"))
    next_quote_day = lead("day").over(
        Window.partitionBy(_CURRENCY_CODE_COLUMN).orderBy("day")
    )
    rate_intervals = closing_rates.withColumn(
        "held_until", coalesce(date_sub(next_quote_day, 1), "day")
    )
    return rate_intervals.select(
        _CURRENCY_CODE_COLUMN,
        explode_date_range("day", "held_until").alias("day"),
        "rate",
    )


def convert_flows_to_base_currency(
    timed_facts: DataFrame, accounts: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return inflows and outflows in euros, per currency and in total.

    Each delta is rounded to cents after conversion. A foreign-currency fact stays unconverted if it has no date
    or is dated before the day of the currency's first quote.
    """
    rates = stage(forward_fill_daily_rates(quotes))
    last_quote_days = stage(
        rates.groupBy(_CURRENCY_CODE_COLUMN).agg(F.max("day").alias("last_day"))
    )
    account_currencies = accounts.select(
        "dim_account_id",
        _normalize_currency_code("acc_currency_code").alias(_CURRENCY_CODE_COLUMN),
    )
    facts = lookup_join(
        timed_facts,
        lookup_join(account_currencies, last_quote_days, [_CURRENCY_CODE_COLUMN]),
        ["dim_account_id"],
    )
    rate_day = when(isnotnull("event_date"), least(to_date("event_date"), "last_day"))
    rate = when(col(_CURRENCY_CODE_COLUMN) == BASE_CURRENCY, 1).otherwise(col("rate"))
    per_currency = stage(
        lookup_join(
            facts.withColumn("day", rate_day), rates, [_CURRENCY_CODE_COLUMN, "day"]
        )
        .withColumn("converted", F.round(col("available_balance_delta") * rate, 2))
        .groupBy(lit("currency").alias("level"), _CURRENCY_CODE_COLUMN)
        .agg(
            count("*").alias("n_facts"),
            count_if(rate.isNull()).alias("n_unconverted"),
            *flow_aggregates("converted"),
        )
    )
    count_aggs = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("n_facts", "n_unconverted")
    ]
    grand_total = per_currency.agg(
        lit("total").alias("level"), *count_aggs, *flow_rollup_aggregates()
    )
    eur_renames = {name: f"{name}_eur" for name in ("positive_flows", "negative_flows")}
    return per_currency.unionByName(
        grand_total, allowMissingColumns=True
    ).withColumnsRenamed(eur_renames)


def fund_movement_in_base_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total inflows and outflows in euros, converting each currency at its daily exchange rate."""
    dataset = Dataset(spark, data_dir)
    return convert_flows_to_base_currency(
        dataset.timed_facts, dataset.accounts, dataset.exchange_rates
    )


def _normalize_currency_code(column: str) -> Column:
    return translate(trim(column), ascii_lowercase, ascii_uppercase)
