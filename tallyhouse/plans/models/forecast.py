"""Forecast the bank's daily event count and outflow several weeks ahead.

Spark aggregates the facts to one row per day, and the model is fitted on the full series: a trend scaled by weekly
and monthly seasonality. The latter captures salaries and standing orders, which fall on fixed days of the month.

A week's weight grows with the cumulative share of facts at its end. Recent weeks therefore count most, and the empty
years between a mistyped date and the real start of the data have almost no weight.
"""

from __future__ import annotations

from datetime import date, timedelta
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    get,
    lit,
    to_date,
    when,
)

from tallyhouse.functions.calendar import explode_date_range
from tallyhouse.functions.money import amount_or_zero, total
from tallyhouse.operators.shaping import single_row_df
from tallyhouse.operators.staging import stage
from tallyhouse.sources.dataset import Dataset

# Ridge penalty that shrinks each seasonal effect towards zero, in equivalent days of observations.
_SHRINKAGE = 1.0


def aggregate_active_days(events: DataFrame) -> DataFrame:
    """Compute the fact count, outflow count and total outflow for each ``event_day`` that has events."""
    is_outflow = col("available_balance_delta") < 0
    return events.groupBy(to_date("event_date").alias("event_day")).agg(
        count("*").alias("actual_facts"),
        count_if(is_outflow).alias("n_outflows"),
        total(when(is_outflow, col("available_balance_delta"))).alias("actual_outflow"),
    )


def fill_daily_activity(
    active_days: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the output of ``aggregate_active_days`` for every day in a date range, zero-filling missing days."""
    calendar = single_row_df(active_days.sparkSession).select(
        explode_date_range(lit(first_day), lit(last_day)).alias("event_day")
    )
    daily_activity = calendar.join(active_days, "event_day", "left").fillna(
        0, ["actual_facts", "n_outflows"]
    )
    return daily_activity.withColumn("actual_outflow", amount_or_zero("actual_outflow"))


def build_activity_forecast(
    events: DataFrame, start: date, days: int = 28
) -> DataFrame:
    """Forecast ``days`` days from ``start`` using only earlier events, and return the forecasts with the actuals.

    Outflow is forecast as the outflow count times the typical amount, so that one huge payment cannot distort it.
    """
    active_days = stage(aggregate_active_days(events))
    days_before_start = datediff(lit(start), "event_day")
    history = (
        active_days.filter(days_before_start > 0)
        .select(days_before_start, "actual_facts", "n_outflows", "actual_outflow")
        .collect()
    )
    n_history_days = 7 * ceil(max((row[0] for row in history), default=1) / 7)
    n_facts, n_outflows, outflow = series = np.zeros((3, n_history_days))
    for days_ago, *values in history:
        series[:, -days_ago] = values
    calendar = np.datetime64(start, "D") + np.arange(-n_history_days, days)
    forecasts = {
        "forecast_facts": _forecast_counts(n_facts, calendar),
        "forecast_outflow": _forecast_counts(n_outflows, calendar)
        * _median_weekly_mean_amount(n_outflows, outflow),
    }
    days_ahead = datediff("event_day", lit(start))
    actuals = fill_daily_activity(
        active_days, start, start + timedelta(days=days - 1)
    ).drop("n_outflows")
    return actuals.withColumns(
        {
            name: get(lit(values.round(2).tolist()), days_ahead)
            for name, values in forecasts.items()
        }
    )


def forecast_daily_activity(
    spark: SparkSession, data_dir: str, start: date | None = None, days: int = 28
) -> DataFrame:
    """Forecast the bank's daily event count and outflow for ``days`` days from ``start`` (default: today)."""
    return build_activity_forecast(
        Dataset(spark, data_dir).events, start or date.today(), days
    )


def _forecast_counts(counts: np.ndarray, calendar: np.ndarray) -> np.ndarray:
    """Extrapolate daily ``counts``, which must cover whole weeks, over the rest of ``calendar``."""
    levels = counts.reshape(-1, 7).mean(axis=1)
    weights = _week_weights(levels)
    midpoints = np.arange(len(levels)) * 7 + 3

    # Fit a linear trend to the weekly levels by median slope (Theil-Sen), which is robust to outlier weeks.
    lags = [
        lag
        for lag in (round(8 * 1.3**power) for power in range(40))
        if lag < len(levels)
    ]
    slopes = np.concatenate(
        [[], *((levels[lag:] - levels[:-lag]) / (7 * lag) for lag in lags)]
    )
    slope = _weighted_median(
        slopes, np.concatenate([[], *(weights[:-lag] for lag in lags)])
    )
    trend = np.maximum(
        _weighted_median(levels - slope * midpoints, weights**4)
        + slope * np.arange(len(calendar)),
        0,
    )

    def build_seasonal_features(day_idx: np.ndarray) -> np.ndarray:
        dates = calendar[day_idx]
        weekdays = dates.astype(int) % 7
        month_days = (dates - dates.astype("datetime64[M]")).astype(int)
        return (
            np.hstack([np.eye(7)[weekdays], np.eye(31)[month_days]])
            * trend[day_idx, None]
        )

    # Exclude weeks without events, since they carry no seasonal signal.
    train_idx = np.flatnonzero(np.repeat(levels, 7))
    forecast_idx = np.arange(len(counts), len(calendar))
    weighted_features = build_seasonal_features(train_idx).T * np.sqrt(
        weights[train_idx // 7]
    )
    penalty = np.eye(len(weighted_features)) * (
        _SHRINKAGE * trend[len(counts) - 1] ** 2 + 1e-9
    )
    effects = (
        np.linalg.pinv(weighted_features @ build_seasonal_features(train_idx) + penalty)
        @ weighted_features
        @ (counts[train_idx] - trend[train_idx])
    )
    return np.maximum(
        trend[forecast_idx] + build_seasonal_features(forecast_idx) @ effects, 0
    )


def _median_weekly_mean_amount(counts: np.ndarray, amounts: np.ndarray) -> float:
    """Return the weighted median of the weekly mean amounts."""
    weekly_counts, weekly_amounts = (
        values.reshape(-1, 7).sum(axis=1) for values in (counts, amounts)
    )
    is_active = weekly_counts > 0
    return _weighted_median(
        weekly_amounts[is_active] / weekly_counts[is_active],
        _week_weights(weekly_counts)[is_active],
    )


def _week_weights(levels: np.ndarray) -> np.ndarray:
    return (np.cumsum(levels) / (levels.sum() or 1)) ** 2


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted median, or 0 if ``values`` is empty."""
    if not len(values):
        return 0.0
    order = np.argsort(values, kind="stable")
    return float(
        values[order[np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)]]
    )
