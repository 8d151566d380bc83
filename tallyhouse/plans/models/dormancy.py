"""Predict account dormancy with a mixture model fitted on completed and ongoing (right-censored) activity gaps.

Each mixture *component* has a daily probability of activity and a daily probability of lapsing permanently. Mixture
weights are fitted by expectation maximisation from a uniform prior. An account's history gives its posterior over the
components, and hence the probability that it stays inactive. The model needs no labels that take a full horizon to
observe, so it works the same way for a month of history as for ten years.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    log,
    to_date,
    when,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.shaping import literal_table
from tallyhouse.operators.staging import stage
from tallyhouse.plans.reports.inactivity import DORMANCY_DAYS
from tallyhouse.sources.dataset import Dataset

# Component grid: activity from every other month to almost daily, and lapse from almost never to within about a year.
_ACTIVITY, _LAPSE = map(
    np.ravel,
    np.meshgrid(1 / (1 + np.exp(np.linspace(4, -4, 16))), np.geomspace(1e-5, 3e-3, 6)),
)
_PRIOR_ACCOUNTS = 50
_ITERATIONS = 100
# Day counts are bucketed on a log scale with this base, so a century of history has fewer than 50 values per column.
_BUCKET_LOG_BASE = 1.25
_HISTORY_COLUMNS = ("returns", "skipped_days", "idle_days")


def build_account_histories(
    events: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Summarize each account active before ``cutoff``, and flag whether it ``went_dormant`` for the whole horizon.

    ``returns`` counts completed gaps, ``skipped_days`` is their total of inactive days, and ``idle_days`` is the
    length of the ongoing gap.
    """
    active_days = events.select(
        "dim_account_id", datediff(lit(cutoff), to_date("event_date")).alias("age")
    ).distinct()
    days_ago = when(col("age") > 0, col("age"))
    histories = active_days.groupBy("dim_account_id").agg(
        _round_to_log_bucket(count(days_ago) - 1).alias("returns"),
        _round_to_log_bucket(
            F.max(days_ago) - F.min(days_ago) + 1 - count(days_ago)
        ).alias("skipped_days"),
        _round_to_log_bucket(F.min(days_ago) - 1).alias("idle_days"),
        (count_if(col("age").between(1 - horizon_days, 0)) == 0).alias("went_dormant"),
    )
    return histories.filter("idle_days IS NOT NULL")


def estimate_dormancy_risk(
    events: DataFrame, cutoff: date, horizon_days: int = DORMANCY_DAYS
) -> DataFrame:
    """Return each known account's probability of no events in the horizon from ``cutoff``, and the actual outcome.

    Only events before the cutoff affect the estimate. The model is fitted on all accounts, aggregated to a count per
    distinct bucketed history.
    """
    accounts = stage(build_account_histories(events, cutoff, horizon_days))
    history_counts = np.array(
        sorted(accounts.groupBy(*_HISTORY_COLUMNS).count().collect()), int
    ).reshape(-1, len(_HISTORY_COLUMNS) + 1)
    probabilities = _estimate_dormancy_probabilities(
        *history_counts.T[:, :, None], horizon_days
    ).round(6)
    records = (
        dict(zip(_HISTORY_COLUMNS, history), chance=prob)
        for history, prob in zip(history_counts.tolist(), probabilities.tolist())
    )
    model = literal_table(
        events.sparkSession,
        records,
        "returns int, skipped_days int, idle_days int, chance double",
    )
    return lookup_join(accounts, model, _HISTORY_COLUMNS).select(
        "dim_account_id", col("chance").alias("dormancy_probability"), "went_dormant"
    )


def predict_dormancy(
    spark: SparkSession,
    data_dir: str,
    cutoff: date | None = None,
    days: int = DORMANCY_DAYS,
) -> DataFrame:
    """Predict from past activity which accounts will be inactive for ``days`` days from ``cutoff`` (default: today)."""
    return estimate_dormancy_risk(
        Dataset(spark, data_dir).account_events, cutoff or date.today(), days
    )


def _round_to_log_bucket(days: Column) -> Column:
    return F.round(
        F.pow(lit(_BUCKET_LOG_BASE), F.round(log(_BUCKET_LOG_BASE, days + 1))) - 1
    ).cast("int")


def _inactivity_probability(days: np.ndarray) -> np.ndarray:
    """Return each component's probability of ``days`` consecutive inactive days, with or without a permanent lapse."""
    p_idle = (1 - _ACTIVITY) * (1 - _LAPSE)
    p_lapse_first = _LAPSE / (1 - p_idle)
    return p_lapse_first + (1 - p_lapse_first) * p_idle**days


def _estimate_dormancy_probabilities(
    n_gaps: np.ndarray,
    gap_days: np.ndarray,
    idle_days: np.ndarray,
    n_accounts: np.ndarray,
    horizon_days: int,
) -> np.ndarray:
    """Fit the mixture weights and return the probability that each ongoing gap lasts another ``horizon_days``.

    The array arguments are column vectors with one row per distinct history.
    """
    gap_log_likelihoods = (
        n_gaps * np.log(_ACTIVITY)
        + gap_days * np.log1p(-_ACTIVITY)
        + (n_gaps + gap_days) * np.log1p(-_LAPSE)
    )
    gap_likelihoods = np.exp(
        gap_log_likelihoods - gap_log_likelihoods.max(axis=1, keepdims=True)
    )
    likelihoods = gap_likelihoods * _inactivity_probability(idle_days)
    weights = np.ones(len(_ACTIVITY))
    for _ in range(_ITERATIONS):
        weights = weights * (
            n_accounts.ravel() / (likelihoods @ weights) @ likelihoods
        ) + _PRIOR_ACCOUNTS / len(weights)
    return (
        (gap_likelihoods * _inactivity_probability(idle_days + horizon_days))
        @ weights
        / (likelihoods @ weights)
    )
