"""Detect events that are anomalous for their account.

An account's baseline consists of counts and sums: log-scaled inflow and outflow amounts, and event counts per weekly
time slot. Each event is scored against a leave-one-out baseline, so an outlier cannot mask itself. Baselines of
accounts with little history are shrunk towards the pooled baseline of all accounts in the same currency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    hour,
    lit,
    log,
    log10,
    rint,
    signum,
    struct,
    to_date,
    try_divide,
    weekday,
    when,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import lag_value, with_window_measures
from tallyhouse.operators.staging import stage
from tallyhouse.plans.reports.statements import HISTORY_ORDER
from tallyhouse.schema import AMOUNT_COLUMNS, TIMESTAMP
from tallyhouse.sources.dataset import Dataset

# Scores measure surprisal in nats: a log amount with a z-score of +3 scores 4.5, and a time slot 55 times rarer
# than uniform scores 4.
AMOUNT_SCORE_THRESHOLD = 4.5
TIMING_SCORE_THRESHOLD = 4.0
# Added to the score when a rule matches: a misplaced decimal point, or an event before the account's registration.
EVIDENCE_SCORE = 10.0

# Six four-hour slots for weekdays and six for weekends.
_NUM_TIME_SLOTS = 12
# Weight of the currency-level prior in each account's baseline, as a pseudo-count of events.
_PRIOR_EVENTS = 4


def compute_anomaly_scores(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return every account event with an ``amount_score``, a ``timing_score`` and an overall ``score``.

    ``finding`` is the anomaly type, if any: ``decimal_slip`` (the delta differs from the reported balance change by a
    factor of 10, 100 or 1000), ``before_registration``, ``unusual_amount`` or ``unusual_time``.
    """
    features = _add_event_features(events)
    delta = col("available_balance_delta")
    raw_amount_score = (
        when(delta > 0, _amount_anomaly_score("in"))
        .when(delta < 0, _amount_anomaly_score("out"))
        .otherwise(0.0)
    )
    is_before_registration = col("event_date") < col("registration_date")
    scored = lookup_join(
        features, _compute_account_baselines(features, accounts), ["dim_account_id"]
    ).withColumns(
        {
            "amount_score": F.round(raw_amount_score, 3),
            "timing_score": F.round(_timing_anomaly_score(), 3),
            "evidence": when(_is_decimal_shift(), "decimal_slip").when(
                is_before_registration, "before_registration"
            ),
        }
    )

    amount_score = col("amount_score")
    timing_score = col("timing_score")
    score = (
        amount_score
        + timing_score
        + when(col("evidence").isNotNull(), EVIDENCE_SCORE).otherwise(0.0)
    )
    outlier_type = when(amount_score >= AMOUNT_SCORE_THRESHOLD, "unusual_amount").when(
        timing_score >= TIMING_SCORE_THRESHOLD, "unusual_time"
    )
    return scored.select(
        "transaction_id",
        "dim_account_id",
        "event_date",
        delta,
        amount_score,
        timing_score,
        F.round(score, 3).alias("score"),
        coalesce("evidence", outlier_type).alias("finding"),
    )


def score_unusual_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score facts against each account's usual amounts and timing to flag data entry errors and anomalies."""
    data = Dataset(spark, data_dir)
    return compute_anomaly_scores(data.account_events, data.accounts)


def _add_event_features(events: DataFrame) -> DataFrame:
    """Add each event's ``balance_before``, log amount (``size``) and weekly time ``slot``.

    An event at exactly midnight is treated as having no time of day, and gets a null slot.
    """
    history = events.select("dim_account_id", *HISTORY_ORDER, *AMOUNT_COLUMNS)
    lagged = with_window_measures(
        history,
        ["dim_account_id"],
        HISTORY_ORDER,
        balance_before=lag_value("available_balance"),
    )
    is_weekend = weekday(to_date("event_date")) >= 5
    slot = (hour("event_date") / 4).cast("int") + when(
        is_weekend, _NUM_TIME_SLOTS // 2
    ).otherwise(0)
    return lagged.withColumns(
        {
            "size": log(F.abs("available_balance_delta").cast("double")),
            "slot": when(
                col("event_date") != to_date("event_date").cast(TIMESTAMP), slot
            ),
        }
    )


def _compute_account_baselines(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's ``registration_date``, its ``own`` statistics and those of its currency (``peers``)."""
    aggregates = {
        f"slot_{slot}": count_if(col("slot") == slot) for slot in range(_NUM_TIME_SLOTS)
    }
    aggregates |= {"n": count("*"), "slotted": count("slot")}
    for direction, sign in (("in", 1), ("out", -1)):
        log_amount = when(signum("available_balance_delta") == sign, col("size"))
        moments = {
            "n": count(log_amount),
            "sum": F.sum(log_amount),
            "squares": F.sum(log_amount**2),
        }
        aggregates |= {f"{direction}_{name}": value for name, value in moments.items()}

    account_stats = events.groupBy("dim_account_id").agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    account_attributes = accounts.select(
        "dim_account_id", "acc_currency_code", "registration_date"
    )
    account_stats = stage(
        account_stats.join(account_attributes, "dim_account_id", "left")
    )
    # Weight accounts equally, so that the busiest one does not dominate the peer baseline.
    pooled = struct(*(F.sum(col(name) / col("n")).alias(name) for name in aggregates))
    peer_stats = account_stats.groupBy("acc_currency_code").agg(pooled.alias("peers"))
    return lookup_join(account_stats, peer_stats, ["acc_currency_code"]).select(
        "dim_account_id", "registration_date", struct(*aggregates).alias("own"), "peers"
    )


def _amount_anomaly_score(direction: str) -> Column:
    """Return half the squared z-score of the log amount, relative to the account's other events in that direction.

    Below-average amounts score less than 1, since every account pays small fees. An amount mistyped as too
    small is caught by the decimal shift check instead.
    """
    log_amount = col("size")
    n, total, sum_squares = (
        col(f"own.{direction}_{name}") for name in ("n", "sum", "squares")
    )
    peer_n, peer_total, peer_sum_squares = (
        col(f"peers.{direction}_{name}") for name in ("n", "sum", "squares")
    )
    effective_n = n - 1 + _PRIOR_EVENTS
    mean = (
        total - log_amount + _PRIOR_EVENTS * try_divide(peer_total, peer_n)
    ) / effective_n
    variance = (
        sum_squares
        - log_amount**2
        + _PRIOR_EVENTS * try_divide(peer_sum_squares, peer_n)
    ) / effective_n - mean**2
    # Floor the variance, so that about 10% variation is normal even for an account with constant amounts.
    score = (log_amount - mean) ** 2 / (2 * greatest(variance, lit(0.01)))
    return when(log_amount < mean, score / (1 + score)).otherwise(score)


def _timing_anomaly_score() -> Column:
    """Return the log ratio of the uniform probability to the account's probability for the time slot, floored at 0."""
    account_slot_count = get(
        array(*(f"own.slot_{slot}" for slot in range(_NUM_TIME_SLOTS))), "slot"
    )
    peer_slot_weight = get(
        array(*(f"peers.slot_{slot}" for slot in range(_NUM_TIME_SLOTS))), "slot"
    )
    peer_share = try_divide(peer_slot_weight, "peers.slotted")
    smoothed_share = (account_slot_count - 1 + _PRIOR_EVENTS * peer_share) / (
        col("own.slotted") - 1 + _PRIOR_EVENTS
    )
    return greatest(-log(smoothed_share * _NUM_TIME_SLOTS), lit(0.0))


def _is_decimal_shift() -> Column:
    balance_change = col("available_balance") - col("balance_before")
    log_ratio = F.abs(
        log10(
            try_divide(
                col("available_balance_delta").cast("double"),
                balance_change.cast("double"),
            )
        )
    )
    return rint(log_ratio).between(1, 3) & (F.abs(log_ratio - rint(log_ratio)) < 1e-9)
