"""Tests that evaluate the models on held-out outcomes."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, pmod, when, xxhash64

from tallyhouse.plans.models import anomalies, clusters, dormancy, forecast, segments
from tallyhouse.sources.dataset import Dataset
from tests.helpers import collect_multiset, events, make_df, collect_tuples


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data(request, spark, test_data):
    return Dataset(spark, str(test_data / request.param))


@pytest.fixture
def typical(spark, typical_dir):
    return Dataset(spark, typical_dir)


def area_under_curve(scores, labels):
    differences = np.subtract.outer(scores[labels], scores[~labels])
    return (np.sign(differences).mean() + 1) / 2


def test_dormancy_beats_constant_baseline_with_one_month_of_history(spark, test_data):
    recent_events = Dataset(spark, str(test_data / "sf0.1")).account_events.where(
        "event_date >= '2023-09-01'"
    )
    result = dormancy.estimate_dormancy_risk(
        recent_events, date(2023, 10, 1)
    ).toPandas()
    probabilities = result.dormancy_probability.to_numpy()
    labels = result.went_dormant.to_numpy()
    assert np.mean((probabilities - labels) ** 2) < labels.var()


def test_dormancy_estimates_do_not_leak_future_data(typical):
    cutoff = date(2023, 10, 1)
    columns = ("dim_account_id", "dormancy_probability")
    pre_cutoff_events = typical.account_events.where(
        "event_date < '2023-10-01'"
    ).repartition(3)
    full_history_risk = dormancy.estimate_dormancy_risk(typical.account_events, cutoff)
    assert collect_multiset(
        dormancy.estimate_dormancy_risk(pre_cutoff_events, cutoff), *columns
    ) == collect_multiset(full_history_risk, *columns)


def test_dormancy_label_window_is_exactly_90_days(spark):
    last_event_times = {
        1: "2023-10-01",
        2: "2023-12-29 23:59:59.999999",
        3: "2023-12-30",
    }
    rows = [
        (account, time, 1, 1)
        for account, last_time in last_event_times.items()
        for time in ("2023-09-30 23:59:59", last_time)
    ]
    risk = dormancy.estimate_dormancy_risk(
        events(spark, *rows, (4, "2023-10-01", 1, 1)), date(2023, 10, 1)
    )
    assert sorted(collect_tuples(risk, "dim_account_id", "went_dormant")) == [
        (1, False),
        (2, False),
        (3, True),
    ]


def test_segment_accuracy_beats_majority_class_baseline(spark, data):
    rows = collect_tuples(segments.predict_customer_segment(spark, data.data_dir))
    label_counts = Counter(label for _, label, _ in rows if label is not None)
    assert len(rows) == data.clients.count() and {
        predicted for *_, predicted in rows
    } <= set(label_counts)
    n_correct = sum(label == predicted for _, label, predicted in rows)
    assert n_correct >= max(label_counts.values()) + 0.15 * label_counts.total()


def test_segment_prediction_does_not_leak_own_label(spark):
    def predict(*labels):
        rows = [
            (client, label, feature)
            for client, (label, feature) in enumerate(
                zip(labels, [1.0, 1.1, 1.2, 9.0, None], strict=True)
            )
        ]
        features_df = make_df(
            spark, "client_id bigint, customer_segment string, trait double", rows
        )
        return [
            predicted
            for *_, predicted in sorted(
                collect_tuples(segments.predict_segments(features_df))
            )
        ]

    assert predict("a", None, None, None, None) == [None, "a", "a", "a", "a"]
    assert predict("a", "a", "a", "only me", None) == ["a"] * 5
    assert (
        predict("b", "a", "a", "b", "b")[0]
        == predict("a", "a", "a", "b", "b")[0]
        == "a"
    )


def test_predicts_high_cardinality_segments_without_label_leakage(spark):
    def predict(first_label):
        rows = [
            (
                client,
                f"label {client // 8}" if client else first_label,
                *map(float, f"{client // 8:09b}"),
            )
            for client in range(300 * 8)
        ]
        ddl = "client_id bigint, customer_segment string, " + ", ".join(
            f"bit_{bit} double" for bit in range(9)
        )
        return dict(
            collect_tuples(
                segments.predict_segments(make_df(spark, ddl, rows)),
                "client_id",
                "predicted_segment",
            )
        )

    expected = {client: f"label {client // 8}" for client in range(300 * 8)}
    assert predict("label 0") == predict("label 299") == predict("only me") == expected


def test_clusters_are_compact_and_converged(spark, data):
    result = clusters.cluster_accounts(spark, data.data_dir).toPandas()
    points = np.log1p(
        np.abs(
            result[
                ["n_facts", "positive_flows", "negative_flows", "span_days"]
            ].to_numpy(float)
        )
    )
    points, cluster_ids = (points - points.mean(axis=0)) / points.std(
        axis=0
    ), result.cluster_id.to_numpy()
    assert set(cluster_ids) == set(range(5))
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == cluster_ids) >= 0.97
    assert ((points - centroids[cluster_ids]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_clustering_is_deterministic_and_handles_identical_accounts(spark, typical):
    first, second = (
        clusters.assign_account_clusters(df)
        for df in (typical.account_events, typical.account_events.repartition(3))
    )
    assert collect_multiset(first) == collect_multiset(second)
    history = [("2024-01-01 23:00", 5, None), ("2024-01-03", -2, None)]
    identical_histories = events(
        spark, *((account, *event) for account in (1, 2) for event in history)
    )
    assert collect_multiset(
        clusters.assign_account_clusters(identical_histories).drop("dim_account_id")
    ) == {(2, 5, -2, 2, 0): 2}


@pytest.mark.parametrize("mistyped_year", [2013, 1723])
def test_forecast_beats_recent_mean_baseline(spark, data, mistyped_year):
    # Inject a synthetic fact with a mistyped year.
    history = data.events.unionByName(
        events(spark, (1, f"{mistyped_year}-05-05", -9, 1)), allowMissingColumns=True
    )
    result = forecast.build_activity_forecast(history, date(2023, 11, 1)).toPandas()
    recent = forecast.fill_daily_activity(
        forecast.aggregate_active_days(history), date(2023, 10, 4), date(2023, 10, 31)
    ).toPandas()
    assert sorted(result.event_day) == [date(2023, 11, day) for day in range(1, 29)]
    forecast_period = data.events.where(
        "event_date >= '2023-11-01' AND event_date < '2023-11-29'"
    )
    assert result.actual_facts.sum() == forecast_period.count()
    assert result.forecast_facts.min() >= 0 >= result.forecast_outflow.max()

    # Skip outflow on small datasets: a few hundred payments are too few to show seasonality in amounts.
    for measure in (
        ["facts", "outflow"] if recent.actual_facts.sum() >= 5000 else ["facts"]
    ):
        actual = result[f"actual_{measure}"].astype(float)
        baseline = recent[f"actual_{measure}"].astype(float).mean()
        assert (actual - result[f"forecast_{measure}"]).abs().sum() < (
            actual - baseline
        ).abs().sum()


def test_forecast_trains_on_full_history(spark):
    start = date(2024, 1, 1)
    days = [
        datetime(2024, 1, 1) - timedelta(days_ago) for days_ago in range(1, 3 * 364)
    ]
    rows = [
        (1, day, -1, 0)
        for day in days
        for _ in range(22 if day.day == 15 and day.year < 2023 else 2)
    ]
    result = dict(
        collect_tuples(
            forecast.build_activity_forecast(events(spark, *rows), start),
            "event_day",
            "forecast_facts",
        )
    )
    assert result.pop(date(2024, 1, 15)) > 2 * max(result.values())


def test_forecast_does_not_leak_future_data(typical):
    start = date(2023, 11, 1)
    columns = ("event_day", "forecast_facts", "forecast_outflow")
    past_only_forecast = forecast.build_activity_forecast(
        typical.events.where("event_date < '2023-11-01'"), start
    )
    assert collect_multiset(past_only_forecast, *columns) == collect_multiset(
        forecast.build_activity_forecast(typical.events, start), *columns
    )


def test_injected_anomalies_score_highest(spark):
    # Two synthetic accounts with regular activity, one with amounts in the thousands, and four injected anomalies.
    # A small fee and an event without a time of day must not be flagged.
    rng = random.Random(10)
    weekdays = [
        day
        for day in (datetime(2023, 1, 2, 10) + timedelta(days) for days in range(400))
        if day.weekday() < 5
    ]
    rows, balance = [], 0
    for txn_id, day in enumerate([datetime(2022, 12, 30, 10), *weekdays], start=1):
        delta = -5000 if txn_id == 50 else -rng.randrange(40, 60)
        balance += delta
        rows.append(
            (
                1,
                day.replace(hour=2) if txn_id == 150 else day,
                delta * 100 if txn_id == 100 else delta,
                balance,
            )
        )
    rows += [(2, day, -rng.randrange(4000, 6000), None) for day in weekdays]
    rows += [
        (2, weekdays[9], "-0.35", None),
        (2, weekdays[9].replace(hour=0), -5000, None),
    ]
    ddl = "dim_account_id bigint, acc_currency_code string, registration_date timestamp_ntz"
    accounts = make_df(spark, ddl, [(1, "EUR", "2023-01-01"), (2, "EUR", None)])

    scores = anomalies.compute_anomaly_scores(events(spark, *rows), accounts).orderBy(
        desc("score")
    )
    findings = collect_tuples(scores, "transaction_id", "finding")
    assert dict(findings[:4]) == {
        1: "before_registration",
        50: "unusual_amount",
        100: "decimal_slip",
        150: "unusual_time",
    }
    assert len(findings) == len(rows) and not any(
        finding for _, finding in findings[4:]
    )


def test_detects_mistyped_amounts_in_stored_events(typical):
    # Inject synthetic data-entry errors and null out the reported balances, which would otherwise reveal them.
    is_mistyped = pmod(xxhash64("transaction_id"), lit(100)) == 0
    delta = col("available_balance_delta")
    corrupted_events = typical.account_events.where(delta != 0).withColumns(
        {
            "available_balance_delta": when(is_mistyped, delta * 100).otherwise(delta),
            "available_balance": lit(None).cast("decimal(18,2)"),
        }
    )
    scored = anomalies.compute_anomaly_scores(corrupted_events, typical.accounts)
    scored = scored.select("score", is_mistyped.alias("mistyped")).toPandas()
    assert np.isfinite(scored.score).all()
    assert area_under_curve(scored.score.to_numpy(), scored.mistyped.to_numpy()) > 0.85
