"""Predict each client's customer segment from their behaviour.

The model is Gaussian naive Bayes. It needs only counts and sums per segment, so it is fitted in one
aggregation, and a client's own contribution can be subtracted from those sums. Every prediction is therefore
leave-one-out, and one that contradicts the stored label is worth reviewing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    log,
    pmod,
    sequence,
    struct,
    when,
    year,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.staging import stage
from tallyhouse.plans.models.features import STABLE_DIGITS, standardize_features
from tallyhouse.sources.dataset import Dataset

# Segments are joined to clients in blocks of about this size, so no single task holds them all if free text
# makes the column high-cardinality.
_SEGMENTS_PER_BLOCK = 128
# Pseudo-count of average clients added to each segment, to stabilize the estimates for small segments.
_PRIOR_CLIENTS = 2


def build_client_features(
    clients: DataFrame, accounts: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return each client's stored ``customer_segment`` and numeric features, which are null where data is missing."""
    delta = col("available_balance_delta").cast("double")
    activity = facts.groupBy("client_id").agg(
        log(count("*")).alias("activity"),
        avg(log(delta)).alias("inflow_size"),
        avg(log(-delta)).alias("outflow_size"),
    )
    holdings = accounts.groupBy("client_id").agg(log(count("*")).alias("holdings"))
    client_attributes = clients.select(
        "client_id", "customer_segment", year("birth_date").alias("birth_year")
    )
    return client_attributes.join(activity, "client_id", "left").join(
        holdings, "client_id", "left"
    )


def predict_segments(features: DataFrame) -> DataFrame:
    """Return each client's ``predicted_segment``, which is null only if no other client has a label."""
    features = stage(features)
    feature_names = [
        name
        for name in features.columns
        if name not in ("client_id", "customer_segment")
    ]
    clients = features.withColumns(
        standardize_features(features, {name: col(name) for name in feature_names})
    )

    def aggregate_stats(name: str) -> Column:
        value = col(name)
        return struct(
            count(value).alias("n"),
            F.sum(value).alias("sum"),
            F.sum(value * value).alias("squares"),
        )

    segment_stats = stage(
        clients.filter("customer_segment IS NOT NULL")
        .groupBy(col("customer_segment").alias("label"))
        .agg(
            count("*").alias("size"),
            *(aggregate_stats(name).alias(name) for name in feature_names),
        )
    )
    n_blocks = segment_stats.count() // _SEGMENTS_PER_BLOCK + 1
    model = segment_stats.select(
        struct("*").alias("segment"),
        pmod(F.hash("label"), lit(n_blocks)).alias("block"),
    )
    log_posterior = F.round(
        _segment_log_posterior(col("segment"), feature_names), STABLE_DIGITS
    )
    replicated_clients = clients.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    scored = lookup_join(replicated_clients, model, ["block"]).withColumns(
        {"fit": log_posterior, "label": col("segment.label")}
    )
    best_segment = F.max(when(col("fit").isNotNull(), struct("fit", "label")))
    return scored.groupBy("client_id", "customer_segment").agg(
        best_segment["label"].alias("predicted_segment")
    )


def predict_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict customer segments from behaviour, to impute missing labels and identify suspect ones."""
    data = Dataset(spark, data_dir)
    return predict_segments(
        build_client_features(data.clients, data.accounts, data.facts)
    )


def _segment_log_posterior(segment: Column, feature_names: Sequence[str]) -> Column:
    """Return the client's unnormalized leave-one-out log posterior for a segment; null if it has no other clients."""
    is_member = segment["label"].eqNullSafe(col("customer_segment")).cast("int")
    log_posterior = log(segment["size"] - is_member)
    for name in feature_names:
        value, stats = col(name), segment[name]
        effective_n = stats["n"] - is_member + _PRIOR_CLIENTS
        mean = (coalesce(stats["sum"], lit(0.0)) - is_member * value) / effective_n
        variance = (
            coalesce(stats["squares"], lit(0.0)) - is_member * value**2 + _PRIOR_CLIENTS
        ) / effective_n - mean**2
        log_posterior -= coalesce(
            (log(variance) + (value - mean) ** 2 / variance) / 2, lit(0.0)
        )
    return log_posterior
