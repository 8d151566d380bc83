"""Cluster accounts with k-means."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, lit, log1p, to_date

from tallyhouse.functions.money import flow_aggregates
from tallyhouse.operators.shaping import repartition_for_fanout
from tallyhouse.operators.staging import run_in_parallel, stage
from tallyhouse.plans.models.features import standardize_features
from tallyhouse.sources.dataset import Dataset

# k-means can converge to a poor local optimum, so train with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def build_account_features(events: DataFrame) -> DataFrame:
    """Compute each account's fact count, flows, and days between its first and last event."""
    day = to_date("event_date")
    return events.groupBy("dim_account_id").agg(
        count("*").alias("n_facts"),
        *flow_aggregates(),
        datediff(F.max(day), F.min(day)).alias("span_days"),
    )


def assign_account_clusters(events: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Return the output of ``build_account_features`` with a zero-based ``cluster_id``.

    The features span orders of magnitude, so they are log-transformed and standardized before clustering.
    """
    account_features = stage(build_account_features(events))
    if account_features.drop("dim_account_id").distinct().limit(2).count() < 2:
        # Spark's k-means fails with fewer than two distinct points.
        return account_features.withColumn("cluster_id", lit(0))

    log_features = {
        name: log1p(F.abs(col(name).cast("double")))
        for name in account_features.columns[1:]
    }
    feature_vector = array_to_vector(
        array(*standardize_features(account_features, log_features).values())
    ).alias("features")
    # Initial centroids are sampled per partition, so reproducibility needs deterministic partitioning and row order.
    training_data = (
        repartition_for_fanout(account_features, "dim_account_id")
        .sortWithinPartitions("dim_account_id")
        .select(feature_vector)
    )
    estimators = [
        KMeans(
            k=n_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster_id"
        )
        for seed in _SEEDS
    ]
    models = run_in_parallel(
        events.sparkSession,
        *(partial(estimator.fit, training_data) for estimator in estimators),
    )
    # Models with the same clusters differ in cost only by floating-point error; pick the first within tolerance.
    lowest_cost = min(model.summary.trainingCost for model in models)
    best_model = next(
        model
        for model in models
        if model.summary.trainingCost <= lowest_cost * (1 + 1e-9)
    )
    return best_model.transform(account_features.select("*", feature_vector)).drop(
        "features"
    )


def cluster_accounts(
    spark: SparkSession, data_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster accounts by activity, inflow, outflow and active span."""
    return assign_account_clusters(Dataset(spark, data_dir).account_events, clusters)
