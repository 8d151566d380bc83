"""SparkSession setup and tuning. Job results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tallyhouse.filesystem import Folder

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a partition skewed by a high-volume account is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting the facts when every dimension partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording the Python call site of every expression triples the time it takes to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load runs more distinct stages than fit in the default codegen cache of 100 compiled classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The jobs add no JARs, and a per-session class loader would make every stream recompile its stages.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Sized so that a partition still fits in memory after compressed input expands severalfold in a shuffle.
INPUT_BYTES_PER_PARTITION = 256 * 2**20


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or start one. Without ``master``, spark-submit decides where it runs."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**DEFAULT_SPARK_CONF, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, *paths: str) -> None:
    """Set the shuffle partition count from the input size under ``paths``, unless it is already configured.

    Adaptive query execution (AQE) coalesces small partitions but never adds any, and Spark's default of 200 is far
    too low for terabytes of input.
    """
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        n_partitions = (
            sum(Folder(spark, path).size() for path in paths)
            // INPUT_BYTES_PER_PARTITION
        )
        spark.conf.set(
            "spark.sql.shuffle.partitions",
            max(n_partitions, spark.sparkContext.defaultParallelism),
        )


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that AQE will not coalesce.

    Use the session's count if configured. Otherwise use one partition per core, with Spark's default as the
    minimum on a cluster, which may still be scaling up.
    """
    if spark.conf.get("spark.sql.shuffle.partitions", None) is not None:
        return get_shuffle_partition_count(spark)
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, get_shuffle_partition_count(spark))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"
