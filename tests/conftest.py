"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tests.awkward_data import generate_edge_case_tables, write_tables

# The suite runs thousands of short stages, so the optimizing JIT compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir} {FAST_STARTUP_JVM_OPTIONS}",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Split even small tables into multiple partitions and slices, as large ones would be.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
            # Use a time zone with daylight saving to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that even small inputs are spread across all shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def test_data():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_dir(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return str(
        write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return str(write_tables(tmp_path_factory.mktemp("empty"), {}))
