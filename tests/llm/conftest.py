"""Fixtures for the corpus operators."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import settings


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that joins are planned as if both sides were large."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def assert_native():
    """Yield a function asserting that neither a result nor its staged DataFrames run Python on the executors."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    def assert_native_plans(result_df):
        for df in (*written_dfs, result_df):
            assert not re.search(
                "Python|Pandas|Arrow|ExistingRDD",
                df._jdf.queryExecution().sparkPlan().toString(),
            )

    with mock.patch.object(DataFrameWriter, "parquet", capture_write):
        yield assert_native_plans
