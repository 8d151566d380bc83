"""Track client attribute history as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct

from tallyhouse.operators.ordering import (
    lead_value,
    lag_value,
    running_count,
    with_window_measures,
)
from tallyhouse.operators.staging import stage
from tallyhouse.plans.load.cleaning import parse_valid_rows
from tallyhouse.schema import CLIENT_ATTRIBUTES
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import open_output_table


def build_client_versions(ledger: DataFrame) -> DataFrame:
    """Build one SCD2 version for each run of chronologically consecutive client events with identical attributes.

    Reverting to earlier values creates a new version. A version is valid from its first event until the next version
    starts; the current version has a null ``valid_to``. Rows with a null name or event time are ignored.
    """
    client_events = ledger.select(
        col("account_holder").alias("name"),
        col("balance_event_date").alias("valid_from"),
        "src_pos",
        struct(*CLIENT_ATTRIBUTES).alias("attributes"),
    ).dropna(subset=["name", "valid_from"])
    oldest_first = ["valid_from", desc("src_pos")]

    # Sorting reads its input twice, to sample and to shuffle; staging is cheaper than parsing again.
    with_previous = with_window_measures(
        stage(client_events), ["name"], oldest_first, before=lag_value("attributes")
    )
    changes = with_previous.filter(~col("attributes").eqNullSafe(col("before"))).drop(
        "before"
    )
    versions = with_window_measures(
        changes,
        ["name"],
        oldest_first,
        version_no=running_count(),
        valid_to=lead_value("valid_from"),
    )
    return versions.select(
        "name", "version_no", "attributes.*", "valid_from", "valid_to"
    )


def client_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the SCD2 history of every client in the export."""
    versions = build_client_versions(parse_valid_rows(Dataset(spark, data_dir).export))
    return open_output_table(spark, output, "client_history").replace(versions)
