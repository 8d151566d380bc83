"""Incrementally maintain the tables derived from the fact table: daily balances and timed facts.

Each write uses the fact table version it covers as its batch id. A refresh applies all facts appended since
that version, even if they span multiple loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import build_range_predicate
from tallyhouse.operators.staging import scratch_scope, stage
from tallyhouse.plans.reports.balances import (
    ACCOUNT_KEY,
    compute_daily_balances,
    aggregate_daily_changes,
    restate_balances,
)
from tallyhouse.schema import DAILY_BALANCES, DATES, FACTS, TIMED_FACTS
from tallyhouse.sources.dataset import (
    Dataset,
    account_events,
    get_batch_events,
    timed_facts,
)
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse


def refresh_derived_tables(warehouse: Warehouse) -> None:
    """Refresh the derived tables that exist in the warehouse."""
    if warehouse.table(TIMED_FACTS).exists():
        store_timed_facts(warehouse)
    if warehouse.table(DAILY_BALANCES).exists():
        store_daily_balances(warehouse)


def store_timed_facts(warehouse: Warehouse) -> None:
    """Materialize facts with their event timestamps so reports can skip the date dimension join.

    Rows are sorted by account and time, which lets per-account aggregations complete within the scan.
    """
    table = warehouse.table(TIMED_FACTS)
    fact_version = warehouse.coverage()
    new_facts = warehouse.facts_missing_from(TIMED_FACTS)
    facts, write = (
        (warehouse.read(FACTS), table.replace)
        if new_facts is None
        else (new_facts, table.append)
    )
    sort_columns = ["dim_account_id", "event_date", "transaction_id"]
    write(
        timed_facts(facts, warehouse.read(DATES)).orderBy(*sort_columns), fact_version
    )


def store_daily_balances(warehouse: Warehouse, dates: DataFrame | None = None) -> None:
    """Materialize daily balances from the warehouse's facts, updating incrementally where possible.

    Event timestamps are looked up in ``dates``, which defaults to the warehouse's date dimension.
    """
    snapshot = warehouse.table(DAILY_BALANCES)
    fact_version = warehouse.coverage()
    new_facts = warehouse.facts_missing_from(DAILY_BALANCES)
    if new_facts is None:
        dataset = Dataset(warehouse.spark, warehouse.path)
        events = (
            dataset.account_events
            if dates is None
            else account_events(dataset.facts, dates)
        )
        snapshot.replace(
            compute_daily_balances(aggregate_daily_changes(events)), fact_version
        )
    elif fact_version not in snapshot.batches():
        with scratch_scope():
            refresh_snapshot(
                snapshot,
                get_batch_events(new_facts, dates or warehouse.read(DATES)),
                fact_version,
            )


def refresh_snapshot(
    snapshot: Table, new_events: DataFrame, batch_id: str
) -> DataFrame:
    """Idempotently merge new account events into the stored daily balances and return the new and restated days."""
    if batch_id in snapshot.batches():
        new_events = new_events.limit(0)
    daily_deltas = stage(aggregate_daily_changes(new_events))
    changes = stage(
        restate_balances(
            snapshot.read(build_range_predicate(daily_deltas, ACCOUNT_KEY)),
            daily_deltas,
        )
    )
    snapshot.upsert(changes.drop("change"), batch_id)
    return changes
