"""Incremental loads: merge an export or a batch of keyed facts into an existing warehouse.

Existing surrogate keys never change, and new ones start above the current maximum. Only new and changed rows are written.
Dimension merges compare content, so they are idempotent. Facts may contain legitimate duplicates, so they are
appended under a batch id, which defaults to the fingerprint of the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, struct, when

from tallyhouse.operators.constraints import mark_orphans
from tallyhouse.operators.joins import first_per_key, lookup_join, build_range_predicate
from tallyhouse.operators.ordering import add_row_numbers
from tallyhouse.operators.staging import run_in_parallel, scratch_scope, stage
from tallyhouse.plans.load import star
from tallyhouse.plans.load.cleaning import (
    DEFAULT_DIALECT,
    Dialect,
    get_invalid_rows,
    parse_export,
    parse_valid_rows,
    get_valid_rows,
)
from tallyhouse.plans.load.derived import refresh_derived_tables, refresh_snapshot
from tallyhouse.plans.reports.balances import (
    compute_daily_balances,
    aggregate_daily_changes,
)
from tallyhouse.schema import (
    ACCOUNTS,
    ADDRESSES,
    CLIENT_ATTRIBUTES,
    CLIENTS,
    DAILY_BALANCES,
    DATES,
    EVENT_KEY_COLUMNS,
    FACTS,
    STAR_TABLES,
    TableSpec,
)
from tallyhouse.sources.csv_files import MALFORMED
from tallyhouse.sources.dataset import Dataset, account_events
from tallyhouse.sources.tables import fingerprint, open_output_table
from tallyhouse.sources.warehouse import Warehouse

_DATE_KEY_COLUMNS = ["dim_date_id", "event_date"]


def merge_clients(
    warehouse: Warehouse, ledger: DataFrame, next_id: int | None = None
) -> DataFrame:
    """Upsert the latest attributes for each client name and return the written rows with their ``change`` type.

    If several existing clients share a name, the one with the smallest id is updated.
    """
    latest = stage(
        star.get_first_variants(ledger, star.CLIENT_VARIANT_COLUMNS).withColumnRenamed(
            "account_holder", "name"
        )
    )
    attributes = struct(*CLIENT_ATTRIBUTES)
    existing = first_per_key(
        lookup_join(warehouse.read(CLIENTS), latest, ["name"], "left_semi"),
        ["name"],
        "client_id",
    )
    joined = lookup_join(
        latest,
        existing.select("name", "client_id", attributes.alias("stored")),
        ["name"],
    )
    changed = joined.filter(~attributes.eqNullSafe(col("stored"))).drop("stored")

    is_existing = col("client_id").isNotNull()
    changes = add_row_numbers(
        changed,
        [is_existing, "src_pos"],
        "new_id",
        next_id or warehouse.next_id(CLIENTS),
    ).select(
        coalesce("client_id", "new_id").alias("client_id"),
        *CLIENTS.attributes,
        when(is_existing, "updated").otherwise("inserted").alias("change"),
    )
    warehouse.table(CLIENTS).upsert(changes.drop("change"))
    return changes


def append_new_accounts(warehouse: Warehouse, ledger: DataFrame) -> DataFrame:
    """Append and return the ledger's new account variants. The ledger's clients must be merged first."""
    return _append_new_variants(
        warehouse,
        ledger,
        _read_client_keys(warehouse),
        ACCOUNTS,
        warehouse.next_id(ACCOUNTS),
    )


def append_new_dates(warehouse: Warehouse, ledger: DataFrame) -> DataFrame:
    """Append the ledger's new event timestamps to the date dimension and return the added rows."""
    return _extend_date_dimension(warehouse, ledger, warehouse.next_id(DATES))[1]


def load_export(
    warehouse: Warehouse,
    export: DataFrame,
    batch_id: str | None = None,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Incrementally load a raw export: extend all dimensions, then append and return its facts.

    Invalid rows are quarantined, and events already in the warehouse are skipped. Daily balances are restated
    if that table exists. The load is idempotent, including when retried after an interruption.
    """
    if MALFORMED not in export.columns:
        export = export.withColumn(MALFORMED, lit(None).cast("string"))
    warehouse.check_build()
    fact_table = warehouse.table(FACTS)
    with scratch_scope():
        parsed = stage(parse_export(export, dialect))
        batch_id = batch_id or fingerprint(parsed.drop("src_pos"))
        if batch_id not in fact_table.batches():
            warehouse.quarantine("rows").append(get_invalid_rows(parsed), batch_id)
            fact_table.append(
                _extend_dimensions_and_build_facts(warehouse, get_valid_rows(parsed)),
                batch_id,
            )
    refresh_derived_tables(warehouse)
    return fact_table.read_batches(batch_id)


def append_facts(
    warehouse: Warehouse,
    staged_facts: DataFrame,
    batch_id: str | None = None,
    dimensions: Sequence[DataFrame] = (),
) -> DataFrame:
    """Idempotently append keyed facts in ``load_pos`` order and return them with their new ids.

    Facts that violate a foreign key are quarantined with their ``broken_references`` and do not consume an id.
    Foreign keys are checked against ``dimensions``, which defaults to the warehouse's dimension tables.
    """
    warehouse.check_build()
    fact_table = warehouse.table(FACTS)
    batch_id = batch_id or fingerprint(staged_facts)
    with scratch_scope():
        if batch_id not in fact_table.batches():
            validated = _check_foreign_keys(
                staged_facts,
                dimensions or [warehouse.read(parent) for parent in FACTS.parents],
            )
            is_rejected = size("broken_references") > 0
            numbered = add_row_numbers(
                validated,
                [is_rejected, "load_pos"],
                FACTS.id_column,
                warehouse.next_id(FACTS),
            )
            warehouse.quarantine("facts").append(
                numbered.filter(is_rejected).drop(FACTS.id_column), batch_id
            )
            fact_table.append(
                numbered.filter(~is_rejected).select(*FACTS.columns), batch_id
            )
    refresh_derived_tables(warehouse)
    return fact_table.read_batches(batch_id)


def upsert_clients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the export's clients into a copy of the client dimension and return every client with its change type."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy([CLIENTS], output)
    changes = merge_clients(warehouse, parse_valid_rows(dataset.export)).select(
        "client_id", "change"
    )
    return (
        warehouse.read(CLIENTS)
        .join(changes, "client_id", "left")
        .fillna({"change": "unchanged"})
    )


def merge_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the export's new accounts to a copy of the account dimension and return the merged table."""
    dataset = Dataset(spark, data_dir)
    columns = dict.fromkeys(
        ["src_pos", *star.CLIENT_VARIANT_COLUMNS, *star.ACCOUNT_VARIANT_COLUMNS]
    )
    warehouse, ledger = run_in_parallel(
        spark,
        lambda: dataset.working_copy([CLIENTS, ACCOUNTS], output),
        lambda: stage(parse_valid_rows(dataset.export).select(*columns)),
    )
    first_new_id = warehouse.next_id(ACCOUNTS)
    merge_clients(warehouse, ledger)
    append_new_accounts(warehouse, ledger)
    return warehouse.read(ACCOUNTS).withColumn(
        "is_new", col(ACCOUNTS.id_column) >= first_new_id
    )


def extend_dates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the export's new event timestamps to a copy of the date dimension and return the added rows."""
    dataset = Dataset(spark, data_dir)
    return append_new_dates(
        dataset.working_copy([DATES], output), parse_valid_rows(dataset.export)
    )


def incremental_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the export into a copy of the warehouse and return the appended facts."""
    dataset = Dataset(spark, data_dir)
    return load_export(dataset.working_copy(STAR_TABLES, output), dataset.export)


def append_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the staged facts to a copy of the fact table, enforcing foreign keys, and return the full table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy([FACTS], output)
    append_facts(
        warehouse,
        dataset.staged_facts,
        dimensions=[dataset.table(parent) for parent in FACTS.parents],
    )
    return warehouse.read(FACTS)


def refresh_daily_balances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the staged facts to the existing facts' daily balance snapshot and return the changed rows."""
    dataset = Dataset(spark, data_dir)
    snapshot = open_output_table(spark, output, DAILY_BALANCES.name, DAILY_BALANCES.key)
    if not snapshot.exists():
        snapshot.replace(
            compute_daily_balances(aggregate_daily_changes(dataset.account_events))
        )
    staged_facts = dataset.staged_facts
    dates = dataset.dates.filter(build_range_predicate(staged_facts, DATES.id_column))
    valid_facts = _check_foreign_keys(
        staged_facts, [dates, dataset.accounts, dataset.clients]
    ).filter(size("broken_references") == 0)
    return refresh_snapshot(
        snapshot, account_events(valid_facts, dates), fingerprint(staged_facts)
    )


def _check_foreign_keys(facts: DataFrame, dimensions: Sequence[DataFrame]) -> DataFrame:
    return mark_orphans(
        facts,
        {dimension.columns[0]: dimension for dimension in dimensions},
        "broken_references",
    )


def _get_min_ids(
    dimension: DataFrame, spec: TableSpec, columns: Sequence[str]
) -> DataFrame:
    """Return the smallest id for each combination of ``columns``, since a stored dimension may contain duplicates."""
    return dimension.groupBy(*columns).agg(F.min(spec.id_column).alias(spec.id_column))


def _read_client_keys(warehouse: Warehouse) -> DataFrame:
    return _get_min_ids(warehouse.read(CLIENTS), CLIENTS, ["name"]).withColumnRenamed(
        "name", "account_holder"
    )


def _append_new_variants(
    warehouse: Warehouse,
    ledger: DataFrame,
    clients: DataFrame,
    spec: TableSpec,
    next_id: int,
) -> DataFrame:
    variant_columns = {
        ACCOUNTS: star.ACCOUNT_VARIANT_COLUMNS,
        ADDRESSES: star.ADDRESS_VARIANT_COLUMNS,
    }[spec]
    incoming_variants = star.with_client_id(
        star.get_first_occurrences(ledger, variant_columns), clients
    )
    new_variants = lookup_join(
        incoming_variants, warehouse.read(spec), spec.attributes, "left_anti"
    )
    new_rows = add_row_numbers(
        new_variants, ["src_pos"], spec.id_column, next_id
    ).select(*spec.columns)
    warehouse.table(spec).append(new_rows)
    return new_rows


def _extend_date_dimension(
    warehouse: Warehouse, ledger: DataFrame, next_id: int
) -> tuple[DataFrame, DataFrame]:
    """Append missing dates and return the ledger's existing and new dates, so no other step has to read the dimension."""
    event_times = stage(star.get_distinct_event_times(ledger))
    # Semi-join the stored dates against the small incoming set, not the reverse, so Spark can avoid shuffling them.
    existing_dates = stage(
        lookup_join(
            warehouse.read(DATES).select(*_DATE_KEY_COLUMNS),
            event_times,
            ["event_date"],
            "left_semi",
        )
    )
    new_dates = star.build_date_dimension(
        lookup_join(event_times, existing_dates, ["event_date"], "left_anti"), next_id
    )
    warehouse.table(DATES).append(new_dates)
    return existing_dates, new_dates


def _get_stored_event_keys(
    facts: DataFrame, accounts: DataFrame, shared_dates: DataFrame
) -> DataFrame:
    """Return the keys of stored events that have an account number and a timestamp in ``shared_dates``.

    Few of an export's timestamps overlap with existing data. Because they are staged and their size is known, Spark
    can filter the fact table during the scan instead of shuffling it.
    """
    event_times = shared_dates.withColumnRenamed(
        "event_date", "balance_event_date"
    ).dropna()
    account_ids = accounts.select("dim_account_id", "account_id").dropna()
    return stage(
        facts.join(event_times, "dim_date_id")
        .join(account_ids, "dim_account_id")
        .select(*EVENT_KEY_COLUMNS)
        .distinct()
    )


def _extend_dimensions_and_build_facts(
    warehouse: Warehouse, ledger: DataFrame
) -> DataFrame:
    """Merge the ledger's clients, accounts, addresses and timestamps, and return its new facts without writing them."""
    spark = warehouse.spark
    next_ids = warehouse.next_ids(STAR_TABLES)
    existing_tables = [warehouse.read(spec) for spec in (FACTS, ACCOUNTS)]

    def merge_client_dimensions() -> DataFrame:
        merge_clients(warehouse, ledger, next_ids[CLIENTS])
        client_keys = stage(_read_client_keys(warehouse))
        append_variants = partial(_append_new_variants, warehouse, ledger, client_keys)
        run_in_parallel(
            spark,
            *(
                partial(append_variants, spec, next_ids[spec])
                for spec in (ACCOUNTS, ADDRESSES)
            ),
        )
        return client_keys

    def extend_dates_and_get_event_keys() -> tuple[DataFrame, DataFrame]:
        existing_dates, new_dates = _extend_date_dimension(
            warehouse, ledger, next_ids[DATES]
        )
        date_keys = _get_min_ids(existing_dates, DATES, ["event_date"]).unionByName(
            new_dates.select(*_DATE_KEY_COLUMNS)
        )
        return date_keys, _get_stored_event_keys(*existing_tables, existing_dates)

    clients, (dates, stored_event_keys) = run_in_parallel(
        spark, merge_client_dimensions, extend_dates_and_get_event_keys
    )
    return star.build_keyed_facts(
        star.with_client_id(
            lookup_join(ledger, stored_event_keys, EVENT_KEY_COLUMNS, "left_anti"),
            clients,
        ),
        accounts=_get_min_ids(warehouse.read(ACCOUNTS), ACCOUNTS, ACCOUNTS.attributes),
        dates=dates,
        account_columns=ACCOUNTS.attributes,
        start=next_ids[FACTS],
    )
