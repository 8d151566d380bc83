"""Repair previously loaded data: duplicate facts, duplicate clients and quarantined rows.

Each repair first records what it is about to delete or move, and rewrites the table in which it detects the problem
last. This makes repairs idempotent: a rerun finds the same work after an interruption, and none after a success.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    regexp_count,
    struct,
    to_date,
    when,
)

from tallyhouse.operators.joins import lookup_join, anti_join
from tallyhouse.operators.shaping import union_all
from tallyhouse.operators.staging import new_scratch_path, scratch_scope, stage
from tallyhouse.plans.load.cleaning import (
    Dialect,
    get_invalid_rows,
    parse_export,
    get_valid_rows,
)
from tallyhouse.plans.load.derived import refresh_derived_tables, store_daily_balances
from tallyhouse.plans.quality.identity import find_duplicate_clients
from tallyhouse.schema import (
    ACCOUNTS,
    ADDRESSES,
    AMOUNT_COLUMNS,
    CLIENTS,
    DAILY_BALANCES,
    FACTS,
    TIMESTAMP_COLUMNS,
)
from tallyhouse.sources.dataset import Dataset, account_events
from tallyhouse.sources.tables import Table, open_output_table
from tallyhouse.sources.warehouse import Warehouse

_CLIENT_CHILD_TABLES = {
    "n_accounts": ACCOUNTS,
    "n_addresses": ADDRESSES,
    "n_facts": FACTS,
}
_RECOVERED_PREFIX = "recovered-"


def delete_duplicate_facts(
    warehouse: Warehouse, accounts: DataFrame, dates: DataFrame
) -> DataFrame:
    """Deduplicate facts, recompute daily balances, and return the facts deleted by this and earlier runs.

    Duplicates share a non-null account number, a non-null timestamp and both amounts. The fact with the lowest account
    key, then the lowest id, is kept; the others are quarantined with its id as ``kept_transaction_id``.
    """
    warehouse.check_build()
    facts = warehouse.table(FACTS)
    deleted_facts = warehouse.quarantine("deleted_facts")
    dedup_keys = ["account_id", "event_date", *AMOUNT_COLUMNS]
    with scratch_scope():
        account_numbers = accounts.select("dim_account_id", "account_id").dropna()
        events = stage(
            lookup_join(
                account_events(facts.read(), dates),
                account_numbers,
                ["dim_account_id"],
                "inner",
            )
        )
        kept_id = F.min(struct("dim_account_id", "transaction_id"))[
            "transaction_id"
        ].alias("kept_transaction_id")
        duplicate_groups = stage(
            events.groupBy(*dedup_keys)
            .agg(kept_id, count("*").alias("n"))
            .filter("n > 1")
        )
        duplicates = lookup_join(events, duplicate_groups, dedup_keys, "inner").filter(
            "transaction_id != kept_transaction_id"
        )
        duplicates = stage(duplicates.select(*FACTS.columns, "kept_transaction_id"))
        deleted_facts.append(duplicates, f"facts-{facts.version()}")
        if not duplicates.isEmpty():
            facts.rewrite(facts.read().join(duplicates, FACTS.id_column, "left_anti"))
    store_daily_balances(warehouse, dates)
    refresh_derived_tables(warehouse)
    return deleted_facts.read()


def unite_clients(warehouse: Warehouse) -> DataFrame:
    """Merge duplicate clients and return the stored mapping from each retired ``client_id`` to its surviving id.

    The surviving record takes each attribute's first non-null value in its duplicate group, and inherits all of the
    group's accounts, addresses and facts.
    """
    warehouse.check_build()
    clients = warehouse.table(CLIENTS)
    retired_clients = Table(warehouse.spark, f"{warehouse.path}/retired_clients")
    surviving_id = coalesce("surviving_id", "client_id")
    with scratch_scope():
        id_mapping = stage(find_duplicate_clients(clients.read()))
        retired_clients.append(id_mapping, f"clients-{clients.version()}")
        if not id_mapping.isEmpty():
            for table in map(warehouse.table, _CLIENT_CHILD_TABLES.values()):
                remapped = lookup_join(
                    table.read(), id_mapping, ["client_id"]
                ).withColumn("client_id", surviving_id)
                table.rewrite(remapped.drop("surviving_id"))
            first_non_nulls = [
                min_by(name, when(isnotnull(name), col("client_id")))
                for name in CLIENTS.attributes
            ]
            merged = (
                clients.read()
                .join(id_mapping, "client_id", "left")
                .groupBy(surviving_id)
                .agg(*first_non_nulls)
            )
            clients.rewrite(merged.toDF(*CLIENTS.columns))
    refresh_derived_tables(warehouse)
    return retired_clients.read()


def recover_rows(ledger: Table, quarantine: Table, dialect: Dialect) -> DataFrame:
    """Reparse quarantined rows with ``dialect`` and move those that are now valid into the typed ledger.

    Returns both recovered and still-quarantined rows, typed where possible, with their remaining ``problems``.
    """

    def read_recovered_rows() -> DataFrame | None:
        batches = [
            name for name in ledger.batches() if name.startswith(_RECOVERED_PREFIX)
        ]
        return ledger.read_batches(*batches) if batches else None

    def reparse_quarantine() -> DataFrame:
        return parse_export(quarantine.read().drop("problems"), dialect)

    with scratch_scope():
        parsed = stage(reparse_quarantine())
        valid_rows = get_valid_rows(parsed)
        recovered_rows = read_recovered_rows()
        new_rows = (
            valid_rows
            if recovered_rows is None
            else anti_join(valid_rows, recovered_rows, valid_rows.columns)
        )
        ledger.append(new_rows, f"{_RECOVERED_PREFIX}{uuid.uuid4().hex}")
        quarantine.rewrite(get_invalid_rows(parsed))
    return (
        read_recovered_rows()
        .withColumn("problems", lit(""))
        .unionByName(reparse_quarantine(), allowMissingColumns=True)
    )


def repair_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete duplicated and redelivered facts from a copy of the fact table, and report the outcome for each fact."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy([FACTS], output)
    store_daily_balances(warehouse, data.dates)
    deleted_facts = delete_duplicate_facts(warehouse, data.accounts, data.dates)

    fact_key = FACTS.id_column
    original_facts = data.timed_facts.select(
        fact_key, "dim_account_id", to_date("event_date").alias("balance_date")
    )
    return (
        lookup_join(original_facts, warehouse.read(DAILY_BALANCES), DAILY_BALANCES.key)
        .join(deleted_facts.select(fact_key, "kept_transaction_id"), fact_key, "left")
        .join(
            warehouse.read(FACTS).select(fact_key, lit(True).alias("stays")),
            fact_key,
            "left",
        )
        .select(
            fact_key,
            coalesce("kept_transaction_id", fact_key).alias("kept_transaction_id"),
            isnull("stays").alias("is_deleted"),
            "closing_balance",
        )
    )


def merge_duplicate_clients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge duplicate clients in a copy of the warehouse, and return clients with group sizes and child row counts."""
    warehouse = Dataset(spark, data_dir).working_copy(
        [CLIENTS, *_CLIENT_CHILD_TABLES.values()], output
    )
    surviving_ids = unite_clients(warehouse).select(
        col("surviving_id").alias("client_id")
    )
    clients = warehouse.read(CLIENTS)
    count_sources = {"group_size": surviving_ids.union(clients.select("client_id"))}
    count_sources |= {
        name: warehouse.read(spec) for name, spec in _CLIENT_CHILD_TABLES.items()
    }
    client_refs = union_all(
        df.select("client_id", lit(name).alias("count"))
        for name, df in count_sources.items()
    )
    counts = client_refs.groupBy("client_id").agg(
        *(count_if(col("count") == name).alias(name) for name in count_sources)
    )
    return clients.join(counts, "client_id")


def reprocess_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    twelve_hour: bool = True,
    zone_offsets: bool = True,
    two_digit_years_from: int | None = 1975,
) -> DataFrame:
    """Recover the export's quarantined rows whose dates have twelve-hour times, zone offsets or two-digit years."""
    output_dir = output or new_scratch_path(spark, "ledger")
    ledger, quarantine = (
        open_output_table(spark, output_dir, name) for name in ("ledger", "quarantine")
    )
    if not quarantine.exists():
        with scratch_scope():
            parsed = stage(parse_export(Dataset(spark, data_dir).export))
            ledger.replace(get_valid_rows(parsed))
            quarantine.replace(get_invalid_rows(parsed))

    dialect = Dialect(
        twelve_hour=twelve_hour,
        zone_offsets=zone_offsets,
        two_digit_years_from=two_digit_years_from,
    )
    return recover_rows(ledger, quarantine, dialect).select(
        "src_pos",
        *TIMESTAMP_COLUMNS,
        *AMOUNT_COLUMNS,
        regexp_count("problems", lit("unreadable")).alias("n_unreadable"),
        (col("problems") == "").alias("recovered"),
    )
