"""Model a typed ledger as a star schema with four dimensions and a fact table.

Surrogate keys are consecutive and start at 1. Clients, accounts and addresses are numbered by first occurrence in the
export, timestamps chronologically. Clients are identified by exact name, and comparisons are null-safe.

These functions keep every variant of a client's or account's attributes, so that conflicts stay
visible. ``build`` resolves them before writing anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.calendar import calendar_attributes
from tallyhouse.operators.joins import first_per_key, lookup_join
from tallyhouse.operators.ordering import add_row_numbers
from tallyhouse.operators.shaping import explode_records, repartition_for_fanout
from tallyhouse.operators.staging import run_in_parallel, stage, stage_with_metric
from tallyhouse.plans.load.cleaning import (
    parse_export,
    quarantine_invalid_rows,
    parse_valid_rows,
)
from tallyhouse.schema import (
    ACCOUNTS,
    ADDRESS_ATTRIBUTES,
    ADDRESSES,
    AMOUNT_COLUMNS,
    CLIENT_ATTRIBUTES,
    CLIENTS,
    DATES,
    EXPORT_COLUMNS,
    FACTS,
)
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import open_output_table

# The ledger columns that define each dimension's grain. The holder's name is used instead of
# client_id, so that no dimension has to wait for the client keys.
CLIENT_VARIANT_COLUMNS = ["account_holder", *CLIENT_ATTRIBUTES]
ACCOUNT_VARIANT_COLUMNS = [
    "account_id",
    "account_holder",
    "registration_date",
    "acc_currency_code",
]
ADDRESS_VARIANT_COLUMNS = ["account_holder", *ADDRESS_ATTRIBUTES]

_FACT_SOURCE_COLUMNS = [
    "src_pos",
    *ACCOUNT_VARIANT_COLUMNS,
    "balance_event_date",
    *AMOUNT_COLUMNS,
]
_FACTS_PER_TILE = 2_000_000


def get_first_occurrences(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``, each with the ``src_pos`` of its first occurrence."""
    return df.groupBy(*columns).agg(F.min("src_pos").alias("src_pos"))


def get_first_variants(df: DataFrame, variant_columns: Sequence[str]) -> DataFrame:
    """Return the first variant in source order for each key, where the key is the first of ``variant_columns``."""
    return first_per_key(
        get_first_occurrences(df, variant_columns), variant_columns[:1], "src_pos"
    )


def assign_surrogate_keys(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Assign a surrogate ``key`` to each distinct combination of ``columns``, in order of first occurrence."""
    return add_row_numbers(get_first_occurrences(df, columns), ["src_pos"], key)


def build_client_keys(df: DataFrame) -> DataFrame:
    """Map each ``account_holder`` to a ``client_id``."""
    return assign_surrogate_keys(df, ["account_holder"], "client_id").drop("src_pos")


def with_client_id(df: DataFrame, clients: DataFrame) -> DataFrame:
    """Add ``client_id`` from a lookup table that is unique on ``account_holder``."""
    return lookup_join(
        df, clients.select("account_holder", "client_id"), ["account_holder"]
    )


def build_client_dimension(ledger: DataFrame) -> DataFrame:
    """Build one row per client name and attribute combination. Rows with the same name share a ``client_id``."""
    variants = stage(get_first_occurrences(ledger, CLIENT_VARIANT_COLUMNS))
    clients = with_client_id(variants, build_client_keys(variants))
    return clients.withColumnRenamed("account_holder", "name").select(*CLIENTS.columns)


def build_account_dimension(ledger: DataFrame) -> DataFrame:
    """Build one row per account number, holder, registration time and currency."""
    accounts = assign_surrogate_keys(
        ledger, ACCOUNT_VARIANT_COLUMNS, ACCOUNTS.id_column
    )
    return with_client_id(accounts, build_client_keys(accounts)).select(
        *ACCOUNTS.columns
    )


def build_address_dimension(ledger: DataFrame) -> DataFrame:
    """Build one row per client and address, including all-null addresses."""
    addresses = assign_surrogate_keys(
        ledger, ADDRESS_VARIANT_COLUMNS, ADDRESSES.id_column
    )
    return with_client_id(addresses, build_client_keys(addresses)).select(
        *ADDRESSES.columns
    )


def get_distinct_event_times(ledger: DataFrame) -> DataFrame:
    """Return the ledger's distinct event timestamps as ``event_date``."""
    return ledger.select(col("balance_event_date").alias("event_date")).distinct()


def build_date_dimension(event_times: DataFrame, start: int = 1) -> DataFrame:
    """Assign keys to distinct ``event_date`` values chronologically, nulls last, and add calendar attributes."""
    dates = add_row_numbers(
        event_times, [asc_nulls_last("event_date")], DATES.id_column, start
    )
    return dates.withColumns(calendar_attributes("event_date")).select(*DATES.columns)


def build_keyed_facts(
    ledger: DataFrame,
    accounts: DataFrame,
    dates: DataFrame,
    account_columns: Sequence[str] = ("account_id",),
    start: int = 1,
) -> DataFrame:
    """Convert ledger rows to facts. ``accounts`` must be unique on ``account_columns``.

    If the ledger has no ``client_id``, it is taken from ``accounts``. Accounts are joined first to keep string
    columns out of later shuffles.
    """
    foreign_keys = (
        ["dim_account_id"]
        if "client_id" in ledger.columns
        else ["dim_account_id", "client_id"]
    )
    facts = _with_date_id(
        lookup_join(
            ledger, accounts.select(*account_columns, *foreign_keys), account_columns
        ),
        dates,
    )
    return _assign_transaction_ids(facts, start=start).select(*FACTS.columns)


def build_fact_table(ledger: DataFrame, by_time: bool = False) -> DataFrame:
    """Build the fact table for this module's dimensions, numbered by event time if ``by_time`` is set.

    Accounts are joined on account number alone, so an account with two variants has each of its facts duplicated.
    """
    return _build_facts_with_lineage(
        stage(ledger.select(*_FACT_SOURCE_COLUMNS)), by_time
    ).select(*FACTS.columns)


def get_client_lineage(ledger: DataFrame, client_id: int) -> DataFrame:
    """Return one client's rows from ``build_fact_table``, each joined to its source ledger row."""
    ledger = stage(ledger.select(*_FACT_SOURCE_COLUMNS))
    facts = (
        _build_facts_with_lineage(ledger)
        .filter(col("client_id") == client_id)
        .drop(*AMOUNT_COLUMNS)
    )
    keys = ["transaction_id", "client_id", "dim_date_id", "dim_account_id"]
    return (
        facts.join(ledger, "src_pos")
        .select(*keys, *_FACT_SOURCE_COLUMNS)
        .drop("acc_currency_code")
    )


def compute_star_schema_shapes(parsed: DataFrame) -> DataFrame:
    """Return ``n_rows`` and ``n_columns`` for the input, its rejected rows and each star schema table.

    Counting needs no surrogate keys, so one aggregation over grouping sets sizes all dimensions in a single pass.
    """
    grains = {
        CLIENTS: CLIENT_VARIANT_COLUMNS,
        ACCOUNTS: ACCOUNT_VARIANT_COLUMNS,
        ADDRESSES: ADDRESS_VARIANT_COLUMNS,
        DATES: ["balance_event_date"],
    }
    columns = list(dict.fromkeys(name for grain in grains.values() for name in grain))
    # The last column of each grain is unique to it, so it identifies the grouping set.
    dimension = coalesce(
        *(when(grouping(grain[-1]) == 0, spec.name) for spec, grain in grains.items())
    )
    variants = (
        parsed.withColumn("sound", col("problems") == "")
        .groupingSets(
            [["sound", *grain] for grain in grains.values()], "sound", *columns
        )
        .agg(dimension.alias("dimension"), count("*").alias("n_events"))
    )
    per_account = variants.groupBy("dimension", "sound", "account_id").agg(
        count("*").alias("n_variants"), F.sum("n_events").alias("n_events")
    )

    n_events = col("n_events")
    n_variants = col("n_variants")
    is_valid = col("sound")
    in_dimension = {spec: col("dimension") == spec.name for spec in grains}
    shapes = [
        ("input", when(in_dimension[ACCOUNTS], n_events), EXPORT_COLUMNS),
        (
            "rejected",
            when(in_dimension[ACCOUNTS] & ~is_valid, n_events),
            EXPORT_COLUMNS,
        ),
        *(
            (spec.name, when(in_dimension[spec] & is_valid, n_variants), spec.columns)
            for spec in grains
        ),
        (
            "facts",
            when(in_dimension[ACCOUNTS] & is_valid, n_events * n_variants),
            FACTS.attributes,
        ),
    ]
    row_counts = per_account.agg(
        *(coalesce(F.sum(n_rows), lit(0)).alias(name) for name, n_rows, _ in shapes)
    )
    return row_counts.select(
        explode_records(
            {"table_name": name, "n_rows": col(name), "n_columns": len(cols)}
            for name, _, cols in shapes
        )
    )


def clean_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse the export and add ``client_id``. Invalid rows are quarantined, or raise an error if ``strict``."""
    parsed = parse_export(Dataset(spark, data_dir).export)
    ledger = quarantine_invalid_rows(
        parsed, open_output_table(spark, output, "quarantine"), strict=strict
    )
    return with_client_id(ledger, build_client_keys(ledger))


def dim_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the client dimension from the export."""
    return build_client_dimension(parse_valid_rows(Dataset(spark, data_dir).export))


def dim_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account dimension from the export."""
    return build_account_dimension(parse_valid_rows(Dataset(spark, data_dir).export))


def dim_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the address dimension from the export."""
    return build_address_dimension(parse_valid_rows(Dataset(spark, data_dir).export))


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the export's event timestamps."""
    return build_date_dimension(
        get_distinct_event_times(parse_valid_rows(Dataset(spark, data_dir).export))
    )


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the export, numbered in reverse file order."""
    return build_fact_table(parse_valid_rows(Dataset(spark, data_dir).export))


def fact_transactions_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the export, numbered by event time."""
    return build_fact_table(
        parse_valid_rows(Dataset(spark, data_dir).export), by_time=True
    )


def etl_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape of every table the export would produce, without writing anything."""
    return compute_star_schema_shapes(parse_export(Dataset(spark, data_dir).export))


def trace_client_facts(
    spark: SparkSession, data_dir: str, client_id: int = 1
) -> DataFrame:
    """Return one client's facts, each with its warehouse keys and its cleaned source row from the export."""
    return get_client_lineage(
        parse_valid_rows(Dataset(spark, data_dir).export), client_id
    )


def _build_facts_with_lineage(ledger: DataFrame, by_time: bool = False) -> DataFrame:
    clients, accounts, dates, (skewed_accounts, n_skewed) = run_in_parallel(
        ledger.sparkSession,
        lambda: build_client_keys(ledger),
        lambda: assign_surrogate_keys(
            ledger, ACCOUNT_VARIANT_COLUMNS, ACCOUNTS.id_column
        ).select("account_id", "dim_account_id"),
        lambda: build_date_dimension(get_distinct_event_times(ledger)),
        lambda: stage_with_metric(_find_high_fanout_accounts(ledger), count("*")),
    )
    events = _with_date_id(with_client_id(ledger, clients), dates)
    facts = (
        _salted_join_accounts(events, accounts, skewed_accounts)
        if n_skewed
        else lookup_join(events, accounts, ["account_id"])
    )
    return _assign_transaction_ids(facts, by_time)


def _salted_join_accounts(
    events: DataFrame, accounts: DataFrame, skewed_accounts: DataFrame
) -> DataFrame:
    """Join on account number, salting events by a hash of ``src_pos`` and replicating account variants per salt."""
    n_salts = coalesce("tiles", lit(1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = lookup_join(df, skewed_accounts, ["account_id"]).withColumn(
            "tile", salt
        )
        return repartition_for_fanout(
            salted.withColumn("tile", struct("account_id", "tile")).drop(
                "account_id", "tiles"
            ),
            "tile",
        )

    all_salts = explode(sequence(lit(0), n_salts - 1))
    return salt_and_repartition(events, pmod(xxhash64("src_pos"), n_salts)).join(
        salt_and_repartition(accounts, all_salts), "tile"
    )


def _find_high_fanout_accounts(ledger: DataFrame) -> DataFrame:
    """Find accounts whose join output (rows times variants) needs several task-sized salt buckets (``tiles``).

    Adaptive query execution detects skew from a join's input size, so it would miss skew caused by fan-out.
    """
    variant_counts = ledger.groupBy(*ACCOUNT_VARIANT_COLUMNS).count()
    n_salts = ceil(F.sum("count").cast("double") * count("*") / _FACTS_PER_TILE)
    return (
        variant_counts.groupBy("account_id")
        .agg(n_salts.alias("tiles"))
        .filter("tiles > 1")
    )


def _with_date_id(ledger: DataFrame, dates: DataFrame) -> DataFrame:
    events = ledger.withColumnRenamed("balance_event_date", "event_date")
    return lookup_join(
        events, dates.select("event_date", "dim_date_id"), ["event_date"]
    )


def _assign_transaction_ids(
    facts: DataFrame, by_time: bool = False, start: int = 1
) -> DataFrame:
    """Number facts in reverse file order (exports list the latest event first), or by event time if ``by_time``."""
    if by_time:
        facts = facts.select("event_date", "src_pos", *FACTS.attributes)
        order = [asc_nulls_last("event_date"), "src_pos", "dim_account_id"]
    else:
        facts = facts.select("src_pos", *FACTS.attributes)
        order = [desc("src_pos"), desc("dim_account_id")]
    return add_row_numbers(facts, order, FACTS.id_column, start)
