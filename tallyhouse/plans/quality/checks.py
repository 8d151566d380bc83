"""Pre-load data quality checks. Each check is read-only and returns its findings as a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    length,
    lit,
    octet_length,
    signum,
    try_divide,
    when,
)

from tallyhouse.functions.money import flow_rollup_aggregates, flow_aggregates
from tallyhouse.functions.timestamps import has_year_last
from tallyhouse.operators.constraints import find_key_violations, mark_orphans
from tallyhouse.operators.ordering import last_non_null_before, with_window_measures
from tallyhouse.operators.shaping import explode_records, evaluate_once, union_all
from tallyhouse.plans.load.cleaning import (
    Dialect,
    is_too_long,
    parse_valid_rows,
    typed_value,
)
from tallyhouse.plans.load.star import ACCOUNT_VARIANT_COLUMNS, build_client_dimension
from tallyhouse.plans.reports.dimensions import with_currency
from tallyhouse.schema import (
    AMOUNT_COLUMNS,
    CLIENTS,
    EVENT_KEY_COLUMNS,
    EXPORT_TEXT_LIMITS,
    FACTS,
    MONEY_INTEGER_DIGITS,
    STAR_TABLES,
)
from tallyhouse.sources.dataset import EXTRACT_NAMES, Dataset


def build_primary_key_report(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Report null and duplicate primary keys. ``tables`` maps each table name to its DataFrame and key column."""
    return union_all(
        find_key_violations(df, key).select(lit(name).alias("table_name"), "*")
        for name, (df, key) in tables.items()
    )


def build_foreign_key_report(
    table_name: str, child: DataFrame, parents: Sequence[DataFrame]
) -> DataFrame:
    """Return one row per child row and orphaned foreign key. Each table's first column must be its primary key."""
    parents_by_key = {parent.columns[0]: parent for parent in parents}
    violations = mark_orphans(child, parents_by_key, "broken").withColumn(
        "column_name", explode("broken")
    )
    return violations.select(
        lit(table_name).alias("table_name"),
        col(child.columns[0]).alias("row_key"),
        "column_name",
        coalesce(
            *(when(col("column_name") == key, col(key)) for key in parents_by_key)
        ).alias("missing_key"),
    )


def find_oversized_values(export: DataFrame) -> DataFrame:
    """Return raw strings and amounts that exceed their warehouse column's size limit, reported as ``max_size``."""
    limits = EXPORT_TEXT_LIMITS | dict.fromkeys(AMOUNT_COLUMNS, MONEY_INTEGER_DIGITS)
    candidates = export.filter(
        greatest(*(octet_length(name) - limit for name, limit in limits.items())) > 0
    )
    values = explode_records(
        {
            "column_name": name,
            "max_size": limit,
            "raw_value": when(is_too_long(name), col(name)),
        }
        for name, limit in limits.items()
    )
    return candidates.select("src_pos", values).filter("raw_value IS NOT NULL")


def compute_account_fanout(ledger: DataFrame) -> DataFrame:
    """Return account numbers with multiple variants, and the extra facts and flows a join on the number would add."""
    variants = ledger.groupBy(*ACCOUNT_VARIANT_COLUMNS).agg(
        count("*").alias("n_events"), *flow_aggregates()
    )
    accounts = variants.groupBy("account_id").agg(
        count("*").alias("n_variants"),
        F.sum("n_events").alias("n_events"),
        *flow_rollup_aggregates(),
    )
    extra_variants = col("n_variants") - 1
    return accounts.filter(extra_variants > 0).select(
        "account_id",
        "n_variants",
        "n_events",
        (col("n_events") * extra_variants).alias("extra_facts"),
        (col("positive_flows") * extra_variants).alias("extra_inflow"),
        (col("negative_flows") * extra_variants).alias("extra_outflow"),
    )


def find_duplicate_events(ledger: DataFrame) -> DataFrame:
    """Return duplicate events in a typed ledger.

    Rows with a null account or timestamp cannot identify an event and are ignored.
    """
    return (
        ledger.dropna(subset=["account_id", "balance_event_date"])
        .groupBy(*EVENT_KEY_COLUMNS)
        .agg(
            count("*").alias("n_copies"),
            F.min("src_pos").alias("first_pos"),
            F.max("src_pos").alias("last_pos"),
        )
        .filter("n_copies > 1")
    )


def find_ambiguous_dates(export: DataFrame) -> DataFrame:
    """Return event dates that parse differently as month-first and day-first, with both parsed values.

    Exports are roughly chronological, so the nearest preceding unambiguous date indicates the likely format.
    """
    date_column = "balance_event_date"
    day_first = when(
        has_year_last(col(date_column)),
        typed_value(date_column, Dialect(day_first=True)),
    )
    parsed = export.select(
        "src_pos",
        evaluate_once(
            typed_value(date_column).alias("month_first"), day_first.alias("day_first")
        ),
    )
    is_ambiguous = col("month_first") != col("day_first")
    valid_dates = parsed.filter("month_first IS NOT NULL")
    valid_dates = valid_dates.withColumn(
        "certain", when(is_ambiguous, None).otherwise(col("month_first"))
    )

    time_gaps = {
        name: F.abs(col(name) - col("neighbour_time"))
        for name in ("month_first", "day_first")
    }
    return (
        with_window_measures(
            valid_dates, [], ["src_pos"], neighbour_time=last_non_null_before("certain")
        )
        .filter(is_ambiguous)
        .withColumn(
            "likely_day_first",
            coalesce(time_gaps["day_first"] < time_gaps["month_first"], lit(False)),
        )
        .drop("certain")
    )


def compute_amount_drift(
    stored: DataFrame, batch: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Measure the distribution drift between a batch's deltas and the stored deltas, per currency.

    Deltas are bucketed by sign and digit count, which exposes a misparsed decimal separator because it shifts every
    value by two buckets. ``distance`` is the total variation distance between the two distributions:
    0 if they are equal, 1 if they are disjoint, and null if either side has no facts.
    """
    currency = "acc_currency_code"
    delta = col("available_balance_delta")
    magnitude_bucket = signum(delta) * length(floor(F.abs(delta)).cast("string"))
    combined = union_all(
        facts.select(
            "dim_account_id",
            magnitude_bucket.alias("size_class"),
            lit(is_new).alias("is_new"),
        )
        for facts, is_new in ((stored, False), (batch, True))
    )
    account_counts = combined.groupBy("dim_account_id", "size_class").agg(
        count_if(~col("is_new")).alias("n_stored"), count_if("is_new").alias("n_batch")
    )
    count_columns = ("n_stored", "n_batch")
    totals = [F.sum(name).alias(name) for name in count_columns]
    histogram = (
        with_currency(account_counts, accounts)
        .groupBy(currency, "size_class")
        .agg(*totals)
    )

    stored_share, batch_share = (
        try_divide(name, F.sum(name).over(Window.partitionBy(currency)))
        for name in count_columns
    )
    bucket_drift = histogram.withColumn("shift", F.abs(batch_share - stored_share) / 2)
    return bucket_drift.groupBy(currency).agg(*totals, F.sum("shift").alias("distance"))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the export's client dimension and in the initial balances."""
    dataset = Dataset(spark, data_dir)
    return build_primary_key_report(
        {
            CLIENTS.name: (
                build_client_dimension(parse_valid_rows(dataset.export)),
                CLIENTS.id_column,
            ),
            "initial_balances": (dataset.initial_balances, "dim_account_id"),
        }
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the stored warehouse tables and the staged facts."""
    dataset = Dataset(spark, data_dir)
    tables = {spec: dataset.table(spec) for spec in STAR_TABLES}
    child_tables = [
        (EXTRACT_NAMES[spec], tables[spec], spec.parents)
        for spec in STAR_TABLES
        if spec.parents
    ]
    child_tables.append(("staged_transactions", dataset.staged_facts, FACTS.parents))
    return union_all(
        build_foreign_key_report(name, df, [tables[spec] for spec in parents])
        for name, df, parents in child_tables
    )


def check_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export values that exceed the warehouse's declared column sizes."""
    return find_oversized_values(Dataset(spark, data_dir).export_scan)


def check_account_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account numbers with multiple variants and measure the join fan-out they would cause in the fact build."""
    return compute_account_fanout(parse_valid_rows(Dataset(spark, data_dir).export))


def check_amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the magnitudes of staged and stored deltas to detect batch-wide parsing errors."""
    dataset = Dataset(spark, data_dir)
    return compute_amount_drift(dataset.facts, dataset.staged_facts, dataset.accounts)


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events in the export, even if their raw values are formatted differently."""
    return find_duplicate_events(parse_valid_rows(Dataset(spark, data_dir).export))


def ambiguous_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List event dates that could be month-first or day-first, and flag those that were probably misparsed."""
    return find_ambiguous_dates(Dataset(spark, data_dir).export)
