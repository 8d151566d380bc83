"""Access to the input tables in a job's ``data_dir``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse import schema
from tallyhouse.operators.joins import build_range_predicate
from tallyhouse.operators.shaping import ensure_parallelism
from tallyhouse.operators.staging import run_in_parallel, new_scratch_path
from tallyhouse.schema import TableSpec
from tallyhouse.sources.warehouse import Warehouse

# Base file name of each warehouse table's Parquet extract.
EXTRACT_NAMES = {
    schema.CLIENTS: "wh_clients",
    schema.ADDRESSES: "wh_addresses",
    schema.ACCOUNTS: "wh_accounts",
    schema.DATES: "wh_dates",
    schema.FACTS: "wh_transactions",
}

_IS_ACCOUNT_EVENT = "dim_account_id IS NOT NULL AND event_date IS NOT NULL"


class Dataset:
    """A directory of lazily loaded input tables.

    The star schema is read from a warehouse in that directory, falling back to extracts such as
    ``wh_clients.parquet``. Other inputs are read from ``<name>.parquet``. Jobs treat ``data_dir`` as read-only.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._warehouse = Warehouse(spark, self.data_dir)
        self._warehouse.check_build()

    @property
    def export_scan(self) -> DataFrame:
        """The raw export (``src_pos`` and 19 string columns) without repartitioning, for jobs that mostly just scan."""
        return self._parquet("ledger_export", schema.EXPORT_DDL)

    @property
    def export(self) -> DataFrame:
        """The raw export, partitioned so that parsing uses all cores."""
        return ensure_parallelism(self.export_scan, "src_pos")

    @property
    def export_lines(self) -> DataFrame:
        """The source CSV files, one row per line."""
        lines = self._parquet(
            "export_lines", "file_name string, line_no bigint, line_text string"
        )
        return ensure_parallelism(lines, "file_name", "line_no")

    @property
    def staged_facts(self) -> DataFrame:
        """Facts with dimension keys, pending validation and ID assignment. ``load_pos`` defines their order."""
        return self._parquet(
            "staged_transactions",
            schema.FACTS.ddl.replace("transaction_id", "load_pos"),
        )

    @property
    def initial_balances(self) -> DataFrame:
        """Manually maintained opening balances, which apply before each account's first fact."""
        ddl = f"dim_account_id bigint, initial_balance {schema.MONEY}, recorded_at {schema.TIMESTAMP}"
        return self._parquet("initial_balances", ddl)

    @property
    def exchange_rates(self) -> DataFrame:
        """Exchange rates in euros per currency unit, with IDs increasing in arrival order."""
        ddl = f"rate_id bigint, currency_code string, quoted_at {schema.TIMESTAMP}, eur_per_unit decimal(18,6)"
        return self._parquet("exchange_rates", ddl)

    @property
    def clients(self) -> DataFrame:
        return self.table(schema.CLIENTS)

    @property
    def addresses(self) -> DataFrame:
        return self.table(schema.ADDRESSES)

    @property
    def accounts(self) -> DataFrame:
        return self.table(schema.ACCOUNTS)

    @property
    def dates(self) -> DataFrame:
        return self.table(schema.DATES)

    @property
    def facts(self) -> DataFrame:
        return self.table(schema.FACTS)

    @property
    def timed_facts(self) -> DataFrame:
        """All facts with a nullable ``event_date``. Only facts not yet materialized with it need a join."""
        missing_facts = self._warehouse.facts_missing_from(schema.TIMED_FACTS)
        if missing_facts is None:
            return timed_facts(self.facts, self.dates)
        return self._warehouse.read(schema.TIMED_FACTS).unionByName(
            timed_facts(missing_facts, self.dates)
        )

    @property
    def events(self) -> DataFrame:
        """Facts with a non-null ``event_date``."""
        return self.timed_facts.filter("event_date IS NOT NULL")

    @property
    def account_events(self) -> DataFrame:
        """Facts with a non-null ``event_date`` and account key."""
        return self.timed_facts.filter(_IS_ACCOUNT_EVENT)

    def table(self, spec: TableSpec) -> DataFrame:
        table = self._warehouse.table(spec)
        return (
            table.read()
            if table.exists()
            else self._parquet(EXTRACT_NAMES[spec], spec.ddl)
        )

    def working_copy(
        self, specs: Sequence[TableSpec], output: str | None = None
    ) -> Warehouse:
        """Copy the given tables to a warehouse that a load can modify without affecting the originals.

        The copy is written to ``output``, or to a scratch directory by default. Tables already there are left as is.
        """
        warehouse = Warehouse(
            self.spark, output or new_scratch_path(self.spark, "warehouse")
        )
        missing = [spec for spec in specs if not warehouse.table(spec).exists()]
        run_in_parallel(
            self.spark,
            *(
                partial(warehouse.table(spec).replace, self.table(spec))
                for spec in missing
            ),
        )
        return warehouse

    def _parquet(self, name: str, ddl: str) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(f"{self.data_dir}/{name}.parquet")


def timed_facts(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Add ``event_date`` and ``has_date_row`` (true if the date key has a match, otherwise null) to each fact.

    The date dimension grows with the facts, so the join strategy is left to Spark, which also splits skewed
    partitions for hot keys such as midnight timestamps. Filtering on either column turns this into an inner join.
    """
    date_lookup = dates.select(
        "dim_date_id", "event_date", lit(True).alias("has_date_row")
    )
    return facts.join(date_lookup, "dim_date_id", "left").select(
        *facts.columns, "event_date", "has_date_row"
    )


def account_events(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Add ``event_date`` and return the facts that have both a timestamp and an account key."""
    return timed_facts(facts, dates).filter(_IS_ACCOUNT_EVENT)


def get_batch_events(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return ``account_events`` for a batch of facts, pruning the date dimension to the batch's key ranges."""
    return account_events(
        facts, dates.filter(build_range_predicate(facts, "dim_date_id"))
    )
