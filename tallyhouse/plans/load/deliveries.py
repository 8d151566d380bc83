"""Ingest delivered CSV files, each with its own header, and track the outcome of every line."""

from __future__ import annotations

import uuid
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyhouse.functions.money import amount_or_zero
from tallyhouse.functions.text import null_if_missing
from tallyhouse.operators.joins import anti_join
from tallyhouse.operators.ordering import add_row_numbers
from tallyhouse.operators.staging import (
    run_in_parallel,
    new_scratch_path,
    scratch_scope,
    stage,
)
from tallyhouse.plans.load.cleaning import (
    DEFAULT_DIALECT,
    Dialect,
    get_invalid_rows,
    parse_export,
    quarantine_invalid_rows,
    get_valid_rows,
)
from tallyhouse.plans.reports.balances import (
    compute_daily_balances,
    aggregate_daily_changes,
)
from tallyhouse.schema import EXPORT_COLUMNS
from tallyhouse.sources.csv_files import (
    MALFORMED,
    list_files,
    read_lines,
    split_records,
)
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import Table, open_output_table

FILES_PER_LOAD = 50_000


def scan_lines(lines: DataFrame, quarantine: Table) -> DataFrame:
    """Return well-formed records as a raw export with file name and line number, and quarantine malformed lines."""
    is_malformed = col(MALFORMED).isNotNull()
    # Number malformed lines last so that src_pos is contiguous for well-formed records.
    records = add_row_numbers(
        split_records(lines), [is_malformed, "file_name", "line_no"], "src_pos"
    )
    quarantine.replace(
        records.filter(is_malformed).select("file_name", "line_no", MALFORMED)
    )
    values = [null_if_missing(col(name)).alias(name) for name in EXPORT_COLUMNS]
    return records.filter(~is_malformed).select(
        "file_name", "line_no", "src_pos", *values
    )


def scan_folder(spark: SparkSession, folder: str, quarantine: Table) -> DataFrame:
    """Apply ``scan_lines`` to the CSV files in a folder."""
    return scan_lines(read_lines(spark, folder), quarantine)


def balances_from_lines(
    lines: DataFrame, output_dir: str, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Write daily balances per account number and quarantined lines to ``output_dir``, and return the balances."""
    spark = lines.sparkSession
    ledger = quarantine_invalid_rows(
        parse_export(split_records(lines), dialect),
        open_output_table(spark, output_dir, "quarantine"),
        ["account_id", "balance_event_date", "available_balance_delta"],
    )
    events = ledger.filter("account_id IS NOT NULL AND balance_event_date IS NOT NULL")
    changes = aggregate_daily_changes(
        events, account="account_id", time="balance_event_date"
    )
    return open_output_table(spark, output_dir, "daily_balances").replace(
        compute_daily_balances(changes, account="account_id")
    )


class DeliveryStore:
    """A typed ledger that ingests each delivered file exactly once, with a quarantine table and a file manifest.

    Files are identified by name and count as committed once listed in the manifest, which is written last. If a
    run is interrupted before that, the next run checks which files reached each table and appends only the rest.
    """

    def __init__(
        self, spark: SparkSession, path: str, dialect: Dialect = DEFAULT_DIALECT
    ):
        self.spark = spark
        self.dialect = dialect
        self.ledger = open_output_table(spark, path, "ledger")
        self.quarantine = open_output_table(spark, path, "quarantine")
        self.manifest = open_output_table(spark, path, "manifest")

    def load(self, lines: DataFrame) -> DataFrame:
        """Load the files that are not yet committed and return the full manifest."""
        run_id = uuid.uuid4().hex
        if self.manifest.exists():
            lines = anti_join(lines, self.manifest.read(), ["file_name"])
        with scratch_scope():
            records = stage(parse_export(split_records(lines), self.dialect))
            run_in_parallel(
                self.spark,
                lambda: self._add_new_files(
                    self.ledger, get_valid_rows(records), run_id
                ),
                lambda: self._add_new_files(
                    self.quarantine, get_invalid_rows(records), run_id
                ),
            )
            self.manifest.append(self._account_for(lines, records), run_id)
        return self.manifest.read()

    def load_folder(self, folder: str) -> DataFrame:
        """Load a folder's CSV files in batches of ``FILES_PER_LOAD``, without opening already committed files."""
        all_files = list_files(self.spark, folder)
        pending = (
            anti_join(all_files, self.manifest.read(), ["file_name"])
            if self.manifest.exists()
            else all_files
        )
        with scratch_scope():
            patterns = (
                file.pattern
                for file in stage(pending.select("pattern")).toLocalIterator()
            )
            while True:
                batch_patterns = list(islice(patterns, FILES_PER_LOAD))
                with scratch_scope():
                    manifest = self.load(read_lines(self.spark, batch_patterns))
                if len(batch_patterns) < FILES_PER_LOAD:
                    return manifest

    def _unlisted_runs(self, table: Table) -> set[str]:
        return table.batches() - self.manifest.batches()

    def _add_new_files(self, table: Table, df: DataFrame, run_id: str) -> None:
        if interrupted_runs := self._unlisted_runs(table):
            df = anti_join(df, table.read_batches(*interrupted_runs), ["file_name"])
        table.append(df, run_id)

    def _account_for(self, lines: DataFrame, records: DataFrame) -> DataFrame:
        """Build the manifest rows. Loaded rows are counted from the stored ledger so the counts verify the load."""
        is_malformed = col(MALFORMED).isNotNull()
        source_stats = records.groupBy("file_name").agg(
            count("*").alias("n_records"),
            count_if(is_malformed).alias("n_malformed"),
            count_if(~is_malformed & (col("problems") != "")).alias("n_unreadable"),
        )
        loaded_stats = (
            self.ledger.read_batches(*self._unlisted_runs(self.ledger))
            .groupBy("file_name")
            .agg(
                count("*").alias("n_loaded"),
                F.sum("available_balance_delta").alias("delta_total"),
            )
        )
        files = (
            lines.select("file_name")
            .distinct()
            .join(source_stats, "file_name", "left")
            .join(loaded_stats, "file_name", "left")
        )
        count_columns = ["n_records", "n_malformed", "n_unreadable", "n_loaded"]
        return files.fillna(0, count_columns).withColumn(
            "delta_total", amount_or_zero("delta_total")
        )


def csv_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the delivered files in source order, mapping each file's header to the raw export schema."""
    return scan_lines(
        Dataset(spark, data_dir).export_lines,
        open_output_table(spark, output, "quarantine"),
    )


def load_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each delivered file into a typed ledger exactly once and return the manifest of per-file record counts."""
    return DeliveryStore(spark, output or new_scratch_path(spark, "deliveries")).load(
        Dataset(spark, data_dir).export_lines
    )


def csv_to_daily_balances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and store daily balances per account number from the delivered files."""
    return balances_from_lines(
        Dataset(spark, data_dir).export_lines,
        output or new_scratch_path(spark, "balances"),
    )
