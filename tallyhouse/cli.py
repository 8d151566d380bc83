"""Command-line interface. Each command is a function whose parameters become its arguments and options."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import named_jobs
from tallyhouse.errors import TallyhouseError
from tallyhouse.operators.staging import stage
from tallyhouse.plans.load import (
    build,
    database,
    deliveries,
    derived,
    merges,
    publish,
    repairs,
    star,
)
from tallyhouse.plans.load.cleaning import DEFAULT_DIALECT, Dialect, parse_export
from tallyhouse.plans.quality import profiling
from tallyhouse.plans.reports import kpis
from tallyhouse.schema import DAILY_BALANCES, EXPORT_DDL, FACTS, TIMED_FACTS
from tallyhouse.session import build_session, tune_shuffle_partitions
from tallyhouse.sources.csv_files import read_export, read_lines
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.jdbc import CONNECTIONS, TRANSACTION_ROWS, Database
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import exports, facts
from tallyhouse.streaming.base import read_file_stream

EXPORT_STREAMS = {
    "ledger": exports.LedgerIngest,
    "distinct-events": exports.EventDeduplication,
    "fund-movement": exports.FundMovement,
    "latest-balance": exports.LatestBalance,
    "clients": exports.ClientUpserts,
}
FACT_STREAMS = {
    "daily-balances": facts.DailyBalances,
    "inactivity": facts.Inactivity,
    "spells": facts.ActivitySpells,
}

_HELP = {
    "export": "a CSV file or folder, or a .parquet table with src_pos",
    "warehouse": "the warehouse's folder",
    "data_dir": "a warehouse, or a folder of Parquet tables",
    "output": "the folder for what the job stores; without it, that is discarded at the end",
    "multiline": "whether values may hold line breaks; if not, a header may lack columns",
    "overwrite": "replace a finished warehouse",
    "strict": "fail on a bad row instead of setting it aside",
    "batch": "a name under which the load is applied once; by default its content's fingerprint",
    "properties": "a JSON file of connection properties, such as user and password",
    "enforce": "also declare references and text lengths",
    "declared_types": "give text columns their sizes, and let the database number rows that are added later",
    "balances": "also send the daily balances",
    "transaction_rows": "commit after at most so many rows",
    "twelve_hour": "accept times that end in AM or PM",
    "zone_offsets": "accept times that end in Z or an offset, and convert them to UTC",
    "two_digit_years_from": "accept two-digit years, as years of the century that starts with this one",
    "resume": "fill up the tables of a run that stopped, instead of creating them",
    "interval": 'keep running, with a batch every so often, such as "1 minute"',
    "export_stream": f"one of {', '.join(EXPORT_STREAMS)}",
    "fact_stream": f"one of {', '.join(FACT_STREAMS)}",
}
_INPUT_PATHS = {"export", "csv_path", "csv_folder", "inbox", "data_dir", "warehouse"}
_CHOICES = {"export_stream": EXPORT_STREAMS, "fact_stream": FACT_STREAMS}
_CONVERTERS: dict[str, Callable[[str], Any]] = {
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "Mapping[str, str]": lambda path: json.loads(
        Path(path).read_text(encoding="utf-8")
    ),
}


def profile(
    spark: SparkSession, export: str, multiline: bool = True
) -> dict[str, DataFrame]:
    """Show an export's first rows, column quality metrics and value formats."""
    export_df = _open_export(spark, export, multiline)
    stats_df = profiling.profile_column_quality(export_df).join(
        profiling.count_distinct_values(export_df), "column_name"
    )
    return {
        "First rows": profiling.preview_export(export_df).orderBy("head_position"),
        "Columns": stats_df.orderBy("position"),
        "Spellings": profiling.profile_value_formats(export_df).orderBy(
            "n_rows", ascending=False
        ),
    }


def dry_run(
    spark: SparkSession,
    export: str,
    multiline: bool = True,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Clean and model an export and print each table's shape, without writing any output."""
    return star.compute_star_schema_shapes(
        parse_export(_open_export(spark, export, multiline), dialect)
    )


def first_load(
    spark: SparkSession,
    csv_path: str,
    warehouse: str,
    overwrite: bool = False,
    strict: bool = False,
    multiline: bool = True,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Build a warehouse from a CSV export."""
    return build.build_from_csv(
        spark,
        csv_path,
        warehouse,
        overwrite=overwrite,
        strict=strict,
        multiline=multiline,
        dialect=dialect,
    )


def later_load(
    spark: SparkSession,
    export: str,
    warehouse: str,
    batch: str | None = None,
    multiline: bool = True,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Incrementally load an export into a warehouse and show the appended facts."""
    return merges.load_export(
        Warehouse(spark, warehouse),
        _open_export(spark, export, multiline),
        batch,
        dialect,
    )


def materialize(spark: SparkSession, warehouse: str) -> DataFrame:
    """Materialize timestamped facts and daily balances to speed up reports. Incremental loads keep them up to date."""
    target = Warehouse(spark, warehouse)
    target.check_build()
    derived.store_timed_facts(target)
    derived.store_daily_balances(target)
    return profiling.compute_table_shapes(
        {spec.name: target.read(spec) for spec in (TIMED_FACTS, DAILY_BALANCES)}
    )


def load_files(
    spark: SparkSession,
    csv_folder: str,
    target: str,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Load the CSV files in a folder that have not been loaded yet, and show the manifest."""
    return deliveries.DeliveryStore(spark, target, dialect).load_folder(csv_folder)


def file_balances(
    spark: SparkSession,
    csv_folder: str,
    target: str,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Write daily balances per account number directly from a folder of CSV files."""
    return deliveries.balances_from_lines(
        read_lines(spark, csv_folder), target, dialect
    )


def indicators(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Show a warehouse's four KPIs, as of today unless a date is given."""
    dataset = Dataset(spark, data_dir)
    timeline_df = stage(kpis.account_timeline(dataset.timed_facts))
    return {
        "Time to first event": kpis.time_to_first_event(dataset.accounts, timeline_df),
        "Fund movement": kpis.fund_movement(dataset.facts),
        "Longest inactivity": kpis.longest_inactivity(timeline_df),
        "Inactivity rank": kpis.inactivity_ranking(
            dataset.accounts, timeline_df, as_of
        ),
    }


def kpi_report(
    spark: SparkSession,
    export: str,
    folder: str,
    as_of: date | None = None,
    multiline: bool = True,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Write the four KPIs per account number directly from an export, as of today unless a date is given."""
    return kpis.write_kpi_report(
        _open_export(spark, export, multiline), as_of, folder, dialect
    )


def to_database(
    spark: SparkSession,
    data_dir: str,
    url: str,
    properties: Mapping[str, str] | None = None,
    connections: int = CONNECTIONS,
    transaction_rows: int = TRANSACTION_ROWS,
    balances: bool = False,
    enforce: bool = False,
    declared_types: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Create and populate the five star schema tables in the database at a JDBC URL."""
    tables = publish.star_tables(Dataset(spark, data_dir), balances)
    target = Database(spark, url, properties, connections, transaction_rows)
    return publish.publish(
        tables, target, enforce=enforce, resume=resume, declared_types=declared_types
    )


def load_database(
    spark: SparkSession,
    csv_folder: str,
    url: str,
    quarantine: str,
    properties: Mapping[str, str] | None = None,
    connections: int = CONNECTIONS,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Load a folder of CSV files into a database as the star schema and its daily balances."""
    target = Database(spark, url, properties, connections)
    return database.load_lines(
        read_lines(spark, csv_folder), target, quarantine, dialect
    )


def database_report(
    spark: SparkSession,
    url: str,
    folder: str,
    properties: Mapping[str, str] | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write the four KPIs for a warehouse hosted in a database, as of today unless a date is given."""
    return database.write_database_report(
        Database(spark, url, properties), folder, as_of
    )


def delete_repeats(spark: SparkSession, warehouse: str) -> DataFrame:
    """Delete duplicate and redelivered facts from a warehouse and show the deleted rows."""
    dataset = Dataset(spark, warehouse)
    return repairs.delete_duplicate_facts(
        Warehouse(spark, warehouse), dataset.accounts, dataset.dates
    )


def unite_clients(spark: SparkSession, warehouse: str) -> DataFrame:
    """Merge a warehouse's client records that refer to the same person and show the old-to-new id mapping."""
    return repairs.unite_clients(Warehouse(spark, warehouse))


def sql(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run Spark SQL over a warehouse's tables."""
    Warehouse(spark, warehouse).register_views()
    return spark.sql(statement)


def stream_exports(
    spark: SparkSession,
    export_stream: str,
    inbox: str,
    folder: str,
    interval: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Update a table from a Parquet file stream of raw export rows."""
    job = EXPORT_STREAMS[export_stream](spark, folder)
    job.start(
        read_file_stream(spark, inbox, EXPORT_DDL, files_per_batch), interval
    ).awaitTermination()
    return job.result()


def stream_facts(
    spark: SparkSession,
    fact_stream: str,
    inbox: str,
    folder: str,
    data_dir: str,
    interval: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Update a table from a Parquet file stream of facts, using a warehouse's date dimension for their dates."""
    job = FACT_STREAMS[fact_stream](spark, Dataset(spark, data_dir).dates, folder)
    job.start(
        read_file_stream(spark, inbox, FACTS.ddl, files_per_batch), interval
    ).awaitTermination()
    return job.result()


COMMANDS = {
    "profile": profile,
    "dry-run": dry_run,
    "build": first_load,
    "load": later_load,
    "materialize": materialize,
    "load-files": load_files,
    "file-balances": file_balances,
    "kpis": indicators,
    "kpi-report": kpi_report,
    "publish": to_database,
    "load-database": load_database,
    "database-report": database_report,
    "delete-repeats": delete_repeats,
    "unite-clients": unite_clients,
    "sql": sql,
    "stream-exports": stream_exports,
    "stream-facts": stream_facts,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its result and return the exit status."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    max_rows = args.pop("show")
    save_path = args.pop("save", None)
    if "dialect" in inspect.signature(command).parameters:
        dialect_options = {
            field.name: args.pop(field.name) for field in fields(Dialect)
        }
        args["dialect"] = Dialect(
            **dialect_options
            | {"missing_tokens": tuple(dialect_options["missing_tokens"])}
        )

    spark = SparkSession.getActiveSession() or build_session()
    tune_shuffle_partitions(
        spark, *(path for name, path in args.items() if name in _INPUT_PATHS)
    )
    try:
        result = command(spark, **args)
    except (TallyhouseError, AnalysisException) as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 1

    if save_path:
        result.write.parquet(save_path)
    elif isinstance(result, DataFrame):
        result.show(max_rows, truncate=False)
    else:
        for title, df in result.items():
            print(title)
            df.show(max_rows, truncate=False)
    return 0


def _open_export(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(EXPORT_DDL).parquet(path)
    return read_export(spark, path, multiline)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyhouse",
        description="Load ledger exports into a warehouse and report on it.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    jobs = commands.add_parser("run", help="Run one of the named jobs.").add_subparsers(
        required=True, metavar="JOB"
    )
    for group, handlers in ((commands, COMMANDS), (jobs, named_jobs())):
        for name, func in handlers.items():
            description = inspect.getdoc(func).replace("``", "")
            _configure_command(
                group.add_parser(
                    name, help=description.splitlines()[0], description=description
                ),
                func,
            )
    return parser


def _configure_command(
    parser: argparse.ArgumentParser, func: Callable[..., Any]
) -> None:
    signature = inspect.signature(func)
    for param in list(signature.parameters.values())[1:]:
        for cli_param in (
            inspect.signature(Dialect).parameters.values()
            if param.name == "dialect"
            else [param]
        ):
            _add_parameter(parser, cli_param)
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="print at most so many rows (default: 20)",
    )
    if signature.return_annotation == "DataFrame":
        parser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to a new Parquet folder instead",
        )
    parser.set_defaults(command=func)


def _add_parameter(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    name = param.name
    default = param.default
    help_text = _HELP.get(param.name, "")
    if default is param.empty:
        parser.add_argument(
            name, metavar=name, choices=_CHOICES.get(name), help=help_text
        )
        return

    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"nargs": "+"}
    else:
        kwargs = {
            "type": _CONVERTERS.get(param.annotation.removesuffix(" | None"), str)
        }
    help_text += "" if default is None else f" (default: {default})"
    parser.add_argument(
        f"--{name.replace('_', '-')}", default=default, help=help_text, **kwargs
    )
