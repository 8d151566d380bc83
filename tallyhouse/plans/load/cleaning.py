"""Parse and validate raw export text into a typed ledger.

A value is *missing* if it is null or one of the dialect's missing-value tokens, and *unparseable* if it is present but
is not a valid date, amount or flag for its column. An unparseable value rejects the entire row; it is never repaired.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    lit,
    min_by,
    split,
    struct,
    when,
)

from tallyhouse.errors import DataValidationError
from tallyhouse.functions.money import amount_overflows, parse_amount
from tallyhouse.functions.text import (
    MISSING_TOKENS,
    exceeds_length,
    is_present,
    parse_flag,
)
from tallyhouse.functions.timestamps import parse_timestamp, parse_extended_timestamp
from tallyhouse.operators.shaping import explode_records, evaluate_once
from tallyhouse.operators.staging import stage
from tallyhouse.schema import (
    AMOUNT_COLUMNS,
    EXPORT_COLUMNS,
    EXPORT_TEXT_LIMITS,
    EXPORT_TYPES,
    LEDGER_COLUMN_RENAMES,
    MONEY,
    TIMESTAMP,
    TIMESTAMP_COLUMNS,
)
from tallyhouse.sources.csv_files import MALFORMED
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import Table, open_output_table


@dataclass(frozen=True)
class Dialect:
    """Value formats of an export. See ``timestamps.parse_extended_timestamp`` for the last three settings."""

    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    thousands: str = "."
    decimal_mark: str = ","
    day_first: bool = False
    twelve_hour: bool = False
    zone_offsets: bool = False
    two_digit_years_from: int | None = None

    def timestamp(self, text: Column) -> Column:
        extended_options = (
            self.twelve_hour,
            self.zone_offsets,
            self.two_digit_years_from,
        )
        if any(extended_options):
            return parse_extended_timestamp(text, self.day_first, *extended_options)
        return parse_timestamp(text, self.day_first)


DEFAULT_DIALECT = Dialect()


# Cache these expressions: building them takes hundreds of JVM calls, and every job and micro-batch reuses them.
@cache
def has_value(name: str, dialect: Dialect = DEFAULT_DIALECT) -> Column:
    """Return true where the raw column is neither null nor a missing-value token."""
    return is_present(col(name), dialect.missing_tokens)


@cache
def typed_value(name: str, dialect: Dialect = DEFAULT_DIALECT) -> Column:
    """Parse the raw column to its target type, returning null for missing or unparseable values."""
    value = col(name)
    if EXPORT_TYPES[name] == TIMESTAMP:
        value = dialect.timestamp(value)
    elif EXPORT_TYPES[name] == MONEY:
        value = parse_amount(value, dialect.thousands, dialect.decimal_mark)
    elif EXPORT_TYPES[name] == "boolean":
        value = parse_flag(value)
    return when(has_value(name, dialect), value)


def is_too_long(name: str, dialect: Dialect = DEFAULT_DIALECT) -> Column:
    """Return true where a raw text or amount value exceeds the size of its warehouse column."""
    if name in AMOUNT_COLUMNS:
        return amount_overflows(col(name), dialect.thousands, dialect.decimal_mark)
    return exceeds_length(col(name), EXPORT_TEXT_LIMITS[name])


def parse_export(
    export: DataFrame,
    dialect: Dialect = DEFAULT_DIALECT,
    check_lengths: bool = False,
    required: Sequence[str] = (),
    exceeds_limit: Callable[[Column, int], Column] = exceeds_length,
) -> DataFrame:
    """Parse and validate every row of a batch or streaming export.

    Returns the 19 export columns typed and renamed to their ledger names; other columns pass through. ``problems``
    lists a row's validation errors (an empty string if valid), and ``raw`` holds an invalid row's original values.
    Unparseable values and malformed records are always errors; length and required-value checks are opt-in.
    ``exceeds_limit`` is the predicate used for the text length check.
    """
    columns_to_parse = [
        name for name, data_type in EXPORT_TYPES.items() if data_type != "string"
    ]
    values = {
        name: (
            _typed_column(name)
            if name in columns_to_parse
            else typed_value(name, dialect)
        )
        for name in EXPORT_COLUMNS
    }

    checks = {
        "malformed": (
            col(MALFORMED).isNotNull() if MALFORMED in export.columns else lit(False)
        )
    }
    checks |= {
        f"missing {name}": col(name).isNull() | ~has_value(name, dialect)
        for name in required
    }
    if check_lengths:
        checks |= {
            f"too long {name}": exceeds_limit(col(name), limit)
            for name, limit in EXPORT_TEXT_LIMITS.items()
        }
    flagged = export.withColumn(
        "_flaws", array(*(when(failed, message) for message, failed in checks.items()))
    )

    parse_errors = [
        when(_is_unparseable(name, dialect), f"unreadable {name}")
        for name in columns_to_parse
    ]
    problems = concat_ws(",", "_flaws", *parse_errors).alias("problems")
    validated = _with_typed_columns(flagged, columns_to_parse, dialect).select(
        "*", evaluate_once(problems)
    )
    return validated.select(
        *(name for name in export.columns if name not in EXPORT_TYPES),
        *(
            value.alias(LEDGER_COLUMN_RENAMES.get(name, name))
            for name, value in values.items()
        ),
        "problems",
        when(col("problems") != "", struct(*EXPORT_COLUMNS)).alias("raw"),
    )


def get_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the typed ledger: the rows from ``parse_export`` with no validation errors."""
    return parsed.filter(col("problems") == "").drop("problems", "raw", MALFORMED)


def get_invalid_rows(parsed: DataFrame) -> DataFrame:
    """Return the invalid rows from ``parse_export`` with lineage columns, raw values and a ``problems`` array."""
    invalid_rows = parsed.filter(col("problems") != "")
    return invalid_rows.select(
        *_lineage_columns(parsed), "raw.*", split("problems", ",").alias("problems")
    )


def parse_valid_rows(
    export: DataFrame, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Parse a raw export into a typed ledger, dropping invalid rows."""
    return get_valid_rows(parse_export(export, dialect))


def quarantine_invalid_rows(
    parsed: DataFrame,
    quarantine: Table,
    columns: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write invalid rows to ``quarantine`` and return the valid rows, parsing the input only once.

    ``columns`` selects which data columns the valid rows keep. With ``strict``, an invalid row raises an error instead.
    """
    staged = stage(
        parsed
        if columns is None
        else parsed.select(*_lineage_columns(parsed), *columns, "problems", "raw")
    )
    if strict:
        fail_on_rejects(get_invalid_rows(staged), "faulty rows")
    quarantine.replace(get_invalid_rows(staged))
    return get_valid_rows(staged)


def fail_on_rejects(rejects: DataFrame, description: str) -> None:
    """Raise ``DataValidationError`` if there are rejects, reporting the first one's ``src_pos`` and ``problems``."""
    n_rows, position, problems = rejects.agg(
        count("*"), F.min("src_pos"), min_by("problems", "src_pos")
    ).first()
    if n_rows:
        raise DataValidationError(
            f"the export has {n_rows} {description}; the first, at position {position}: {', '.join(problems)}"
        )


def convert_columns(
    export: DataFrame,
    columns: Sequence[str],
    error_table: Table,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Parse the given raw columns independently and count each row's parse failures in ``n_unreadable``.

    Writes the ``src_pos``, ``column_name`` and ``raw_value`` of each unparseable value to ``error_table``.
    """
    unparseable = struct(
        *(
            when(_is_unparseable(name, dialect), col(name)).alias(name)
            for name in columns
        )
    )
    values = [_typed_column(name).alias(name) for name in columns]
    converted = stage(
        _with_typed_columns(export, columns, dialect).select(
            "src_pos", *values, unparseable.alias("raw")
        )
    )
    failures = {name: col("raw")[name] for name in columns}
    error_records = explode_records(
        {"column_name": name, "raw_value": text} for name, text in failures.items()
    )
    error_table.replace(
        converted.select("src_pos", error_records).filter("raw_value IS NOT NULL")
    )
    n_failures = sum(text.isNotNull().cast("int") for text in failures.values())
    return converted.select("src_pos", *columns, n_failures.alias("n_unreadable"))


def parse_mixed_timestamps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the export's three mixed-format date columns and report unparseable values."""
    error_table = open_output_table(spark, output, "unreadable_timestamps")
    return convert_columns(
        Dataset(spark, data_dir).export, TIMESTAMP_COLUMNS, error_table
    )


def parse_locale_amounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the export's decimal-comma amounts into exact decimals and report unparseable values."""
    error_table = open_output_table(spark, output, "unreadable_amounts")
    return convert_columns(Dataset(spark, data_dir).export, AMOUNT_COLUMNS, error_table)


def _with_typed_columns(
    export: DataFrame, columns: Sequence[str], dialect: Dialect
) -> DataFrame:
    """Add typed columns alongside the raw ones, parsing each value only once regardless of downstream use."""
    parsed = export.withColumns(
        {f"_parsed_{name}": typed_value(name, dialect) for name in columns}
    )
    return parsed.select(
        *export.columns,
        evaluate_once(
            *(col(f"_parsed_{name}").alias(f"_typed_{name}") for name in columns)
        ),
    )


def _typed_column(name: str) -> Column:
    return col(f"_typed_{name}")


def _is_unparseable(name: str, dialect: Dialect) -> Column:
    return _typed_column(name).isNull() & has_value(name, dialect)


def _lineage_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name in ("src_pos", "file_name", "line_no", MALFORMED)
        if name in df.columns
    ]
