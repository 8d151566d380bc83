"""Read and write CSV exports as string columns, preserving source row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
)

from tallyhouse.errors import DataValidationError
from tallyhouse.functions.binding import let
from tallyhouse.functions.csv_fields import count_separators, field_values
from tallyhouse.operators import ordering
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import position_in_partition, with_window_measures
from tallyhouse.operators.shaping import evaluate_once, repartition_for_fanout
from tallyhouse.operators.staging import stage, stage_with_metric
from tallyhouse.schema import EXPORT_COLUMNS

# Column holding the raw text of a record that could not be parsed against its header; null for well-formed records.
MALFORMED = "malformed_text"

# Lines per page. Operations on adjacent lines are partitioned by page so they can run in parallel.
_PAGE_LINES = 2**16
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# RFC 4180: quotes are escaped by doubling, and whitespace is part of the value.
_RFC_4180_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(export: DataFrame, path: str) -> None:
    """Write the 19 export columns to a new CSV directory, sorted by ``src_pos`` within and across files."""
    export.orderBy("src_pos").select(*EXPORT_COLUMNS).write.csv(
        path, quoteAll=True, **_RFC_4180_OPTIONS
    )


def read_export(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a CSV file or directory into ``src_pos``, the 19 export columns and ``MALFORMED``.

    Columns are matched by header name and kept as strings to preserve leading zeros in postcodes. ``src_pos`` is
    unique and increases by file path, then by position within the file.

    Each file has its own header and is read in parallel, one task per block. With ``multiline``, quoted values may
    contain line breaks and every header must include all columns. Otherwise, each line is one record.
    """
    lines = _read_numbered_lines(
        spark, path, "\n" if multiline else None, named_by="file_path"
    )
    header_lines = lines.filter("_is_header").withColumn(
        "line_text", _strip_carriage_return(col("line_text"))
    )
    header_error = when(
        expr("_width IS NULL OR array_contains(_at, -1)"), struct("file_name", "_at")
    )
    headers, invalid_header = stage_with_metric(
        _parse_headers(header_lines, EXPORT_COLUMNS), F.min(header_error)
    )
    lines = lines.drop("_is_header")
    if multiline:
        if invalid_header:
            missing = [
                name
                for name, position in zip(EXPORT_COLUMNS, invalid_header["_at"])
                if position in (None, -1)
            ]
            raise DataValidationError(
                f"the header of {invalid_header.file_name} lacks {', '.join(missing)}"
            )
        lines = _merge_multiline_records(lines, headers)
    return _parse_fields(lines, headers, EXPORT_COLUMNS).select(
        "src_pos", *EXPORT_COLUMNS, MALFORMED
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's ``file_name``, ``length`` and glob-escaped path (``pattern``) without opening it."""
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .select(
            substring_index("path", "/", -1).alias("file_name"),
            "length",
            regexp_replace("path", r"[*?{}\[\]\\]", r"\\$0").alias("pattern"),
        )
    )


def read_lines(
    spark: SparkSession, paths: str | list[str], line_end: str | None = None
) -> DataFrame:
    """Read some or all files in one directory into ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Each task only knows a line's position within its own block, so line numbers use offsets derived from per-block
    line counts. Any standard line ending is accepted unless ``line_end`` specifies one.
    """
    return _read_numbered_lines(spark, paths, line_end).drop("src_pos", "_is_header")


def split_records(
    lines: DataFrame, columns: Sequence[str] = tuple(EXPORT_COLUMNS)
) -> DataFrame:
    """Parse each data line into ``columns``, along with ``file_name``, ``line_no`` and ``MALFORMED``.

    Empty lines are skipped, and a file's first non-empty line is its header. Missing columns are null and extra ones
    are dropped. A line is malformed if it or its header has invalid quoting, or if their field counts differ.
    """
    # Stage both small tables so Spark knows their size and can join them without shuffling the lines.
    header_keys = stage(
        lines.filter(col("line_text") != "")
        .groupBy("file_name")
        .agg(F.min("line_no").alias("line_no"))
    )
    return _parse_fields(
        lines,
        stage(
            _parse_headers(lines.join(header_keys, ["file_name", "line_no"]), columns)
        ),
        columns,
    )


def _read_numbered_lines(
    spark: SparkSession,
    paths: str | list[str],
    line_end: str | None,
    named_by: str = "file_name",
) -> DataFrame:
    """Read lines as in ``read_lines``, adding a header flag and ``src_pos``, a row number across all files."""
    lines = stage(
        spark.read.text(paths, lineSep=line_end).select(
            url_decode(replace(f"_metadata.{named_by}", lit("+"), lit("%2B"))).alias(
                "file_name"
            ),
            col("_metadata.file_block_start").alias("_block"),
            position_in_partition().alias("_place"),
            col("value").alias("line_text"),
        )
    )
    block_key = ["file_name", "_block"]
    first_nonempty = F.min(when(~col("line_text").isin("", "\r"), col("_place"))).alias(
        "_first_filled"
    )
    blocks = lines.groupBy(*block_key).agg(
        count("*").alias("_size"), F.max("_place").alias("_last"), first_nonempty
    )
    file_window = Window.partitionBy("file_name")
    windows = {
        "src_pos": Window.orderBy(*block_key),
        "line_no": file_window.orderBy("_block"),
    }
    offsets = (
        blocks.coalesce(1)
        .withColumns(
            {
                name: F.sum("_size").over(window) - col("_last")
                for name, window in windows.items()
            }
        )
        .withColumn(
            "_header_no", F.min(col("_first_filled") + col("line_no")).over(file_window)
        )
    )
    return (
        lookup_join(lines, stage(offsets), block_key, "inner")
        .withColumns({name: col("_place") + col(name) for name in windows})
        .select(
            "file_name",
            *windows,
            "line_text",
            (col("line_no") == col("_header_no")).alias("_is_header"),
        )
    )


def _parse_fields(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    body = lines.join(headers, "file_name").filter(
        (col("line_text") != "") & (col("line_no") > col("_header_no"))
    )
    fields = let(
        field_values(col("line_text")),
        lambda values: when(array_size(values) == col("_width"), values),
    )
    return body.select("*", evaluate_once(fields.alias("_fields"))).select(
        *(name for name in lines.columns if name != "line_text"),
        *(
            get("_fields", col("_at")[index]).alias(name)
            for index, name in enumerate(columns)
        ),
        when(col("_fields").isNull(), col("line_text")).alias(MALFORMED),
    )


def _merge_multiline_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Merge each multiline record into one row, keeping the ``line_no`` and ``src_pos`` of its first line.

    Input lines must retain their carriage returns, which are data when inside a quoted value. Lines are merged only
    if the record's quoting is valid and its field count matches the header. This is checked using separator counts
    before any text is collected. All other lines stay unmerged, so an unmatched quote affects only its own line.
    """
    line_key = ["file_name", "line_no"]
    span_key = ["file_name", "first_no", "last_no"]
    line_no = col("line_no")
    text = _strip_carriage_return(col("line_text"))
    exploded_spans, n_span_lines = stage_with_metric(
        _explode_spans(_find_quoted_spans(lines, headers)), count("*")
    )
    if not n_span_lines:
        return lines.withColumn("line_text", text)
    span_lines = stage(lines.join(exploded_spans, line_key))
    n_separators = count_separators(
        text, line_no > col("first_no"), line_no < col("last_no")
    )
    valid_spans = (
        span_lines.select(
            *span_key, "_width", evaluate_once(n_separators.alias("separators"))
        )
        .groupBy(*span_key, "_width")
        .agg(
            F.sum("separators").alias("total"),
            bool_and(isnotnull("separators")).alias("is_sound"),
        )
        .filter("is_sound AND total + 1 = _width")
    )
    span_lines = lookup_join(
        span_lines,
        _drop_overlapping_spans(valid_spans.select(*span_key)),
        span_key,
        "left_semi",
    )

    record_text = array_join(
        sort_array(collect_list(struct("line_no", "line_text")))["line_text"], "\n"
    )
    merged = span_lines.groupBy(*span_key).agg(
        F.min("src_pos").alias("src_pos"), record_text.alias("line_text")
    )
    records = merged.withColumnRenamed("first_no", "line_no").drop("last_no")
    # Stage only the keys so Spark knows this side is small and can anti-join without shuffling the other lines.
    merged_keys = stage(span_lines.select(*line_key))
    return (
        lines.join(merged_keys, line_key, "left_anti")
        .unionByName(records)
        .withColumn("line_text", text)
    )


def _find_quoted_spans(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the line range (``first_no``, ``last_no``) of each candidate multiline record.

    Only the first and last lines of a multiline record have an odd quote count, so each such line is paired with the
    next one. Pairs are found within each page, then across pages using only each page's first and last such lines.
    """
    text = _strip_carriage_return(col("line_text"))
    n_quotes = octet_length("line_text") - octet_length(replace("line_text", lit('"')))
    span_end = struct(
        "line_no", count_separators(text, True, False).alias("separators")
    )
    odd_quote_lines = lines.filter(n_quotes.bitwiseAND(1) == 1).select(
        "file_name",
        "line_no",
        count_separators(text, False, True).alias("separators"),
        span_end.alias("as_last"),
    )
    page_window = Window.partitionBy(
        "file_name", floor(col("line_no") / _PAGE_LINES)
    ).orderBy("line_no")
    page_pairs = odd_quote_lines.withColumns(
        {
            "next": lead("as_last").over(page_window),
            "before": lag("line_no").over(page_window),
        }
    )
    cross_page_pairs = (
        page_pairs.filter("next IS NULL OR before IS NULL")
        .withColumn(
            "beyond",
            lead("as_last").over(Window.partitionBy("file_name").orderBy("line_no")),
        )
        .filter("next IS NULL")
        .withColumn("next", col("beyond"))
    )
    return (
        page_pairs.unionByName(cross_page_pairs.drop("beyond"))
        .join(headers, "file_name")
        .filter("separators + next.separators < _width AND line_no > _header_no")
        .select(
            "file_name",
            col("line_no").alias("first_no"),
            col("next.line_no").alias("last_no"),
            "_width",
        )
    )


def _explode_spans(spans: DataFrame) -> DataFrame:
    """Explode spans to one row per ``line_no``, page by page because unmatched quotes can be arbitrarily far apart."""
    pages = spans.withColumn(
        "page", explode(sequence("first_no", "last_no", lit(_PAGE_LINES)))
    )
    line_numbers = sequence("page", least("last_no", col("page") + _PAGE_LINES - 1))
    return repartition_for_fanout(pages, "file_name", "page").select(
        *spans.columns, explode(line_numbers).alias("line_no")
    )


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep every other span in each overlapping chain, since a line cannot both end one record and start another."""
    ends = spans.select(
        "file_name", col("last_no").alias("first_no"), lit(True).alias("is_chained")
    )
    spans, n_chained = stage_with_metric(
        spans.join(ends, ["file_name", "first_no"], "left"), count("is_chained")
    )
    if not n_chained:
        return spans
    numbered_spans = with_window_measures(
        spans, ["file_name"], ["first_no"], number=ordering.running_count()
    )
    starts = numbered_spans.withColumn(
        "start", when(isnull("is_chained"), col("number"))
    )
    chains = with_window_measures(
        starts,
        ["file_name"],
        ["first_no"],
        origin=ordering.last_non_null_before("start"),
    )
    return stage(
        chains.filter((col("number") - coalesce("start", "origin")).bitwiseAND(1) == 0)
    )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _parse_headers(header_lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's header line number, field count and column indexes (-1 for a missing column)."""
    header_names = field_values(regexp_replace("line_text", f"^{_BYTE_ORDER_MARK}", ""))
    positions = transform(
        lit(list(columns)),
        lambda name: (array_position("_names", name) - 1).cast("int"),
    )
    return header_lines.withColumn("_names", header_names).select(
        "file_name",
        col("line_no").alias("_header_no"),
        array_size("_names").alias("_width"),
        positions.alias("_at"),
    )
