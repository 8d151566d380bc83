"""Remove runs of lines that occurred earlier in the corpus, detected by winnowing over line hashes.

A *run* is a sequence of consecutive lines that has at least ``min_lines`` lines or ``min_words`` words. Lines are
trimmed before comparison, and blank lines neither count toward nor interrupt a run.

1. **Winnow** (Schleimer et al., 2003). A line's window is the shortest run that starts at it, and the line with the
   minimum hash in a window is a fingerprint. Every run contains a window, so duplicate runs share a fingerprint.
2. **Join** the occurrences of each fingerprint. Most fingerprints occur only once and are filtered out.
3. **Extend** the remaining ones to the left and right. Occurrences match while their extensions have equal hashes,
   so all occurrences of a fingerprint are extended at once by grouping, with no pairwise comparison. A long
   duplicate is covered by the overlapping extensions of its fingerprints.
4. **Remove** all but the earliest occurrence of each extension.

No duplicate run is missed, regardless of how often its fingerprint appears in other contexts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_min,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    element_at,
    explode,
    get,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.functions.binding import let
from tallyhouse.llm.rows import PassthroughColumns, column, document_key
from tallyhouse.llm.text import (
    WHITESPACE_CHARS,
    WHITESPACE_PATTERN,
    text_or_empty,
    index_range,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.shaping import evaluate_once
from tallyhouse.operators.staging import stage

MIN_LINES = 3
MIN_WORDS = 50


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    runs_col: str = "removed_runs",
) -> DataFrame:
    """Return all rows, removing runs that also start earlier in the same text or in a document with a smaller id.

    ``runs_col`` lists the removed ranges as ``first_line`` and ``last_line`` (zero-based, in the original text) and
    overwrites any existing column of that name. The first occurrence of a line is always kept.

    Null and empty texts are unchanged, and a fully duplicated text becomes empty. Long texts are not truncated.
    Null ids sort last, different texts with the same id are ordered by hash, and rows with the same id and text are
    treated as one document and have the same lines removed. Empty input produces empty output.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("a run needs at least one line and one word")
    doc_key = document_key(id_col, text_col).alias("doc")
    fingerprints = stage(
        winnow(
            docs.select(doc_key, column(text_col).alias("text")), min_lines, min_words
        )
    )
    duplicate_fingerprints = (
        fingerprints.groupBy("fingerprint").count().filter("count > 1")
    )
    extensions = _extend_fingerprints(
        lookup_join(fingerprints, duplicate_fingerprints, ["fingerprint"], "left_semi"),
        min_lines,
        min_words,
    )

    passthrough = PassthroughColumns(docs)
    text_alias = passthrough.aliases[docs.columns.index(text_col)]
    joined = lookup_join(
        docs.select(*passthrough.hidden(), doc_key),
        _find_duplicate_lines(extensions),
        ["doc"],
    )
    duplicate_line_numbers = coalesce("deleted", array().cast("array<int>"))
    deduplicated_text = when(col("deleted").isNull(), col(text_alias)).otherwise(
        _remove_lines(col(text_alias), duplicate_line_numbers)
    )
    return passthrough.restored(
        joined.withColumns(
            {
                text_alias: deduplicated_text,
                runs_col: let(duplicate_line_numbers, _to_line_ranges),
            }
        ),
        runs_col,
    )


def winnow(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return one row per distinct window minimum for each ``doc`` and its ``text``.

    Each row has the ``fingerprint``, the lines within extension range (``context``) and its index in them (``place``).
    """
    lines = col("lines")
    max_extension = _max_extension_lines(min_lines)

    def find_min_hash_index(start: Column) -> Column:
        window = F.slice(
            lines, start + 1, _window_length(lines, start, min_lines, min_words)
        )
        sort_keys = transform(
            window,
            lambda line, offset: struct(
                line["hash"], (-start - offset).alias("rightmost")
            ),
        )
        return -array_min(sort_keys)["rightmost"]

    def build_fingerprint(line_index: Column) -> Column:
        context_index = least(line_index, lit(max_extension - 1))
        context = transform(
            F.slice(
                lines, line_index - context_index + 1, context_index + max_extension
            ),
            lambda line: line.dropFields("hash"),
        )
        return struct(
            lines[line_index]["hash"].alias("fingerprint"),
            context.alias("context"),
            context_index.alias("place"),
        )

    fingerprint_indices = array_distinct(
        array_compact(transform(index_range(size(lines)), find_min_hash_index))
    )
    hashed_docs = docs.select(
        "doc", evaluate_once(_hash_lines(col("text"), min_words).alias("lines"))
    )
    return hashed_docs.select(
        "doc", inline(transform(fingerprint_indices, build_fingerprint))
    )


def _hash_lines(text: Column, min_words: int) -> Column:
    """Hash non-blank lines. ``check`` is a second, independent hash; the ``words`` count is capped at ``min_words``."""

    def number_and_trim_line(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"),
            btrim(line, lit(WHITESPACE_CHARS)).alias("text"),
        )

    def hash_line(line: Column) -> Column:
        return struct(
            line["number"].alias("number"),
            xxhash64(line["text"]).alias("hash"),
            xxhash64(lit("check"), line["text"]).alias("check"),
            size(split(line["text"], WHITESPACE_PATTERN, min_words)).alias("words"),
        )

    lines = transform(split(text_or_empty(text), "\n"), number_and_trim_line)
    return transform(F.filter(lines, lambda line: line["text"] != ""), hash_line)


def _window_length(
    lines: Column, start: Column, min_lines: int, min_words: int
) -> Column:
    """Return the line count of the shortest run from ``start``, or null if the remaining text is too short."""
    lengths = sequence(lit(1), lit(min_lines))
    return array_min(
        F.filter(
            lengths,
            lambda n: _meets_min_run_length(
                F.slice(lines, start + 1, n), min_lines, min_words
            ),
        )
    )


def _meets_min_run_length(lines: Column, min_lines: int, min_words: int) -> Column:
    word_count = aggregate(lines, lit(0), lambda total, line: total + line["words"])
    return (size(lines) >= min_lines) | (word_count >= min_words)


def _max_extension_lines(min_lines: int) -> int:
    """Return the length at which extensions overlap and so cover any longer duplicate, including its blank lines."""
    return max(min_lines, 2)


def _extend_fingerprints(
    fingerprints: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Generate every run around each fingerprint, up to the maximum extension length."""
    lines = col("lines")
    right_limit = least(
        size("context") - col("place"), _max_extension_lines(min_lines) - col("left")
    )
    return (
        fingerprints.withColumn("left", explode(index_range(col("place") + 1)))
        .withColumn("right", explode(index_range(right_limit)))
        .withColumn(
            "lines",
            F.slice(
                "context",
                col("place") - col("left") + 1,
                col("left") + col("right") + 1,
            ),
        )
        .filter(_meets_min_run_length(lines, min_lines, min_words))
        .select(
            "fingerprint",
            xxhash64(lines["check"]).alias("extension"),
            struct("doc", lines[0]["number"].alias("line")).alias("start"),
            element_at(lines, -1)["number"].alias("last_line"),
        )
    )


def _find_duplicate_lines(extensions: DataFrame) -> DataFrame:
    """Return, per ``doc``, the sorted line numbers covered by extensions that have an earlier occurrence."""
    join_keys = ["fingerprint", "extension"]
    first_occurrences = extensions.groupBy(*join_keys).agg(
        F.min("start").alias("earliest"), count("*").alias("copies")
    )
    duplicates = lookup_join(
        extensions, first_occurrences.filter("copies > 1"), join_keys, "inner"
    ).filter("start > earliest")
    duplicate_lines = duplicates.select(
        "start.doc", explode(sequence("start.line", "last_line")).alias("line")
    )
    return duplicate_lines.groupBy("doc").agg(
        sort_array(collect_set("line")).alias("deleted")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def concat_remaining_lines(lines: Column) -> Column:
        remaining_line_numbers = array_except(index_range(size(lines)), line_numbers)
        return concat_ws(
            "\n",
            transform(remaining_line_numbers, lambda line_number: lines[line_number]),
        )

    return let(split(text, "\n"), concat_remaining_lines)


def _to_line_ranges(numbers: Column) -> Column:
    def find_boundaries(step: int) -> Column:
        return F.filter(
            numbers,
            lambda line_number, index: ~get(numbers, index + step).eqNullSafe(
                line_number + step
            ),
        )

    return zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: struct(first.alias("first_line"), last.alias("last_line")),
    )
