"""The counts that quality rules rest on, as native expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_replace,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.functions.binding import let
from tallyhouse.llm.text import WORD, text_or_empty, index_range, extract_words
from tallyhouse.operators.shaping import evaluate_once

REPEAT_WINDOW = 8
_SYMBOLS = "#*$%&|<>"


def with_counts(rows: DataFrame) -> DataFrame:
    """Replace the column ``text`` by counts over the whole of it.

    - ``n_words``, and ``word_chars``, the code points in them;
    - ``n_lines`` that hold a word, and ``n_dup_lines`` among them that equal an earlier line;
    - ``n_repeat_words``, which lie in a window of eight words that occurs more than once;
    - ``n_symbols``, the characters among ``#*$%&|<>``, and ``n_capitals``, the upper-case letters of any script.

    All are 0 for a null or empty text. The cost of a text grows no faster than sorting its words.
    """
    text = text_or_empty(col("text"))
    words = col("words")
    lines = col("lines")
    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    marks = regexp_replace(text, rf"[^{_SYMBOLS}\p{{Lu}}]+", "")
    capitals = length(translate("marks", _SYMBOLS, ""))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_symbols": length("marks") - capitals,
        "n_capitals": capitals,
    }
    return (
        rows.select(
            "*",
            evaluate_once(
                extract_words(text).alias("words"),
                worded_lines.alias("lines"),
                marks.alias("marks"),
            ),
        )
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .drop("text", "words", "lines", "marks")
    )


def safe_ratio(part: str, whole: str) -> Column:
    """One count divided by another; null where that is 0."""
    return try_divide(col(part), col(whole))


def _count_repeated_words(words: Column) -> Column:
    """Distinct hashes prove that most texts repeat nothing. Only the others have their windows spelled and sorted."""
    starts = index_range(size(words) - (REPEAT_WINDOW - 1))
    pairs = _zip_with_offset(words, 1, lambda one, other: xxhash64(one, other))
    fours = _zip_with_offset(
        pairs, 2, lambda one, other: one.bitwiseXOR(shiftleft(other, 1))
    )
    eights = _zip_with_offset(
        fours, 4, lambda one, other: one.bitwiseXOR(shiftleft(other, 2))
    )
    hashes = F.slice(eights, 1, size(starts))

    def spelled(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        )

    repeated = let(sort_array(transform(starts, spelled)), _duplicate_window_starts)
    return when(size(array_distinct(hashes)) == size(starts), 0).otherwise(
        let(repeated, _count_covered_words)
    )


def _zip_with_offset(
    values: Column, distance: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Each value combined with the one ``distance`` places later, or with null near the end."""
    return let(
        values,
        lambda bound: zip_with(
            bound, F.slice(bound, distance + 1, size(bound)), combine
        ),
    )


def _duplicate_window_starts(windows: Column) -> Column:
    def has_twin(window: Column, place: Column) -> Column:
        before, after = (get(windows, place + step)["text"] for step in (-1, 1))
        return (window["text"] == before) | (window["text"] == after)

    return sort_array(F.filter(windows, has_twin)["start"])


def _count_covered_words(starts: Column) -> Column:
    added = transform(
        starts,
        lambda start, place: least(start - get(starts, place - 1), lit(REPEAT_WINDOW)),
    )
    return aggregate(added, lit(0), lambda total, words: total + words)
