"""Column expressions for text processing."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_extract_all,
    sequence,
    translate,
    when,
)

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
# In Spark regexes, \s matches exactly WHITESPACE_CHARS.
WHITESPACE_PATTERN = r"\s+"
WORD = r"\S+"


def text_or_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_words(text: Column, pattern: str = WORD) -> Column:
    """Extract all matches of ``pattern`` (default: whitespace-delimited words). Null text gives an empty array."""
    return regexp_extract_all(text_or_empty(text), lit(pattern), 0)


def index_range(count: Column) -> Column:
    """Return the array ``[0, 1, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )
