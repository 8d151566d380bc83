"""Missing-value handling, boolean parsing, format profiling and normalization for raw text."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    find_in_set,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    rtrim,
    translate,
    trim,
    when,
)

# Placeholders for missing values in exports. Matching is exact, including case and spaces.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "None", "NaN")


def is_present(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Check that the text is not a missing-value token. Returns null for null input."""
    if not tokens or any("," in token for token in tokens):
        return when(text.isNotNull(), ~text.isin(*tokens))
    # Use one find_in_set call: isin generates code per token, which is too much for the JIT compiler over 19 columns.
    max_token_bytes = max(len(token.encode()) for token in tokens)
    return (octet_length(text) > max_token_bytes) | (
        find_in_set(text, lit(",".join(tokens))) == 0
    )


def null_if_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens with null, leaving other text unchanged."""
    return when(is_present(text, tokens), text)


def parse_flag(text: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring case and surrounding spaces. Returns null for anything else."""
    normalized = lower(trim(text))
    return when(normalized == "true", True).when(normalized == "false", False)


def exceeds_length(text: Column, limit: int) -> Column:
    """Check whether the text is too long for ``varchar(limit)``. As in SQL, trailing spaces are ignored."""
    return (octet_length(text) > limit) & (length(rtrim(text)) > limit)


def format_pattern(text: Column) -> Column:
    """Return the text's format mask: each digit becomes ``9`` and each run of letters ``a``, as in ``a 9, 9999``."""
    return regexp_replace(translate(text, "012345678", "9" * 9), "[A-Za-z]+", "a")


def normalize_name(name: Column) -> Column:
    """Lowercase and trim a name, and collapse repeated spaces."""
    return regexp_replace(trim(lower(name)), " +", " ")


def normalize_email(email: Column) -> Column:
    """Trim an email address and lowercase only its ASCII letters."""
    return translate(trim(email), ascii_uppercase, ascii_lowercase)


def normalize_phone(phone: Column) -> Column:
    """Strip all non-digit characters from a phone number."""
    return regexp_replace(phone, "[^0-9]+", "")
