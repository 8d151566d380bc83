"""Allow or block pages by their URL: by a curated rule if one fits, and else by the reputation of their host."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    when,
)

from tallyhouse.functions.binding import let
from tallyhouse.llm.reputation import (
    PUBLIC_SUFFIXES,
    compute_site_reputations,
    with_host_levels,
)
from tallyhouse.llm.rows import PassthroughColumns, column
from tallyhouse.llm.text import lower_ascii, text_or_empty
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.shaping import literal_array
from tallyhouse.operators.staging import stage

MAX_BAD_RATE = 0.5
# Words that are typical of gambling, pharmacy, loan and adult spam.
SPAM_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "jackpot",
    "viagra",
    "cialis",
    "pills",
    "payday",
    "porn",
    "xxx",
)
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_MARKUP = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)|&#?\w{1,8};"
)


class UrlRule(NamedTuple):
    """Fits ``host``, which is in lower case, and all its subdomains, where the URL's path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = MAX_BAD_RATE,
    *,
    url_col: str = "url",
    public_suffixes: Collection[str] = PUBLIC_SUFFIXES,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Per row: the ``carry`` columns (default: all), ``host``, ``path``, ``rule``, ``verdict`` and the reputation.

    ``is_bad`` labels pages as true or false, and is null for the unlabelled. The longest rule that fits decides, and
    between equally long ones the longer host, then a block. Without a rule, a page is blocked if even ``bad_rate_low``,
    the lower posterior bound on its host's ``bad_rate``, exceeds ``max_bad_rate``; see ``reputation``. Every
    page is compared with every rule, so they suit curated exceptions; give a long blocklist as labels instead.

    A URL that is null, empty or without ``://`` has an empty host and path, and all such pages share one reputation.
    Long URLs are read whole. Repeated rows are each counted and judged. Without any label, only rules block. Namesakes
    of the added columns are replaced, and an empty table stays empty.
    """
    carried = PassthroughColumns(pages, carry)
    host, path = (
        regexp_extract(text_or_empty(column(url_col)), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parts = [
        lower_ascii(host).alias("host"),
        path.alias("path"),
        is_bad.cast("boolean").alias("is_bad"),
    ]
    parsed = stage(
        with_host_levels(pages.select(*carried.hidden(), *parts), public_suffixes)
    )

    # Staged, the reputations have a known size: they are broadcast if small, and else the join is split where skewed.
    rated = lookup_join(
        parsed, stage(compute_site_reputations(parsed)), ["site"]
    ).withColumn("fitting", _longest_matching_rule(rules))
    by_reputation = when(col("bad_rate_low") > max_bad_rate, "block").otherwise("allow")
    judged = rated.withColumns(
        {
            "rule": concat("fitting.host", "fitting.path"),
            "verdict": coalesce("fitting.verdict", by_reputation),
        }
    )
    return carried.restored(
        judged, "host", "path", "rule", "verdict", "bad_rate", "bad_rate_low"
    )


def looks_like_spam(html: Column, spam_words: Collection[str] = SPAM_WORDS) -> Column:
    """A weak label for crawls that nobody has reviewed; null for a page without visible text.

    A page is bad if that text has a spam word, if more than a twentieth of it are symbols, or a third capitals.
    Single pages are often labelled wrongly, which is what pooling them per host makes up for.
    """

    def judged(text: Column) -> Column:
        def share(characters: str) -> Column:
            return length(regexp_replace(text, f"[^{characters}]+", "")) / length(text)

        has_spam_word = arrays_overlap(
            split(lower(text), r"\P{L}+"), literal_array(spam_words, "string")
        )
        return when(
            text.rlike(r"\S"),
            (share("#*$%&|") > 1 / 20) | (share(r"\p{Lu}") > 1 / 3) | has_spam_word,
        )

    return let(regexp_replace(html, _MARKUP, " "), judged)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    ranked = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != "block",
        ),
    )
    table = literal_array(
        (rule._asdict() for rule in ranked),
        "struct<verdict string, host string, path string>",
    )

    def fits(rule: Column) -> Column:
        is_under = concat(lit("."), "host").endswith(concat(lit("."), rule["host"]))
        return is_under & col("path").startswith(rule["path"])

    return get(F.filter(table, fits), 0)
