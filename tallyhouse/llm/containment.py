"""An exact containment join between text blocks and templates, both represented as token sets.

Uses the filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Tokens are
sorted by the number of blocks that contain them, rarest first. To overlap a template by ``n`` tokens, a block

- must have at least ``n`` tokens (length filter);
- must share a token with the template that is not among the last ``n - 1`` of either (prefix filter);
- must have enough tokens remaining, as must the template, after the last shared prefix token (positional filter).

Only pairs that pass all three are intersected. Prefixes contain rare tokens, so common words generate no candidates.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    broadcast,
    col,
    collect_set,
    count,
    exists,
    explode,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from tallyhouse.operators.shaping import literal_table, evaluate_once
from tallyhouse.operators.staging import stage


def extract_template_tokens(
    words: Column, templates: Sequence[Collection[str]]
) -> Column:
    """Return the distinct words that appear in any template. Other words cannot contribute to containment."""
    vocabulary = sorted(set().union(*templates))
    return array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))


def containment_join(
    blocks: DataFrame, templates: Sequence[Collection[str]], threshold: float
) -> DataFrame:
    """Return all (block, template) pairs where the block contains at least ``threshold`` of the template's tokens.

    ``blocks`` is read twice and needs a ``block`` key and a ``tokens`` column from ``extract_template_tokens``. The
    result has those columns, plus ``template`` (the index into ``templates``) and ``containment``. Repeated blocks
    are deduplicated, and empty templates never match.

    Broadcast tables have at most one row per template token, so their size is bounded by ``templates``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    template_rows = [
        {
            "template": idx,
            "wanted": sorted(tokens),
            "needed": math.ceil(Fraction(str(threshold)) * len(tokens)),
        }
        for idx, tokens in enumerate(map(set, templates))
        if tokens
    ]
    frequencies = stage(
        blocks.select(explode("tokens").alias("token")).groupBy("token").count()
    )
    templates_df = literal_table(
        blocks.sparkSession,
        template_rows,
        "template int, wanted array<string>, needed int",
    )
    prefix_index = stage(
        _sort_tokens_by_frequency(templates_df, "wanted", frequencies).select(
            "*",
            posexplode(_prefix("wanted", col("needed"))).alias("wanted_place", "token"),
        )
    )

    # Few blocks contain a template prefix token, and only those need their tokens sorted.
    prefix_tokens = sorted(
        {row.token for row in prefix_index.select("token").collect()}
    )
    min_overlap = min((template["needed"] for template in template_rows), default=1)
    candidate_blocks = blocks.filter(
        (size("tokens") >= min_overlap)
        & exists("tokens", lambda token: token.isin(prefix_tokens))
    )
    prefix_matches = (
        _sort_tokens_by_frequency(
            candidate_blocks.select("block", "tokens"), "tokens", frequencies
        )
        .select(
            "*", posexplode(_prefix("tokens", lit(min_overlap))).alias("place", "token")
        )
        .join(broadcast(prefix_index), "token")
        .filter(
            (size("tokens") >= col("needed"))
            & (col("place") <= size("tokens") - col("needed"))
        )
    )
    n_remaining = (
        least(size("tokens") - col("place"), size("wanted") - col("wanted_place")) - 1
    )
    candidate_pairs = (
        prefix_matches.groupBy("block", "tokens", "template", "wanted", "needed")
        .agg((count("*") + F.min(n_remaining)).alias("attainable"))
        .filter("attainable >= needed")
    )
    overlap = size(array_intersect("tokens", "wanted"))
    return (
        candidate_pairs.select("*", evaluate_once(overlap.alias("overlap")))
        .filter("overlap >= needed")
        .select(
            "block",
            "tokens",
            "template",
            (col("overlap") / size("wanted")).alias("containment"),
        )
    )


def _prefix(tokens_col: str, min_overlap: Column) -> Column:
    return F.slice(tokens_col, 1, size(tokens_col) - min_overlap + 1)


def _sort_tokens_by_frequency(
    df: DataFrame, tokens_col: str, frequencies: DataFrame
) -> DataFrame:
    """Sort the array in ``tokens_col`` by ascending corpus frequency, breaking ties lexicographically."""
    keys = [name for name in df.columns if name != tokens_col]
    with_counts = df.select(*keys, explode(tokens_col).alias("token")).join(
        broadcast(frequencies), "token", "left"
    )
    return with_counts.groupBy(*keys).agg(
        sort_array(collect_set(struct("count", "token")))["token"].alias(tokens_col)
    )
