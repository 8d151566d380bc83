"""Quality rules whose thresholds are learned for each language and source, with native expressions only.

Long words are normal in German, and symbols in a programming forum, so no fixed cutoff suits a mixed corpus. Here
every rule's measure is sketched per group over all documents, and a document fails if it lies far outside the
quartiles of its own group. Unlike cutting at a percentile, that removes nothing from a group that is all clean.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    greatest,
    lit,
    size,
    struct,
    when,
)

from tallyhouse.llm.quantile_sketch import estimate_quantiles, sketch
from tallyhouse.llm.rows import PassthroughColumns, column
from tallyhouse.llm.signals import safe_ratio, with_counts
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.shaping import explode_records
from tallyhouse.operators.staging import stage

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRule:
    """The ratio of two counts of ``signals.with_counts``, which must not be unusually high or, if two-sided, low.

    ``least_spread`` stands in for a smaller distance between the quartiles. Most texts have no symbol at all, and
    without it a single one would be an outlier.
    """

    name: str
    part: str
    whole: str
    least_spread: float
    two_sided: bool = False


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.04),
    QualityRule("capitals", "n_capitals", "word_chars", 0.08),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.2),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.09),
)


@dataclass(frozen=True)
class QualityPolicy:
    """What makes a document fail.

    In every group, a document needs ``min_words`` words, of which at most ``max_repeat_percent`` repeat. Beyond that
    base, its measures must lie within ``reach`` times the interquartile range of its group's quartiles. A group's
    quartiles are averaged with those of the next coarser group, which weigh as much as ``prior_documents`` of its
    own, so that a small source is judged mostly by its language and a small language by the corpus.
    """

    rules: Sequence[QualityRule] = RULES
    min_words: int = 20
    max_repeat_percent: int = 30
    reach: float = 3.0
    prior_documents: float = 50.0


def evaluate_quality(
    docs: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    *,
    text_col: str = "text",
    group_cols: Sequence[str] = ("lang", "source"),
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Per row: the ``carry`` columns (default: all), ``REPORTED_COUNTS``, ``base_failed``, ``kept``, ``failed_rules``.

    ``group_cols`` go from coarse to fine, and null is a group like any other. A null or empty text has counts of
    0, fails the base and has no say in the thresholds. Long texts are counted whole. Repeated rows are each counted
    and judged, and a measure that ties with its threshold passes. Namesakes of the added columns are replaced, and
    an empty table stays empty.
    """
    carried = PassthroughColumns(docs, carry)
    judged = _apply_quality_rules(docs, carried, policy, text_col, group_cols)
    return carried.restored(
        judged, *REPORTED_COUNTS, "base_failed", "kept", "failed_rules"
    )


def drop_low_quality(
    docs: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    *,
    text_col: str = "text",
    group_cols: Sequence[str] = ("lang", "source"),
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with exactly the columns that they came with."""
    carried = PassthroughColumns(docs)
    return carried.restored(
        _apply_quality_rules(docs, carried, policy, text_col, group_cols).filter("kept")
    )


def build_rule_sketches(
    counts: DataFrame, groups: Sequence[str], policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """A quantile sketch for each group and ``rule``, from the result of ``signals.with_counts``."""
    measures = explode_records(
        {"rule": rule.name, "value": safe_ratio(rule.part, rule.whole)}
        for rule in policy.rules
    )
    return sketch(counts.select(*groups, measures), [*groups, "rule"], "value")


def compute_thresholds(
    sketches: DataFrame, groups: Sequence[str], policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """One row per group, with a struct of ``lower`` and ``upper`` bound under the name of each rule.

    ``sketches`` come from ``rule_sketches``, and may be the union of those of several tables.
    """
    quartiles = estimate_quantiles(sketches, ["rule"], low=0.25, high=0.75)
    own_share = col("n") / (col("n") + policy.prior_documents)
    for depth, group in enumerate(groups):
        coarser = ["rule", *groups[:depth]]
        priors = quartiles.select(*coarser, struct("low", "high").alias("prior"))
        quartiles = lookup_join(
            estimate_quantiles(sketches, [*coarser, group], low=0.25, high=0.75),
            priors,
            coarser,
        ).withColumns(
            {
                end: own_share * col(end) + (1 - own_share) * col(f"prior.{end}")
                for end in ("low", "high")
            }
        )

    def bounds(rule: QualityRule) -> Column:
        margin = policy.reach * greatest(
            col("high") - col("low"), lit(rule.least_spread)
        )
        lower = col("low") - margin if rule.two_sided else lit(0.0)
        both = struct(lower.alias("lower"), (col("high") + margin).alias("upper"))
        return F.max(when(col("rule") == rule.name, both)).alias(rule.name)

    return quartiles.groupBy(*groups).agg(*map(bounds, policy.rules))


def _apply_quality_rules(
    docs: DataFrame,
    carried: PassthroughColumns,
    policy: QualityPolicy,
    text_col: str,
    group_cols: Sequence[str],
) -> DataFrame:
    """Texts are measured once. The sketches then scan only the staged counts, whatever else is carried."""
    groups = [f"group_{depth}" for depth in range(len(group_cols))]
    grouped_by = [column(name).alias(group) for name, group in zip(group_cols, groups)]
    needed = sorted(
        {
            *REPORTED_COUNTS,
            *(count for rule in policy.rules for count in (rule.part, rule.whole)),
        }
    )
    measured = with_counts(
        docs.select(*carried.hidden(), *grouped_by, column(text_col).alias("text"))
    )
    counts = stage(measured.select(*carried.aliases, *groups, *needed))

    # Staged, the thresholds have a known size: they are broadcast if small, and else the join is split where skewed.
    bounds = stage(
        compute_thresholds(build_rule_sketches(counts, groups, policy), groups, policy)
    )

    def failure(rule: QualityRule) -> Column:
        allowed = column(rule.name)
        return when(
            ~safe_ratio(rule.part, rule.whole).between(
                allowed["lower"], allowed["upper"]
            ),
            rule.name,
        )

    too_repetitive = 100 * col("n_repeat_words") > policy.max_repeat_percent * col(
        "n_words"
    )
    return (
        lookup_join(counts, bounds, groups)
        .withColumn("base_failed", (col("n_words") < policy.min_words) | too_repetitive)
        .withColumn("failed_rules", array_compact(array(*map(failure, policy.rules))))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )
