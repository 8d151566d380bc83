"""Empirical-Bayes reputation of hosts, from pages that are known to be good or bad. Native expressions only.

A host's share of bad pages is modelled as a beta draw around its registered domain's, that around its suffix's, and
that around the corpus's. How closely each level follows the one above is estimated from all labelled pages, by the
method of moments for the beta-binomial. A host with few labels is thus judged by its relatives, and one with many by
its own record. A prior leaves out the pages of the member that it is for, so no page is counted twice.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    greatest,
    lit,
    regexp_replace,
    sqrt,
    substring_index,
    try_divide,
    when,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.shaping import union_all
from tallyhouse.operators.staging import stage

LEVELS = ("suffix", "domain", "site")
# Common suffixes of several labels under which anyone can register a name. Any other suffix is a host's last label.
PUBLIC_SUFFIXES = (
    "ac.uk co.uk gov.uk org.uk com.au edu.au net.au org.au co.nz co.jp ne.jp or.jp co.kr co.in co.za com.ar com.br "
    "com.cn com.mx com.tr com.tw blogspot.com github.io wordpress.com"
).split()

# Before any evidence, two pages of one member are taken to correlate this much, with the weight of about 20 pages.
_PRIOR_CORRELATION, _PRIOR_EVIDENCE = 0.1, 5.0
_LEAST_CORRELATION, _MOST_CORRELATION = 0.001, 0.5


def with_host_levels(
    rows: DataFrame, public_suffixes: Collection[str] = PUBLIC_SUFFIXES
) -> DataFrame:
    """Add the ``site``, ``domain`` and ``suffix`` of a lower-case ``host``.

    The site is the host without user, port and final dot. The longest public suffix counts. An IP address is its own
    domain, with an empty suffix.
    """
    site = col("site")
    labels = lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in public_suffixes}):
        listed = [
            suffix for suffix in public_suffixes if suffix.count(".") + 1 == count
        ]
        labels = when(substring_index(site, ".", -count).isin(listed), count).otherwise(
            labels
        )

    def last(count: Column) -> Column:
        return call_function("substring_index", site, lit("."), -count)

    is_address = site.rlike(r"^(\[.*\]|[0-9]+(\.[0-9]+){3})\z")
    bare = regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    return rows.withColumn("site", bare).withColumns(
        {
            "domain": when(is_address, site).otherwise(last(labels + 1)),
            "suffix": when(is_address, "").otherwise(last(labels)),
        }
    )


def compute_site_reputations(pages: DataFrame, deviations: float = 1.645) -> DataFrame:
    """Per ``site`` of ``pages``, which have the ``LEVELS`` and a boolean ``is_bad`` that is null where unknown.

    ``bad_rate`` is the posterior mean of its share of bad pages. ``bad_rate_low`` lies so many posterior standard
    ``deviations`` below that, and not below 0; by default the true share exceeds it about 95 times in 100.
    """
    outcomes = (F.count("is_bad").alias("n"), count_if("is_bad").alias("bad"))
    counts = {"site": stage(pages.groupBy(*LEVELS).agg(*outcomes))}
    counts["domain"] = _sum_counts(counts["site"], "suffix", "domain")
    counts["suffix"] = stage(_sum_counts(counts["site"], "suffix"))
    corpus = _sum_counts(counts["suffix"]).fillna(0).first()

    def with_parent(level: str, parent: str) -> DataFrame:
        totals = counts[parent].select(
            parent, col("n").alias("parent_n"), col("bad").alias("parent_bad")
        )
        return stage(lookup_join(counts[level], totals, [parent]))

    suffixes = counts["suffix"].withColumns(
        {"parent_n": lit(corpus.n), "parent_bad": lit(corpus.bad)}
    )
    domains = with_parent("domain", "suffix")
    sites = with_parent("site", "domain")
    strength = _estimate_prior_strengths(
        {"suffix": suffixes, "domain": domains, "site": sites}
    )

    def from_siblings(weight: float, mean: Column) -> Column:
        """The parent's posterior mean, given its prior and the pages of its other members."""
        return (col("parent_bad") - col("bad") + weight * mean) / (
            col("parent_n") - col("n") + weight
        )

    priors = suffixes.select("suffix", from_siblings(2.0, lit(0.5)).alias("prior"))
    priors = lookup_join(domains, priors, ["suffix"]).select(
        "domain", from_siblings(strength["suffix"], col("prior")).alias("prior")
    )
    weight = col("n") + strength["site"]
    mean = (
        col("bad") + strength["site"] * from_siblings(strength["domain"], col("prior"))
    ) / weight
    low = col("bad_rate") - deviations * sqrt(
        col("bad_rate") * (1 - col("bad_rate")) / (weight + 1)
    )
    rated = lookup_join(sites, priors, ["domain"]).withColumn("bad_rate", mean)
    return rated.select(
        "site", "bad_rate", greatest(low, lit(0.0)).alias("bad_rate_low")
    )


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))


def _estimate_prior_strengths(levels: dict[str, DataFrame]) -> dict[str, float]:
    """Per level, how many pages of its own a member needs before they weigh as much as its prior.

    Members scatter around their parent's rate by chance, and beyond that in proportion to the correlation between
    two pages of one member. The surplus scatter gives that correlation, and the strength is its inverse less one.
    """
    n = col("n")
    rate = try_divide("parent_bad", "parent_n")
    by_chance = rate * (1 - rate) * (1 - try_divide(n, "parent_n"))
    surplus = n * (try_divide("bad", n) - rate) ** 2 - by_chance
    # However many pages a member has, it is a single draw, so its say levels off.
    say = 1 / (1 + (n - 1) * _PRIOR_CORRELATION)
    terms = (
        (say * surplus).alias("surplus"),
        (say * by_chance * (n - 1)).alias("evidence"),
    )
    members = union_all(
        rows.filter("n > 0").select(lit(name).alias("level"), *terms)
        for name, rows in levels.items()
    )
    moments = {
        level: sums
        for level, *sums in members.groupBy("level")
        .sum("surplus", "evidence")
        .collect()
    }

    def strength(scatter: float = 0.0, evidence: float = 0.0) -> float:
        correlation = (scatter + _PRIOR_EVIDENCE * _PRIOR_CORRELATION) / (
            evidence + _PRIOR_EVIDENCE
        )
        return 1 / min(max(correlation, _LEAST_CORRELATION), _MOST_CORRELATION) - 1

    return {level: strength(*moments.get(level, ())) for level in levels}
