"""Tests for URL rules against reference SQL, and host reputation with known bad hosts. All data is synthetic."""

import random

import numpy as np
from pyspark.sql.functions import col, lit

from tallyhouse.catalog import build_sql_query
from tallyhouse.llm import queries
from tallyhouse.llm.reputation import with_host_levels
from tallyhouse.llm.url_filter import UrlRule, filter_urls, looks_like_spam
from tests.helpers import assert_matches_sql, collect_multiset, make_df, collect_tuples
from tests.llm.helpers import (
    PAGE_DDL,
    assert_colliding_columns_preserved,
    generate_text,
    with_colliding_columns,
    write_table,
)

URLS = {
    None: ("", "", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://example.org?to=/es/": ("example.org", "", None, "allow"),
    "HTTP://WWW.Example.ORG/en/12#x?y": (
        "www.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "://com/de/": ("com", "/de/", "com/de/", "block"),
    "http://Ä.example.com/fr/a\nb?u=http://example.com/de/": (
        "Ä.example.com",
        "/fr/a\nb",
        "com/fr/",
        "allow",
    ),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "http://example.com/de/"
    + "x" * 100_000: ("example.com", "/de/" + "x" * 100_000, "com/de/", "block"),
}
GOOD_HOSTS = {
    f"h{host}.good{domain}.example": (19, 1, 0)
    for domain in range(20)
    for host in range(3)
}
BAD_HOSTS = {f"h{host}.farm.example": (1, 19, 0) for host in range(6)}
BAD_HOSTS |= {f"www.spam{domain}.invalid": (0, 20, 0) for domain in range(12)}


def make_crawl_df(spark, host_counts):
    """Build a DataFrame of pages from each host's (good, bad, unlabelled) page counts."""
    rows = [
        (f"https://{host}/{i}", label)
        for host, counts in host_counts.items()
        for label, count in zip((False, True, None), counts)
        for i in range(count)
    ]
    return make_df(spark, "url string, is_bad boolean", rows)


def test_url_rules_match_reference_sql(spark, typical_dir, assert_native):
    result = queries.url_verdicts(spark, typical_dir)
    assert_native(result)
    matched_rules = result.select("page_id", "host", "path", "rule").toArrow()
    assert_matches_sql(matched_rules, build_sql_query("fitting_url_rules"), typical_dir)


def test_verdicts_for_edge_case_urls(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        "pages",
        PAGE_DDL,
        [(page_id, url, None) for page_id, url in enumerate(URLS)],
    )
    result = queries.url_verdicts(spark, data_dir).orderBy("page_id")
    assert collect_tuples(result, "host", "path", "rule", "verdict") == list(
        URLS.values()
    )


def test_extracts_hostname_domain_and_suffix(spark):
    expected = [
        ("a.b.example.com", "a.b.example.com", "example.com", "com"),
        (
            "guest@www.example.co.uk.:8080",
            "www.example.co.uk",
            "example.co.uk",
            "co.uk",
        ),
        ("192.0.2.7:80", "192.0.2.7", "192.0.2.7", ""),
        ("[2001:db8::1]", "[2001:db8::1]", "[2001:db8::1]", ""),
        ("localhost", "localhost", "localhost", "localhost"),
        ("", "", "", ""),
    ]
    assert (
        collect_tuples(
            with_host_levels(
                make_df(spark, "host string", [row[:1] for row in expected])
            )
        )
        == expected
    )


def collect_blocked_hosts(spark, host_counts, rules=()):
    blocked_df = filter_urls(
        make_crawl_df(spark, host_counts), col("is_bad"), rules
    ).filter("verdict = 'block'")
    return {host for (host,) in collect_tuples(blocked_df, "host")}


def test_host_with_few_labels_falls_back_to_domain_and_suffix_priors(
    spark, no_broadcasts
):
    suspect = {"new.farm.example": (0, 0, 1), "www.new.invalid": (0, 0, 1)}
    trusted = {"unlucky.good2.example": (0, 2, 0), "new.example": (0, 0, 1)}
    assert collect_blocked_hosts(spark, GOOD_HOSTS | BAD_HOSTS | suspect | trusted) == {
        *BAD_HOSTS,
        *suspect,
    }


def test_many_host_labels_outweigh_domain_prior_and_rules_override_both(spark):
    host_counts = (
        GOOD_HOSTS
        | BAD_HOSTS
        | {"hacked.good1.example": (5, 195, 0), "honest.farm.example": (60, 1, 0)}
    )
    blocked = collect_blocked_hosts(
        spark, host_counts, [UrlRule("allow", "h0.farm.example")]
    )
    assert blocked == {*BAD_HOSTS, "hacked.good1.example"} - {"h0.farm.example"}


def test_shrinkage_reduces_error_and_lower_bounds_cover_true_rates(spark):
    rng = random.Random(1)
    true_rates = {}
    host_counts = {}
    for domain in range(80):
        mean = rng.betavariate(2, 4)
        for host in (f"h{i}.d{domain}.example" for i in range(8)):
            true_rates[host] = rng.betavariate(20 * mean, 20 * (1 - mean))
            labels = [
                rng.random() < true_rates[host] for _ in range(rng.randint(1, 12))
            ]
            host_counts[host] = (labels.count(False), labels.count(True), 0)
    estimates = set(
        collect_tuples(
            filter_urls(make_crawl_df(spark, host_counts), col("is_bad")),
            "host",
            "bad_rate",
            "bad_rate_low",
        )
    )
    raw_mse = np.mean(
        [
            (bad / (good + bad) - true_rates[host]) ** 2
            for host, (good, bad, _) in host_counts.items()
        ]
    )
    assert (
        np.mean([(rate - true_rates[host]) ** 2 for host, rate, _ in estimates])
        < raw_mse / 3
    )
    assert (
        np.mean([lower_bound <= true_rates[host] for host, _, lower_bound in estimates])
        > 0.88
    )


def test_weak_labels(spark):
    text = generate_text(1, 60)
    expected = {
        None: None,
        "<p> </p>&nbsp;": None,
        f'<style>*{{}}</style><SCRIPT>casino("</p>$$$")</SCRIPT><!-- poker > --><a href="/xxx">{text}</a>': False,
        f"<p>{text} alphabets</p>": False,
        f"<p>{text} Best CASINO!</p>": True,
        f"<p>{text.upper()}</p>": True,
        f"<p>{text.replace(' ', ' | ')}": True,
        "<script " * 20_000: None,
    }
    pages = make_df(spark, "html string", [(html,) for html in expected])
    assert (
        dict(collect_tuples(pages.select("html", looks_like_spam(col("html")))))
        == expected
    )


def test_handles_tied_rules_duplicate_rows_and_column_collisions(spark):
    pages = with_colliding_columns(
        make_df(spark, PAGE_DDL, [(None, "http://a.example/b", None)] * 2),
        "host",
        "verdict",
    )
    rules = [
        UrlRule("allow", "a.example"),
        UrlRule("block", "a.example"),
        UrlRule("allow", "example", "/b"),
    ]
    result = filter_urls(pages, lit(None), rules)
    assert collect_multiset(result, "host", "rule", "verdict", "bad_rate") == {
        ("a.example", "a.example/", "block", 0.5): 2
    }
    assert_colliding_columns_preserved(result.collect())


def test_empty_input(spark):
    assert collect_tuples(filter_urls(make_crawl_df(spark, {}), col("is_bad"))) == []
