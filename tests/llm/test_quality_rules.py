"""Tests for text statistics, quantile sketches and the quality thresholds derived from them."""

import numpy as np
import pytest

from tallyhouse.catalog import build_sql_query
from tallyhouse.llm import queries
from tallyhouse.llm.quality_rules import (
    QualityPolicy,
    QualityRule,
    drop_low_quality,
    evaluate_quality,
)
from tallyhouse.llm.quantile_sketch import (
    RELATIVE_ERROR,
    merge,
    estimate_quantiles,
    sketch,
)
from tests.helpers import assert_matches_sql, collect_multiset, make_df, collect_tuples
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
    write_documents,
)


def generate_text_with_symbols(seed):
    return " ".join(
        f"<{word}>" if i % 3 == 0 else word
        for i, word in enumerate(generate_text(seed, 90).split())
    )


def test_quality_results_match_reference_sql_and_labels(
    spark, typical_dir, assert_native
):
    result = queries.quality_verdicts(spark, typical_dir)
    assert_native(result)
    assert_matches_sql(
        result.drop("kept", "failed_rules").toArrow(),
        build_sql_query("text_counts"),
        typical_dir,
    )

    labels = queries.read_table(spark, typical_dir, "labels")
    outcome_counts = collect_multiset(
        result.join(labels, "doc_id"), "quality", "base_failed", "kept"
    )
    assert outcome_counts[0, True, True] == outcome_counts[1, True, True] == 0
    assert outcome_counts[1, False, False] <= 0.01 * outcome_counts[1, False, True]
    assert outcome_counts[0, False, True] <= 0.15 * outcome_counts[0, False, False]


def test_edge_case_texts_match_reference_sql(spark, tmp_path):
    random_texts = [
        " ".join(np.random.default_rng(seed).choice(["a", "b"], seed))
        for seed in range(60)
    ]
    input_dir = write_documents(
        tmp_path,
        [
            *EDGE_CASE_TEXTS,
            *random_texts,
            f"{EDGE_CASE_TEXTS[-1]} {generate_text(1200, 9)}",
        ],
    )
    result = queries.quality_verdicts(spark, input_dir).drop("kept", "failed_rules")
    assert_matches_sql(result.toArrow(), build_sql_query("text_counts"), input_dir)


def test_text_counts_match_known_values(spark):
    text = "1 2 3 4 5 6 7 8 9\n\né# <b>\n\n1 2 3 4 5 6 7 8 9\nend"
    assert collect_tuples(
        evaluate_quality(documents(spark, [(1, text)]), carry=[])
    ) == [(21, 26, 3, 1, 18, True, False, [])]


def test_sketches_merge_losslessly_and_meet_error_bound(spark):
    values = np.append(np.random.default_rng(1).lognormal(0, 3, 4000), np.zeros(1000))
    df = make_df(
        spark,
        "part int, value double",
        [(0, None), *((i % 7, value) for i, value in enumerate(values))],
    )
    partial_sketches = sketch(df, ["part"], "value")
    assert collect_multiset(merge(partial_sketches, [])) == collect_multiset(
        sketch(df, [], "value")
    )

    n, *estimates = estimate_quantiles(
        partial_sketches, [], a=0.1, b=0.25, c=0.5, d=0.99
    ).first()
    assert n == 5000
    exact = np.quantile(values, [0.1, 0.25, 0.5, 0.99], method="inverted_cdf")
    assert estimates == pytest.approx(exact, rel=RELATIVE_ERROR)


def test_outlier_thresholds_depend_on_source(spark, no_broadcasts):
    rows = [(seed, generate_text(seed, 90), "en", "news") for seed in range(900)]
    rows += [
        (seed, generate_text_with_symbols(seed), "en", "code")
        for seed in range(900, 1180)
    ]
    cases = [
        (-1, "en", "news"),
        (-2, "en", "code"),
        (-3, "en", "tiny source"),
        (-4, "tiny language", None),
    ]
    rows += [
        (doc_id, generate_text_with_symbols(0), *group) for doc_id, *group in cases
    ]
    rejected_df = evaluate_quality(documents(spark, rows)).filter("NOT kept")
    assert dict(collect_tuples(rejected_df, "doc_id", "failed_rules")) == {
        -1: ["symbols"],
        -3: ["symbols"],
        -4: ["symbols"],
    }


def test_metric_equal_to_threshold_passes(spark):
    strict_policy = QualityPolicy(
        [QualityRule("symbols", "n_symbols", "n_words", 0.0)], reach=0.0
    )
    docs = documents(
        spark,
        [
            *((seed, generate_text(seed, 30)) for seed in range(9)),
            (9, f"{generate_text(9, 30)} #"),
        ],
    )
    assert collect_tuples(
        evaluate_quality(docs, strict_policy).filter("NOT kept"), "doc_id"
    ) == [(9,)]


def test_handles_nulls_duplicate_rows_and_colliding_columns(spark):
    text = generate_text(1, 40)
    rows = [
        (None, text, None, None),
        *[(2, text, "en", None)] * 2,
        (3, None, "xx", "only null"),
        (4, ""),
    ]
    docs = with_colliding_columns(documents(spark, rows), "kept", "n_words")
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_multiset(filtered_df, "doc_id") == {(None,): 1, (2,): 2}
    assert_colliding_columns_preserved(filtered_df.collect(), "kept", "n_words")
    outcome_counts = collect_multiset(
        evaluate_quality(docs), "doc_id", "n_words", "kept"
    )
    assert outcome_counts == {
        (None, 40, True): 1,
        (2, 40, True): 2,
        (3, 0, False): 1,
        (4, 0, False): 1,
    }


def test_empty_input(spark):
    assert collect_tuples(evaluate_quality(documents(spark, []))) == []
