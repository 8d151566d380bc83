"""Tests for license phrase matching against reference SQL, and for the containment join against brute force."""

import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tallyhouse.catalog import build_sql_query
from tallyhouse.llm import queries
from tallyhouse.llm.containment import containment_join, extract_template_tokens
from tallyhouse.llm.licenses import scan_licenses
from tests.helpers import assert_matches_sql, collect_multiset, make_df, collect_tuples
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    with_colliding_columns,
    write_documents,
)

# Synthetic texts based on standard license notice wording, mapped to their expected labels.
EXAMPLES = {
    "GNU General\nPublic-License, the MIT  license; cc cc by by; Apache License and apache_license": (
        "apache,cc-by,gpl,mit"
    ),
    "submit license, mit licenses, écc by, MİT license, gnu general public": "",
    "/*\n * Redistribution and use in source and binary\n * forms, with or without changes, are permitted\n"
    " * provided the following conditions are met:\n */": "bsd",
    "Released under the Zebra License.": "",
    "Licensed under CC BY-NC-SA 4.0.": "cc-by,cc-by-nc,cc-by-sa",
    "We sold all.\nThe rights lapsed\n\nA table was reserved.": "",
    f"{EDGE_CASE_TEXTS[-1]}\n\n(c) Example. ALL RIGHTS RESERVED": "all-rights-reserved",
}


@pytest.mark.parametrize("threshold", [0.3, 0.7, 0.8, 1.0])
def test_containment_join_returns_exactly_the_pairs_meeting_threshold(spark, threshold):
    rng = random.Random(1)

    def sample_tokens(max_tokens):
        return rng.choices(
            [f"t{rank}" for rank in range(40)],
            range(80, 0, -2),
            k=rng.randint(0, max_tokens),
        )

    templates = [
        *(set(sample_tokens(16)) for _ in range(25)),
        {"t0", "t1", "t2", "t3", "unseen"},
        set(),
    ]
    blocks = [sample_tokens(60) for _ in range(400)]
    blocks_df = make_df(
        spark, "block int, words array<string>", list(enumerate(blocks))
    )
    blocks_df = blocks_df.withColumn(
        "tokens", extract_template_tokens(col("words"), templates)
    )
    joined_df = containment_join(blocks_df, templates, threshold)
    expected = [
        (block_id, template_id, len(template & set(words)) / len(template))
        for block_id, words in enumerate(blocks)
        for template_id, template in enumerate(templates)
        if template
        and len(template & set(words)) >= Fraction(str(threshold)) * len(template)
    ]
    assert (
        sorted(collect_tuples(joined_df, "block", "template", "containment"))
        == expected
        != []
    )


def test_license_labels_match_reference_sql(spark, typical_dir, assert_native):
    result = queries.license_labels(spark, typical_dir)
    assert_native(result)
    table = result.toArrow()
    assert_matches_sql(
        table.drop_columns(["labels", "score"]),
        build_sql_query("license_phrases"),
        typical_dir,
    )
    for row in table.to_pylist():
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert 0 <= row["score"] <= 1


def test_labels_examples_and_edge_case_texts(spark, tmp_path):
    input_dir = write_documents(tmp_path, [*EXAMPLES, *EDGE_CASE_TEXTS])
    table = queries.license_labels(spark, input_dir).toArrow().sort_by("doc_id")
    assert_matches_sql(
        table.drop_columns(["labels", "score"]),
        build_sql_query("license_phrases"),
        input_dir,
    )
    assert table["labels"].to_pylist() == [
        *EXAMPLES.values(),
        *[""] * len(EDGE_CASE_TEXTS),
    ]
    assert table["score"].to_pylist()[1:5] == [0, 17 / 19, 0, 1]


def test_handles_null_ids_duplicate_rows_and_colliding_columns(spark, no_broadcasts):
    notice = "All rights reserved"
    docs = documents(
        spark,
        [
            (None, notice),
            (None, "other"),
            (1, notice),
            (1, notice),
            (1, None, None, None),
        ],
    )
    result = scan_licenses(with_colliding_columns(docs, "labels", "blocks"))
    assert collect_multiset(result, "doc_id", "n_words", "score") == {
        (None, 3, 1): 1,
        (None, 1, 0): 1,
        (1, 3, 1): 2,
        (1, 0, 0): 1,
    }


def test_empty_input_or_empty_license_patterns(spark):
    assert collect_tuples(scan_licenses(documents(spark, []))) == []
    result = scan_licenses(
        documents(spark, [(1, "MIT license")]), notices=[], phrases={}
    )
    assert collect_tuples(result) == [(1, 2, 0, None, None, [], [], 0, [])]
