"""Tests for line-level deduplication, checked against a brute-force search for repeated runs of lines."""

import random

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.line_dedup import remove_repeated_runs, winnow
from tests.helpers import collect_multiset, make_df, collect_tuples
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
    write_documents,
)


def reference_deduplicate_lines(texts, min_lines=3, min_words=50):
    """Yield each text with repeated runs removed, checking every run of up to 12 non-blank lines in corpus order."""
    seen = set()
    for text in texts:
        lines = (text or "").encode().split(b"\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        removed_indices = set()
        for first in range(len(nonblank_indices)):
            for last in range(first, min(first + 12, len(nonblank_indices))):
                run = tuple(
                    lines[i].strip() for i in nonblank_indices[first : last + 1]
                )
                if len(run) >= min_lines or len(b" ".join(run).split()) >= min_words:
                    if run in seen:
                        removed_indices.update(
                            range(nonblank_indices[first], nonblank_indices[last] + 1)
                        )
                    seen.add(run)
        yield text and b"\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        ).decode()


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 50), (2, 50), (3, 6), (5, 9)])
def test_low_cardinality_lines_match_brute_force(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    line_pool = [
        "",
        "  ",
        "a",
        " a\r",
        "b b",
        "c c c",
        "d",
        "e e e e",
        "f f f f f f f",
        *map(str, range(12)),
    ]
    texts = [
        "\n".join(rng.choices(line_pool, [8] * 9 + [1] * 12, k=rng.randint(0, 14)))
        for _ in range(250)
    ]
    result = remove_repeated_runs(
        documents(spark, enumerate(texts)).repartition(5), min_lines, min_words
    )
    assert dict(collect_tuples(result, "doc_id", "text")) == dict(
        enumerate(reference_deduplicate_lines(texts, min_lines, min_words))
    )


def test_documents_match_brute_force(spark, typical_dir, tmp_path):
    texts = [
        *pq.read_table(f"{typical_dir}/documents.parquet")["text"].to_pylist(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    result = queries.deduplicated_lines(spark, write_documents(tmp_path, texts))
    assert dict(collect_tuples(result, "doc_id", "text")) == dict(
        enumerate(reference_deduplicate_lines(texts))
    )


def test_removes_repeated_runs_and_reports_line_ranges(spark):
    passage = generate_text(1, 50)
    texts = [
        f"Menu\na\nb\nc\nd\n{passage}",
        f"Menu\nx\na\nb\n\nc\nd\ny\n{passage}\nz",
        "a\nb\nq\nc\nd",
    ]
    result = remove_repeated_runs(documents(spark, enumerate(texts)))
    assert sorted(collect_tuples(result, "doc_id", "text", "removed_runs")) == [
        (0, texts[0], []),
        (1, "Menu\nx\ny\nz", [(2, 6), (8, 8)]),
        (2, texts[2], []),
    ]


def test_winnowing_covers_every_window_at_expected_density(spark):
    texts_df = make_df(
        spark, "doc int, text string", [(1, "\n".join(map(str, range(3000))))]
    )
    selected_lines = sorted(
        row.context[row.place].number for row in winnow(texts_df, min_lines=9).collect()
    )
    assert (
        max(
            curr - prev
            for prev, curr in zip([-1, *selected_lines], [*selected_lines, 3000])
        )
        <= 9
    )
    assert len(selected_lines) == pytest.approx(3000 * 2 / 10, rel=0.1)


def test_handles_null_ids_duplicate_rows_and_colliding_columns(spark, no_broadcasts):
    run = "a\nb\nc"
    rows = [
        (None, f"{run}\nnone"),
        *[(2, run), (3, f"{run}\nthree")] * 2,
        (4, None, None, None),
    ]
    result = remove_repeated_runs(
        with_colliding_columns(documents(spark, rows), "removed_runs")
    )
    assert collect_multiset(result, "doc_id", "text") == {
        (None, "none"): 1,
        (2, run): 2,
        (3, "three"): 2,
        (4, None): 1,
    }
    assert result.columns.count("removed_runs") == 1
    assert_colliding_columns_preserved(result.collect())


def test_run_is_kept_once_when_distinct_texts_share_an_id(spark):
    result = remove_repeated_runs(
        documents(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")])
    )
    assert sorted(len(text) for (text,) in collect_tuples(result, "text")) == [1, 7]


def test_empty_input(spark):
    assert collect_tuples(remove_repeated_runs(documents(spark, []))) == []
