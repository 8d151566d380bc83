"""Tests for the corpus pipeline, using documents with injected defects."""

from unittest import mock

import pytest

import corpus_pipeline
from tallyhouse.operators.staging import stage
from tests.helpers import collect_multiset, collect_tuples
from tests.llm.helpers import (
    DOCUMENT_DDL,
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_document_rows,
    documents,
    generate_text,
    with_colliding_columns,
    write_documents,
    write_table,
)
from tests.llm.test_packing import assert_valid_packing

ITEM = generate_text("item", 30)
PASSAGE = generate_text("passage", 60)
CLEAN_DOCS = {
    doc_id: f"{generate_text(doc_id, 300)}\n{generate_text(f'second {doc_id}', 40)}"
    for doc_id in range(40)
}
CLEAN_DOCS[40] = f"{generate_text(40, 80)}\n{PASSAGE}"
DEFECTIVE_DOCS = {
    41: generate_text(41, 200).replace(" ", "### "),
    42: "too short",
    43: CLEAN_DOCS[1],
    44: f"{PASSAGE}\n{generate_text(44, 80)}",
    45: CLEAN_DOCS[2].replace("\n", " ").capitalize(),
    46: f"{generate_text(46, 100)} {ITEM} {generate_text(-46, 20)}",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory, spark):
    input_dir = write_documents(
        tmp_path_factory.mktemp("corpus"), (CLEAN_DOCS | DEFECTIVE_DOCS).values()
    )
    return write_table(
        input_dir, "benchmark", "item_id bigint, text string", [(1, ITEM)]
    )


def test_each_stage_removes_only_its_target_defects(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected, input_dtypes = CLEAN_DOCS | DEFECTIVE_DOCS, docs.dtypes
    dropped_ids = {
        "quality_rules": (41, 42),
        "line_dedup": (43,),
        "near_dedup": (45,),
        "decontamination": (46,),
    }
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = stage(step(spark, docs, folder))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids[name]
        }
        if name == "line_dedup":
            expected[44] = generate_text(44, 80)
        assert docs.dtypes == input_dtypes
        assert collect_multiset(docs) == collect_multiset(
            documents(spark, expected.items())
        )
    assert_valid_packing(corpus_pipeline.run(spark, folder).collect(), expected)


def test_resumes_from_last_checkpoint_unless_input_changes(
    spark, tmp_path, monkeypatch
):
    texts = {1: CLEAN_DOCS[1], 46: DEFECTIVE_DOCS[46]}
    output_dir = str(tmp_path / "output")
    rows = [(*row, "extra") for row in make_document_rows(texts.items())]
    write_table(tmp_path, "documents", f"{DOCUMENT_DDL}, commit string", rows)
    input_dir = write_table(
        tmp_path,
        "benchmark",
        "item_id bigint, text string",
        [(1, generate_text("other item", 20))],
    )
    stage_mocks = {name: mock.Mock(wraps=step) for name, step in corpus_pipeline.STAGES}
    monkeypatch.setattr(corpus_pipeline, "STAGES", list(stage_mocks.items()))

    stage_mocks["packing"].side_effect = InterruptedError
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_with_checkpoints(spark, input_dir, output_dir)
    stage_mocks["packing"].side_effect = None
    results = corpus_pipeline.run_with_checkpoints(spark, input_dir, output_dir)
    assert [step.call_count for step in stage_mocks.values()] == [1, 1, 1, 1, 2]
    assert collect_multiset(results["decontamination"], "_commit") == {("extra",): 2}
    assert_valid_packing(results["packing"].collect(), texts)

    write_table(tmp_path, "benchmark", "item_id bigint, text string", [(1, ITEM)])
    assert_valid_packing(
        corpus_pipeline.run_with_checkpoints(spark, input_dir, output_dir)[
            "packing"
        ].collect(),
        {1: CLEAN_DOCS[1]},
    )


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("quality_rules", 4),
        ("line_dedup", 15),
        ("near_dedup", 11),
        ("decontamination", 15),
    ],
)
def test_filtering_stages_handle_edge_case_rows(spark, folder, name, n_rows):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 40), None, None),
        (None, None),
        *[(99, generate_text(2, 40))] * 2,
    ]
    output_cols = ("removed_runs", "matches", "kept")
    docs = with_colliding_columns(documents(spark, rows), *output_cols)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert result.dtypes == docs.dtypes
    output_rows = result.collect()
    assert len(output_rows) == n_rows
    assert_colliding_columns_preserved(output_rows, *output_cols)


def test_packing_handles_edge_case_rows(spark, folder):
    docs = with_colliding_columns(
        documents(spark, [(None, None, None, None), (1, ""), (1, "")]), "offset"
    )
    assert collect_multiset(
        corpus_pipeline.packing(spark, docs, folder), "doc_id", "ids"
    ) == {(None, bytes(4)): 1, (1, bytes(4)): 2}


@pytest.mark.parametrize("step", dict(corpus_pipeline.STAGES).values())
def test_empty_input(spark, folder, step):
    assert collect_tuples(step(spark, documents(spark, []), folder)) == []
