"""Tests for the additive model on known target functions and the quality classifier on held-out labels."""

from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import classifier, queries
from tallyhouse.llm.additive_model import AdditiveModel, BoostingParams, fit
from tallyhouse.llm.classifier import (
    FEATURES,
    score_documents,
    extract_text_features,
    train_classifier,
)
from tests.helpers import make_df, collect_tuples
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
    write_table,
)

LABEL_DDL = "doc_id bigint, quality int"


def train_and_evaluate(label_fn, boosting_params):
    features = np.random.default_rng(1).uniform(-1, 1, (6000, 4))
    labels = label_fn(features).astype(float)
    model = fit(features[:4000], labels[:4000], boosting_params)
    return model, np.mean(
        (model.probabilities(features[4000:]) >= 0.5) == labels[4000:]
    )


def test_main_effect_learns_non_monotonic_function():
    model, accuracy = train_and_evaluate(
        lambda features: np.abs(features[:, 2]) < 0.5, BoostingParams(pairs=0)
    )
    assert accuracy > 0.97
    assert np.argmax([np.ptp(term.table) for term in model.terms]) == 2


def test_learning_xor_requires_pairwise_interaction():
    def compute_xor_labels(features):
        return (features[:, 1] > 0) != (features[:, 3] > 0)

    assert train_and_evaluate(compute_xor_labels, BoostingParams(pairs=0))[1] < 0.6
    model, accuracy = train_and_evaluate(compute_xor_labels, BoostingParams(pairs=1))
    assert accuracy > 0.95
    assert model.terms[-1].features == (1, 3)


def test_json_round_trip_preserves_model_scores():
    features = np.column_stack(
        [np.random.default_rng(2).normal(size=(300, 2)), np.ones(300)]
    )
    model = fit(features, (features[:, 0] > 0).astype(float))
    assert (
        AdditiveModel.from_json(model.to_json()).probabilities(features)
        == model.probabilities(features)
    ).all()


def test_text_features_match_hand_computed_values():
    features = dict(
        zip(FEATURES, extract_text_features(b"a b C!\n\na b C!\n12 #\n"), strict=True)
    )
    assert features == pytest.approx(
        dict.fromkeys(FEATURES, 0)
        | {
            "words": 8,
            "bytes_per_word": 20 / 8,
            "distinct_words": 5 / 8,
            "commonest_word": 2 / 8,
        }
        | {"words_per_line": 8 / 3, "repeated_lines": 1 / 3, "repeated_triples": 1 / 6}
        | {
            "lower_case": 0.2,
            "upper_case": 0.1,
            "digits": 0.1,
            "exclamations": 0.1,
            "symbols": 0.05,
        }
    )


def test_predicts_held_out_labels_without_leakage(spark, typical_dir, tmp_path):
    scored_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, typical_dir).collect()
    }
    assert all(
        row.held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scored_by_id.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_by_id.values()
    )

    labels = [
        (row["doc_id"], row["quality"])
        for row in pq.read_table(f"{typical_dir}/labels.parquet").to_pylist()
    ]
    for expected in (0, 1):
        predictions = [
            scored_by_id[doc_id].predicted
            for doc_id, label in labels
            if label == expected and scored_by_id[doc_id].held_out
        ]
        assert predictions.count(expected) >= 0.9 * len(predictions) > 0

    (tmp_path / "documents.parquet").symlink_to(f"{typical_dir}/documents.parquet")
    write_table(
        tmp_path,
        "labels",
        LABEL_DDL,
        [(doc_id, label ^ scored_by_id[doc_id].held_out) for doc_id, label in labels],
    )
    assert {
        row.doc_id: row
        for row in queries.quality_scores(spark, str(tmp_path)).collect()
    } == scored_by_id


def test_training_caps_examples_and_ignores_invalid_labels(spark, monkeypatch):
    monkeypatch.setattr(
        classifier, "fit", lambda features, labels, boosting: labels.tolist()
    )
    docs_df = with_colliding_columns(
        documents(
            spark,
            [(1, "a"), (1, "a"), (1, "b c"), (2, None), (3, ""), (4, "d"), (None, "e")],
        )
    )
    labels_df = make_df(
        spark,
        LABEL_DDL,
        [(1, 1), (1, 0), (2, 1), (2, 1), (3, None), (4, 7), (5, 1), (None, 1)],
    )
    assert train_classifier(docs_df, labels_df) == [0, 1]

    many_docs_df = documents(spark, ((doc_id, "text") for doc_id in range(50)))
    assert (
        len(
            train_classifier(
                many_docs_df,
                make_df(spark, LABEL_DDL, [(doc_id, 1) for doc_id in range(50)]),
                max_examples=7,
            )
        )
        == 7
    )


def test_scores_edge_case_texts_without_truncation(spark):
    training_texts = [
        generate_text(doc_id, 40) + " ###" * (40 * (doc_id % 2)) for doc_id in range(60)
    ]
    labels_df = make_df(
        spark, LABEL_DDL, [(doc_id, 1 - doc_id % 2) for doc_id in range(60)]
    )
    model = train_classifier(documents(spark, enumerate(training_texts)), labels_df)
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " ###" * 30_000]
    docs_df = with_colliding_columns(documents(spark, enumerate(texts)), "score")
    scored_rows = score_documents(docs_df, model).orderBy("doc_id").collect()
    assert all(0 < row.score < 1 for row in scored_rows)
    assert scored_rows[0].score == scored_rows[1].score
    assert scored_rows[-2].score > 0.5 > scored_rows[-1].score
    assert_colliding_columns_preserved(scored_rows)


def test_handles_empty_tables(spark):
    empty_df = documents(spark, [])
    model = train_classifier(empty_df, make_df(spark, LABEL_DDL, []))
    assert collect_tuples(
        score_documents(documents(spark, [(1, "text")]), model), "score"
    ) == [(0.5,)]
    assert collect_tuples(score_documents(empty_df, model)) == []
