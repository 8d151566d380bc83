"""Train a text quality classifier on labelled documents and use it to score a corpus.

The model is an ``additive_model`` over document-level ``FEATURES``, which need no vocabulary and therefore transfer
across languages. Scores depend only on the text.
"""

from __future__ import annotations

import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, arrow_udf, broadcast, col, xxhash64

from tallyhouse.llm.additive_model import AdditiveModel, BoostingParams, fit
from tallyhouse.llm.rows import column
from tallyhouse.operators.staging import stage

MAX_EXAMPLES = 200_000

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&@^~=+",
    "separators": b"|<>/\\[]{}_",
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)

# All features except the first are normalised by the number of words, lines, trigrams or (for byte classes) bytes.
FEATURES = (
    "words",
    "bytes_per_word",
    "distinct_words",
    "commonest_word",
    "words_per_line",
    "repeated_lines",
    "repeated_triples",
    *_BYTE_CLASSES,
)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    params: BoostingParams = BoostingParams(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> AdditiveModel:
    """Fit a model on up to ``max_examples`` labelled documents, sampling the ids with the smallest hashes.

    The limit bounds both the broadcast labels and the collected feature rows; text is never shuffled or collected.
    Labels other than 0 and 1, rows with a null id and labels with no matching document are ignored. Duplicate ids in
    either table are reduced to one example with the minimum label and feature vector. Null and empty texts are
    valid examples. With no examples, the model always predicts 0.5.
    """
    typed_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("double").alias("label")
    )
    deduped_labels = (
        typed_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    sampled_labels = stage(
        deduped_labels.orderBy(xxhash64("id"), "id").limit(max_examples)
    )

    def featurise(texts: pa.Array) -> pa.Array:
        return pa.array(_build_feature_matrix(texts).tolist(), pa.list_(pa.float64()))

    examples = (
        docs.select(
            column(id_col).alias("id"), column(text_col).cast("binary").alias("text")
        )
        .join(broadcast(sampled_labels), "id")
        .select(
            "id",
            array_append(
                arrow_udf(featurise, "array<double>")("text"), col("label")
            ).alias("example"),
        )
        .groupBy("id")
        .agg(F.min("example").alias("example"))
        .toArrow()
        .sort_by("id")
    )
    matrix = (
        examples["example"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES) + 1)
    )
    return fit(np.asfortranarray(matrix[:, :-1]), matrix[:, -1].copy(), params)


def score_documents(
    docs: DataFrame, model: AdditiveModel, *, text_col: str = "text"
) -> DataFrame:
    """Add or replace a ``score`` column with the predicted probability of label 1, without a shuffle.

    Null text is scored as empty text, long texts are not truncated, and identical texts get the same score.
    Empty input gives empty output.
    """
    return docs.withColumn("score", _predict_probability(column(text_col), model))


def _predict_probability(text: Column, model: AdditiveModel) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_build_feature_matrix(texts)))

    return arrow_udf(predict_batch, "double")(text.cast("binary"))


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array(
        [extract_text_features(text.as_py() or b"") for text in texts]
    ).reshape(-1, len(FEATURES))


def extract_text_features(text: bytes) -> list[float]:
    """Compute the ``FEATURES`` of one UTF-8 text. Ratios with a zero denominator are 0."""
    words = text.split()
    word_counts = Counter(words)
    lines = list(filter(bytes.strip, text.split(b"\n")))
    n_trigrams = max(len(words) - 2, 0)
    ratios = [
        (len(text), len(words)),
        (len(word_counts), len(words)),
        (max(word_counts.values(), default=0), len(words)),
        (len(words), len(lines)),
        (len(lines) - len(set(lines)), len(lines)),
        (n_trigrams - len(set(zip(words, words[1:], words[2:]))), n_trigrams),
    ]
    class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_CLASS_MATRIX
    )
    return [
        len(words),
        *(num / denom if denom else 0.0 for num, denom in ratios),
        *class_counts / max(len(text), 1),
    ]
