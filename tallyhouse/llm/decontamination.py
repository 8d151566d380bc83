"""Detect benchmark contamination in documents using sliding-window SimHash.

For each distinct item length, a window of that many words slides over each document with a stride of one word. A
multi-index over the item fingerprints returns candidates within ``radius`` bits of the window's fingerprint, which
are verified by the exact weighted Jaccard similarity of their shingles. See ``shingles`` for tokenisation and weights.

A window's similarity is bounded by the fraction of its shingle weight that occurs anywhere in the benchmark. Windows
whose upper bound is below the threshold cannot pass verification, so they are pruned before fingerprinting.

The benchmark is sent to tasks in size-limited blocks, with one pass per block. The corpus is never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat,
    lit,
    make_valid_utf8,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from tallyhouse.llm.buffers import expand_counts, slice_texts
from tallyhouse.llm.hamming_index import HammingIndex
from tallyhouse.llm.rows import PassthroughColumns, column
from tallyhouse.llm.shingles import (
    TokenizedTexts,
    cumulative_bit_votes,
    weighted_jaccard,
    window_fingerprints,
)
from tallyhouse.llm.text import text_or_empty
from tallyhouse.operators.staging import IterationCheckpointer

_MATCH_SCHEMA = "first_word long, n_words long, distance int, similarity double"
_TEXT_BYTES_PER_CHUNK = 2**20
_WINDOWS_PER_CHUNK = 2**13
_INDEX_BYTES_PER_ITEM = 256
_PREFILTER_BITS = 22


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document windows to benchmark items.

    A match must be within Hamming distance ``radius`` and reach ``min_similarity`` over shingles of ``shingle_words``
    words. At a similarity of 0.8, fingerprints differ by about 10 bits, and by more than 17 in 1 of 200 cases. Exact
    copies have identical fingerprints. ``block_bytes`` limits the benchmark text per task and does not affect results.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    block_bytes: int = 8 * 2**20

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_similarity <= 1
            or self.radius < 0
        ):
            raise ValueError(f"these settings can match nothing or everything: {self}")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add a ``matches`` column with the best-matching window for each benchmark item found in the text.

    Each match has the ``item_id``, the window's ``first_word`` (zero-based) and ``n_words``, the Hamming ``distance``
    between the fingerprints and the ``similarity``. Ties go to the earliest window, and matches are sorted.

    Null and empty texts and items never match. An item shorter than a shingle must match word for word, and a text
    shorter than an item is treated as one window. Long texts are searched in full. Neither rows nor items are
    deduplicated. An existing ``matches`` column is replaced. An empty benchmark produces no matches, and empty
    input gives empty output.
    """
    passthrough = PassthroughColumns(docs)
    items = benchmark.select(
        column(item_id_col).alias("item_id"), _sanitize_text(item_text_col)
    )
    return passthrough.restored(
        _add_matches(
            docs.select(*passthrough.hidden(), _sanitize_text(text_col)), items, config
        ),
        "matches",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    text_col: str = "text",
    item_text_col: str = "text",
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no matches, preserving the input schema."""
    passthrough = PassthroughColumns(docs)
    items = benchmark.select(lit(0).alias("item_id"), _sanitize_text(item_text_col))
    with_matches = _add_matches(
        docs.select(*passthrough.hidden(), _sanitize_text(text_col)), items, config
    )
    return passthrough.restored(with_matches.where(F.size("matches") == 0))


def _sanitize_text(text_col: str) -> Column:
    return make_valid_utf8(text_or_empty(column(text_col))).alias("text")


def _add_matches(df: DataFrame, items: DataFrame, config: MatchConfig) -> DataFrame:
    item_id_field = StructField("item_id", items.schema["item_id"].dataType)
    matches_type = ArrayType(
        StructType([item_id_field, *StructType.fromDDL(_MATCH_SCHEMA)])
    )
    df = df.withColumn("matches", array().cast(matches_type))
    checkpointer = IterationCheckpointer(df.sparkSession)
    for block_idx, block in enumerate(_iter_item_blocks(items, config.block_bytes)):
        block_matches = _make_match_udf(block, config, matches_type)("text")
        df = (checkpointer.advance(df) if block_idx else df).withColumn(
            "matches", concat("matches", block_matches)
        )
    return df.withColumn("matches", sort_array("matches"))


def _iter_item_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[list[tuple[Any, str]]]:
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        block.append((item_id, text))
        size += len(text.encode()) + _INDEX_BYTES_PER_ITEM
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _make_match_udf(
    block: list[tuple[Any, str]], config: MatchConfig, matches_type: ArrayType
):
    """Build an Arrow UDF that matches each text against one block of benchmark items."""
    item_ids, item_texts = zip(*block)
    words = TokenizedTexts(pa.array(item_texts))
    widths = np.minimum(np.diff(words.text_starts), config.shingle_words)
    indexes = [
        _BenchmarkIndex(words, np.flatnonzero(widths == width), width, config)
        for width in {*widths.tolist()} - {0}
    ]
    arrow_type = to_arrow_type(matches_type)

    def match_batch(texts: pa.Array) -> pa.Array:
        results = []
        for chunk in slice_texts(texts, _TEXT_BYTES_PER_CHUNK):
            doc_words = TokenizedTexts(chunk)
            best_matches: list[dict[int, tuple]] = [{} for _ in range(len(chunk))]
            for index in indexes:
                for text_idx, item_idx, *window, similarity in index.verified(
                    doc_words
                ):
                    if (
                        item_idx not in best_matches[text_idx]
                        or similarity > best_matches[text_idx][item_idx][-1]
                    ):
                        best_matches[text_idx][item_idx] = (
                            item_ids[item_idx],
                            *window,
                            similarity,
                        )
            results += [
                list(matches_by_item.values()) for matches_by_item in best_matches
            ]
        return pa.array(results, arrow_type)

    return arrow_udf(match_batch, matches_type)


class _BenchmarkIndex:
    """An index of benchmark items with the same shingle ``width``, with one ``HammingIndex`` per shingle count."""

    def __init__(
        self,
        words: TokenizedTexts,
        item_indices: np.ndarray,
        width: int,
        config: MatchConfig,
    ):
        self._width = width
        self._min_similarity = config.min_similarity
        self._spelled: dict[int, bytes] = {}
        self._items: dict[int, list[int]] = defaultdict(list)
        hashes = words.shingle_hashes(width)
        fingerprints = defaultdict(list)
        item_hashes = []
        for item_idx in item_indices.tolist():
            start, end = words.text_starts[item_idx : item_idx + 2]
            positions = np.arange(start, end - width + 1)
            votes = cumulative_bit_votes(
                hashes[positions], words.shingle_weights(positions, width)
            )
            fingerprints[len(positions)].append(
                window_fingerprints(votes, np.array([0]), len(positions))[0]
            )
            item_hashes.append(hashes[positions])
            self._items[len(positions)].append(item_idx)
            self._spelled[item_idx] = b" ".join(words.spelled(start, end - start))
        self._indexes = {
            size: HammingIndex(np.array(group), config.radius)
            for size, group in fingerprints.items()
        }
        self._known = np.unique(np.concatenate(item_hashes))
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[self._known >> (64 - _PREFILTER_BITS)] = True

    def verified(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, int, int, float]]:
        """Yield (text index, item index, first word, word count, distance, similarity) for each matching window.

        Each item's matches are yielded in text order.
        """
        for start, length, item_idx, distance in self._candidates(words):
            similarity = weighted_jaccard(
                words.spelled(start, length),
                self._spelled[item_idx].split(),
                self._width,
            )
            if similarity >= self._min_similarity:
                text_idx = words.text_of(start)
                yield text_idx, item_idx, start - words.text_starts[
                    text_idx
                ], length, distance, similarity

    def _candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
        hashes = words.shingle_hashes(self._width)
        hits = self._known_among(hashes)
        max_size = max(self._indexes)
        near_hits = _positions_near_hits(hits, max_size - 1, len(hashes))
        for chunk_start in range(0, len(near_hits), _WINDOWS_PER_CHUNK):
            positions = near_hits[
                chunk_start : chunk_start + _WINDOWS_PER_CHUNK + max_size - 1
            ]
            weights = words.shingle_weights(positions, self._width)
            votes = cumulative_bit_votes(hashes[positions], weights)
            total_cumsum, hit_cumsum = (
                np.cumsum(np.append(0, values))
                for values in (weights, weights * np.isin(positions, hits))
            )
            start_positions = positions[:_WINDOWS_PER_CHUNK]
            text_indices = words.text_of(start_positions)
            n_remaining = (
                words.text_starts[text_indices + 1]
                - start_positions
                - (self._width - 1)
            )
            size_limits = np.where(
                (start_positions == words.text_starts[text_indices])
                & (n_remaining > 0),
                n_remaining,
                max_size,
            )
            n_available = np.minimum(
                n_remaining, _remaining_run_lengths(positions)[:_WINDOWS_PER_CHUNK]
            )
            for size, index in self._indexes.items():
                sizes = np.minimum(size_limits, size)
                starts = np.flatnonzero(sizes <= n_available)
                ends = starts + sizes[starts]
                upper_bound = (hit_cumsum[ends] - hit_cumsum[starts]) / (
                    total_cumsum[ends] - total_cumsum[starts]
                )
                starts = starts[upper_bound >= self._min_similarity]
                if len(starts):
                    for window_idx, stored_idx, distance in index.search(
                        window_fingerprints(votes, starts, sizes[starts])
                    ):
                        start = starts[window_idx]
                        yield positions[start], sizes[
                            start
                        ] + self._width - 1, self._items[size][stored_idx], distance

    def _known_among(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions of hashes found in any item. A prefilter on leading bits avoids most binary searches."""
        candidates = np.flatnonzero(
            self._sieve[(hashes >> (64 - _PREFILTER_BITS)).view(np.int64)]
        )
        return candidates[
            self._known.take(
                np.searchsorted(self._known, hashes[candidates]), mode="clip"
            )
            == hashes[candidates]
        ]


def _positions_near_hits(
    hits: np.ndarray, max_distance: int, n_positions: int
) -> np.ndarray:
    """Return, in order, the positions below ``n_positions`` within ``max_distance`` of any of the sorted ``hits``."""
    ends = np.minimum(hits + max_distance + 1, n_positions)
    starts = np.maximum(hits - max_distance, np.append(0, ends)[:-1])
    hit_indices, offsets = expand_counts(ends - starts)
    return starts[hit_indices] + offsets


def _remaining_run_lengths(positions: np.ndarray) -> np.ndarray:
    """Return the length of the run of consecutive values starting at each of the sorted ``positions``."""
    indices = np.arange(len(positions))
    run_ids = positions - indices
    return np.searchsorted(run_ids, run_ids, side="right") - indices
