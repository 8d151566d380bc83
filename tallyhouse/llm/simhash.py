"""Near-duplicate detection with SimHash, using Golay-code keys for candidate generation.

Fingerprints are deduplicated before comparison, so even a very large group of exact duplicates costs a single row.
Candidates that share a key are verified by Hamming distance in buckets of bounded size, and each batch of buckets
emits a spanning forest rather than all matching pairs. The groups are the connected components of those edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    size,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallyhouse.llm.buffers import expand_counts, slice_by_size
from tallyhouse.llm.golay import MAX_DISTANCE, fuzzy_keys
from tallyhouse.llm.rows import PassthroughColumns, column, document_key
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.shaping import literal_array, repartition_for_fanout
from tallyhouse.operators.staging import stage

SHINGLE_WORDS = 3
HASH_SEED = 42
HOT_BUCKET_THRESHOLD = 1024
_VALUES_PER_CHUNK = 2**16


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints match if their Hamming distance is at most ``max_distance``, with no false negatives. Null texts and
    texts without words have fingerprint 0 and are matched like any other. Long texts are not truncated, and duplicate
    rows are preserved. Rows with a null id are included; a group of only such rows has a null ``component_id``. Other
    columns are ignored. Empty input gives empty output.
    """
    fingerprints = _fingerprints(docs, shingle_words, id_col, text_col)
    components = _find_components(fingerprints, max_distance)
    representative_lookup = lookup_join(
        components, _select_representatives(components), ["component"], "inner"
    )
    return lookup_join(fingerprints, representative_lookup, ["fingerprint"]).select(
        col("doc.id").alias(id_col),
        "fingerprint",
        col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row from each of the ``near_duplicate_groups``, preserving the input columns.

    The row with the smallest id is kept, with ties broken by text hash. Among rows with the same id and text, the
    choice is arbitrary.
    """
    representatives = _select_representatives(
        _find_components(
            _fingerprints(docs, shingle_words, id_col, text_col), max_distance
        )
    )
    passthrough = PassthroughColumns(docs)
    # Duplicates are dropped map-side. The join reuses that shuffle only if both keys have exactly the same type.
    join_key = document_key(id_col, text_col).cast(
        representatives.schema["keeper"].dataType
    )
    keyed_df = docs.select(*passthrough.hidden(), join_key.alias("keeper"))
    return passthrough.restored(
        keyed_df.dropDuplicates(["keeper"]).join(representatives, "keeper", "left_semi")
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the text's SimHash as a signed long, by strict bitwise majority of its shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. A text with fewer words
    forms a single shingle.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    return arrow_udf(simhash_batch, "long")(text.cast("binary"))


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Build ``node``-``neighbour`` edges between distinct fingerprints, with the connectivity of all matching pairs.

    Near-duplicates of one text share the same keys, causing skew. Buckets larger than ``hot_bucket_threshold`` are
    rebucketed on finer keys: matching fingerprints are equal once the right three of their sixteen hex digits are
    masked, and at most 4,096 can share such a key. The threshold therefore affects performance but not the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the keys guarantee links of 0 to {MAX_DISTANCE} bits, not {max_distance}"
        )

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(fuzzy_keys(batch[0].to_numpy(), max_distance)),
                names=["key", "fingerprint"],
            )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for buckets in slice_by_size(
                batch[0], batch[0].value_lengths(), _VALUES_PER_CHUNK
            ):
                yield pa.record_batch(
                    list(_find_spanning_edges(buckets, max_distance)),
                    names=["node", "neighbour"],
                )

    # Partition by a hash: with the raw fingerprint, Spark would reuse the upstream aggregation's coalesced partitions.
    repartitioned_df = repartition_for_fanout(
        fingerprints.select("fingerprint"), xxhash64("fingerprint")
    )
    keyed_df = repartitioned_df.mapInArrow(generate_keys, "key long, fingerprint long")
    # Force a sort-merge join: Spark estimates one key per fingerprint and would broadcast 37 times the expected rows.
    bucket_sizes = keyed_df.groupBy("key").count().filter("count > 1").hint("merge")
    candidates = stage(lookup_join(keyed_df, bucket_sizes, ["key"], "inner"))

    is_hot = col("count") > hot_bucket_threshold
    masks = np.array(
        [
            sum(15 << 4 * digit for digit in digits)
            for digits in combinations(range(16), 3)
        ],
        np.uint64,
    )
    rebucketed_df = (
        candidates.filter(is_hot)
        .select("fingerprint")
        .distinct()
        .withColumn(
            "blanked", explode(literal_array(masks.view(np.int64).tolist(), "long"))
        )
        .withColumn("key", col("fingerprint").bitwiseOR(col("blanked")))
    )
    members = candidates.filter(~is_hot).unionByName(
        rebucketed_df, allowMissingColumns=True
    )
    buckets = members.groupBy("blanked", "key").agg(
        collect_list("fingerprint").alias("members")
    )
    return (
        buckets.filter(size("members") > 1)
        .select("members")
        .mapInArrow(verify_candidates, "node long, neighbour long")
    )


def _fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    fingerprint_expr = fingerprint(column(text_col), shingle_words).alias("fingerprint")
    return stage(
        docs.select(document_key(id_col, text_col).alias("doc"), fingerprint_expr)
    )


def _find_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` document and ``component`` (its minimum fingerprint)."""
    first_docs = fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("first"))
    roots = connected_components(
        build_fingerprint_edges(first_docs, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return first_docs.join(roots, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )


def _select_representatives(components: DataFrame) -> DataFrame:
    return components.groupBy("component").agg(F.min("first").alias("keeper"))


def _simhash(text: bytes, shingle_words: int) -> int:
    """Compute one text's SimHash. On bytes, lowercasing and splitting are ASCII-only. All per-word loops run in C."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(votes > len(hashes) // 2).tobytes(), "big", signed=True
    )


def _find_spanning_edges(
    buckets: pa.Array, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare all pairs within each bucket and return edges from each fingerprint to the smallest in its component."""
    values = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    distinct, nodes = np.unique(values, return_inverse=True)
    bucket_indices, positions = expand_counts(sizes)
    n_remaining = sizes[bucket_indices] - positions - 1
    roots = np.arange(len(distinct))
    left = np.arange(len(values))
    for offset in count(1):
        left = left[n_remaining[left] >= offset]
        if not len(left):
            break
        matches = left[
            np.bitwise_count((values[left] ^ values[left + offset]).view(np.uint64))
            <= max_distance
        ]
        roots = _union_find(roots, nodes[matches], nodes[matches + offset])
    has_parent = roots != np.arange(len(roots))
    return distinct[has_parent], distinct[roots[has_parent]]


def _union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge all pairs with vectorized union-find, attaching the larger root to the smaller and compressing paths."""
    while ((left_roots := roots[left]) != (right_roots := roots[right])).any():
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while ((compressed := roots[roots]) != roots).any():
            roots = compressed
    return roots
