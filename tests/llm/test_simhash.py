"""Tests for Golay keys and SimHash near-duplicate grouping, checked against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, xxhash64
from xxhash import xxh64_intdigest

from tallyhouse.llm import golay, queries
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tallyhouse.operators.staging import stage
from tests.helpers import collect_multiset, make_df, capture_query_plans, collect_tuples
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
    write_documents,
)


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns) or "0",
        2,
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(members) for node, members in components.items()}


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_nearby_codewords_match_decoding_of_word_and_single_bit_flips():
    indices = np.arange(4096)
    codewords = indices << 11 | golay.syndromes(indices << 11)
    assert np.bitwise_count(codewords[1:]).min() == 7
    words = np.random.default_rng(1).integers(0, 2**23, 200)
    for word, nearby in zip(words, golay.nearby_codewords(words)):
        decoded = [
            np.bitwise_count(codewords ^ word ^ mask).argmin()
            for mask in (0, *(1 << bit for bit in range(23)))
        ]
        assert nearby[0] == decoded[0]
        assert set(nearby) - {-1} == set(decoded)


@pytest.mark.parametrize("max_distance", [2, 3])
@pytest.mark.parametrize(
    "value", [0, -1, *np.random.default_rng(2).integers(-(2**63), 2**63, 4)]
)
def test_fingerprints_within_max_distance_share_a_key(value, max_distance):
    bits = [1 << bit for bit in range(64)]
    error_masks = [
        sum(flipped)
        for count in range(max_distance + 1)
        for flipped in combinations(bits, count)
    ]
    neighbours = np.array(error_masks, np.uint64).view(np.int64) ^ value
    keys, fingerprints = golay.fuzzy_keys(neighbours, max_distance)
    assert set(
        fingerprints[
            np.isin(keys, golay.fuzzy_keys(np.array([value]), max_distance)[0])
        ]
    ) == set(neighbours)


def test_unrelated_fingerprints_rarely_share_a_key():
    keys, _ = golay.fuzzy_keys(
        np.random.default_rng(3).integers(-(2**63), 2**63, 20_000)
    )
    assert len(keys) < 38 * 20_000
    assert len(keys) - len(np.unique(keys)) < 40


@pytest.mark.parametrize(
    ("max_distance", "crowded_bucket"), [(3, 1024), (3, 4), (1, 1024)]
)
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, max_distance, crowded_bucket
):
    rng = random.Random(4)
    values = set()
    for _ in range(12):
        walk = [rng.getrandbits(64)]
        for _ in range(40):
            walk.append(
                rng.choice(walk[-8:])
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
        values |= {value - 2**63 for value in walk}
    fingerprints = make_df(spark, "fingerprint bigint", [(value,) for value in values])
    edges = collect_tuples(
        build_fingerprint_edges(fingerprints, max_distance, crowded_bucket)
    )
    all_pairs = [
        pair for pair in combinations(values, 2) if distance(*pair) <= max_distance
    ]
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, all_pairs)


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    edges = collect_tuples(
        build_fingerprint_edges(
            spark.range(2048).select(col("id").alias("fingerprint"))
        ).distinct()
    )
    assert set(reference_connected_components(range(2048), edges).values()) == {0}
    assert len(edges) < 2048 * (11 + 55 + 165) / 2 / 10


def test_groups_match_brute_force(spark, typical_dir, tmp_path):
    texts = [
        *pq.read_table(f"{typical_dir}/documents.parquet")["text"].to_pylist(),
        *EDGE_CASE_TEXTS,
    ]
    edited_words = generate_text("drift", 1500).split()
    for step in range(60):
        edited_words[step * 20] = f"changed{step}"
        texts.append(" ".join(edited_words))
    fingerprints = list(map(plain_simhash, texts))
    ids = range(len(texts))
    groups = reference_connected_components(
        ids,
        (
            (a, b)
            for a, b in combinations(ids, 2)
            if distance(fingerprints[a], fingerprints[b]) <= 3
        ),
    )
    assert any(
        distance(fingerprints[doc_id], fingerprints[component_id]) > 3
        for doc_id, component_id in groups.items()
    )

    result = queries.simhash_groups(spark, write_documents(tmp_path, texts))
    assert sorted(collect_tuples(result)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id]) for doc_id in ids
    ]


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    docs = documents(spark, [(1, " One\tTwo\n")])
    assert (
        len(
            set(docs.select(fingerprint(col("text")), xxhash64(lit("one two"))).first())
        )
        == 1
    )


def test_handles_null_and_duplicate_ids(spark, no_broadcasts):
    text_a, text_b, text_c, text_d = (generate_text(seed, 30) for seed in range(4))
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (6, text_a.upper()),
        (None, text_b),
        (None, text_b),
        (7, text_c),
        (7, text_d),
    ]
    docs = with_colliding_columns(documents(spark, [*rows, (9, None), (8, " ")]))
    assert collect_multiset(near_duplicate_groups(docs), "doc_id", "component_id") == {
        (None, 5): 1,
        (5, 5): 2,
        (6, 5): 1,
        (None, None): 2,
        (7, 7): 2,
        (8, 8): 1,
        (9, 8): 1,
    }
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_multiset(deduped_df, "doc_id", "text") == dict.fromkeys(
        [(5, text_a), (None, text_b), (7, text_c), (7, text_d), (8, " ")], 1
    )
    assert_colliding_columns_preserved(deduped_df.collect())


def test_keys_are_not_broadcast_even_for_small_fingerprint_table(spark):
    fingerprints = stage(spark.range(2000).select(xxhash64("id").alias("fingerprint")))
    plans = "".join(
        capture_query_plans(
            spark, lambda: build_fingerprint_edges(fingerprints).count()
        )
    )
    assert "MapInArrow" in plans
    assert "Broadcast" not in plans


def test_empty_input(spark):
    assert collect_tuples(near_duplicate_groups(documents(spark, []))) == []


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="0 to 3 bits"):
        build_fingerprint_edges(make_df(spark, "fingerprint bigint", []), 4)
