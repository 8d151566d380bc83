"""Tests for benchmark contamination detection, checked against a brute-force comparison of all windows and items."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tallyhouse.llm.hamming_index import HammingIndex
from tests.helpers import collect_multiset, make_df, collect_tuples
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)

ITEMS = [
    generate_text(f"item {length}", length) for length in (8, 15, 30, 31, 60, 90, 120)
]


def benchmark(spark, texts=ITEMS):
    return make_df(spark, "item_id bigint, text string", list(enumerate(texts)))


def collect_best_windows(matches_df):
    return {
        (row.doc_id, match.item_id): (match.first_word, match.similarity)
        for row in matches_df.collect()
        for match in row.matches
    }


def reference_best_windows(texts):
    def compute_shingle_weights(words):
        weights = Counter()
        for i in range(len(words) - 4):
            weights[tuple(words[i : i + 5])] += len("".join(words[i : i + 5]))
        return weights

    best = {}
    for item_id, item in enumerate(map(str.split, ITEMS)):
        item_weights = compute_shingle_weights(item)
        for doc_id, words in enumerate(map(str.split, texts)):
            for start in range(max(len(words) - len(item), 0) + 1):
                window_weights = compute_shingle_weights(
                    words[start : start + len(item)]
                )
                similarity = (window_weights & item_weights).total() / (
                    window_weights | item_weights
                ).total()
                if (
                    similarity >= 0.8
                    and similarity > best.get((doc_id, item_id), (0, 0))[1]
                ):
                    best[doc_id, item_id] = (start, similarity)
    return best


@pytest.mark.parametrize("radius", [0, 3, 6, 11, 17])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(400)]
    bit_flips = (rng.sample(range(64), radius + rng.randint(0, 1)) for _ in range(3000))
    probes = [rng.choice(indexed) ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    matches = HammingIndex(np.array(indexed, np.uint64), radius).search(
        np.array(probes, np.uint64)
    )
    pairs = (
        (i, j, (probe ^ value).bit_count())
        for i, probe in enumerate(probes)
        for j, value in enumerate(indexed)
    )
    assert list(matches) == [pair for pair in pairs if pair[2] <= radius]


def test_edited_items_match_brute_force(spark):
    rng, texts = random.Random(1), []
    for seed in range(120):
        words = rng.choice(ITEMS).split()
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choice([[], ["edited"]])
        texts.append(
            " ".join(
                [
                    generate_text(seed, rng.randint(0, 9)),
                    *words,
                    generate_text(-seed, rng.randint(0, 9)),
                ]
            )
        )
    expected = reference_best_windows(texts)
    assert (
        15
        < sum(similarity < 1 for _, similarity in expected.values())
        < len(expected)
        < 100
    )

    docs = documents(spark, enumerate(texts))
    assert collect_best_windows(find_contamination(docs, benchmark(spark))) == expected
    assert (
        collect_best_windows(
            find_contamination(docs, benchmark(spark), MatchConfig(block_bytes=1500))
        )
        == expected
    )
    within_two_bits = collect_best_windows(
        find_contamination(docs, benchmark(spark), MatchConfig(radius=2))
    )
    assert (
        {pair for pair, window in expected.items() if window[1] == 1}
        <= set(within_two_bits)
        < set(expected)
    )


def test_matching_ignores_case_punctuation_and_line_breaks(spark):
    item = "Wie groß ist die Fläche, wenn \N{LEFT DOUBLE QUOTATION MARK}x\N{RIGHT DOUBLE QUOTATION MARK} gleich 12 ist?"
    text = 'Frage 1:WIE GROSS IST\r\nDIE FLÄCHE wenn\N{NO-BREAK SPACE}"x" gleich 12 ist! Antwort'
    assert collect_best_windows(
        find_contamination(documents(spark, [(1, text)]), benchmark(spark, [item]))
    ) == {(1, 0): (2, 1)}


def test_window_does_not_span_documents(spark):
    words = ITEMS[2].split()
    docs = documents(
        spark, [(1, " ".join(words[:15])), (2, " ".join(words[15:]))]
    ).coalesce(1)
    assert collect_best_windows(find_contamination(docs, benchmark(spark))) == {}


def test_slightly_truncated_item_matches_as_single_window(spark):
    words = ITEMS[4].split()
    texts = [
        " ".join(part)
        for part in (words[:-1], words[3:], words[2:-2], words[:30], words[:4], [])
    ]
    matches_df = find_contamination(
        documents(spark, enumerate(texts)).coalesce(1), benchmark(spark)
    )
    assert collect_best_windows(matches_df) == reference_best_windows(texts)
    assert sorted(collect_tuples(matches_df, "doc_id", "matches.n_words")) == list(
        enumerate([[59], [57], [56], [], [], []])
    )


def test_finds_matches_at_end_of_long_document(spark):
    items = [
        generate_text(f"many {item_id}", 20 + item_id % 7) for item_id in range(800)
    ]
    text = " ".join([generate_text("lead", 250_000), *items])
    matches = collect_best_windows(
        find_contamination(documents(spark, [(1, text)]), benchmark(spark, items))
    )
    starts = 250_000 + np.cumsum([0, *(len(item.split()) for item in items)])
    assert matches == {(1, item_id): (starts[item_id], 1) for item_id in range(800)}


def test_handles_edge_case_texts_and_items(spark):
    items = benchmark(spark, [None, "", "?!", "two words", ITEMS[0], ITEMS[0]])
    matches_df = find_contamination(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, ITEMS[0])]), items
    )
    assert set(collect_best_windows(matches_df)) == {
        (EDGE_CASE_TEXTS.index("Two WORDS"), 3),
        (None, 4),
        (None, 5),
    }
    assert matches_df.count() == len(EDGE_CASE_TEXTS) + 1


def test_drop_contaminated_preserves_duplicate_rows_and_all_columns(spark):
    docs = with_colliding_columns(
        documents(spark, [(1, ITEMS[1]), (2, "clean")] * 2 + [(3, None)]), "matches"
    )
    clean_df = drop_contaminated(docs, benchmark(spark))
    assert collect_multiset(clean_df, "doc_id") == {(2,): 2, (3,): 1}
    assert_colliding_columns_preserved(clean_df.collect(), "matches")
    assert find_contamination(docs, benchmark(spark)).columns == docs.columns


def test_empty_tables(spark):
    assert (
        collect_tuples(find_contamination(documents(spark, []), benchmark(spark))) == []
    )
    assert collect_tuples(
        find_contamination(documents(spark, [(1, ITEMS[0])]), benchmark(spark, [])),
        "matches",
    ) == [([],)]


def test_flags_exactly_the_documents_containing_benchmark_items(spark, typical_dir):
    items = [
        text.casefold()
        for text in pq.read_table(f"{typical_dir}/benchmark.parquet")[
            "text"
        ].to_pylist()
    ]
    docs = pq.read_table(f"{typical_dir}/documents.parquet").to_pylist()
    expected = {
        doc["doc_id"]: any(item in doc["text"].casefold() for item in items)
        for doc in docs
    }
    assert any(expected.values())
    assert (
        dict(
            collect_tuples(
                queries.benchmark_overlap(spark, typical_dir), "doc_id", "contaminated"
            )
        )
        == expected
    )
