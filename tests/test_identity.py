"""Tests for connected components and near-duplicate name matching against brute-force implementations."""

import random
from itertools import combinations, pairwise

import pytest

from tallyhouse.operators import components, similarity
from tallyhouse.plans.quality.identity import similar_client_names
from tallyhouse.sources.dataset import Dataset
from tests.helpers import make_df, collect_tuples


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def brute_force_similar_pairs(rows):
    """Compare (id, group, text) rows exhaustively and return same-group pairs within edit distance 2."""
    pairs = (
        (a, b)
        for a, b in combinations(sorted(rows), 2)
        if a[1] == b[1] and abs(len(a[2]) - len(b[2])) <= 2
    )
    return [
        (a[0], b[0], distance)
        for a, b in pairs
        if (distance := edit_distance(a[2], b[2])) <= 2
    ]


def inject_typos(rng, text):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "é", "😀"])
            + text[pos + rng.randrange(2) :]
        )
    return text


def test_connected_components_on_chain_star_and_random_graphs(spark, monkeypatch):
    rng = random.Random(5)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *((999, leaf) for leaf in range(500, 800)),
        (-7, -7),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    groups = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        groups.update(dict.fromkeys(merged, merged))

    iterations = []
    small_star = components._small_star
    monkeypatch.setattr(
        components,
        "_small_star",
        lambda edges_df: iterations.append(1) or small_star(edges_df),
    )
    result = components.connected_components(
        make_df(spark, "node bigint, neighbour bigint", edges)
    )
    assert sorted(collect_tuples(result)) == sorted(
        (node, min(group)) for node, group in groups.items() if node != min(group)
    )
    assert len(iterations) <= 10


@pytest.mark.parametrize("block_size", [1, 8, 1000])
def test_similar_pairs_are_independent_of_block_size(spark, block_size):
    rng = random.Random(6)
    base_names = [
        "a",
        "ab",
        "abab",
        "aaaaaaa",
        "bababab",
        "ada lind",
        "customer number 00",
        "lind, ada maria de la torre",
    ]
    rows = [
        (row_id, rng.randrange(2), inject_typos(rng, rng.choice(base_names)))
        for row_id in range(500)
    ]
    result = similarity.find_similar_pairs(
        make_df(spark, "id bigint, g int, t string", rows), "id", "t", ["g"], block_size
    )
    assert sorted(collect_tuples(result)) == brute_force_similar_pairs(rows)


def test_large_group_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(7)
    rows = [
        (row_id, 0, "customer number " + "".join(rng.choices("abcdefghijklmnop", k=8)))
        for row_id in range(4000)
    ]
    comparison_counts = []
    original_compare = similarity._compare

    def compare_spy(entries):
        comparison_counts.append(
            entries.join(entries.filter("is_resident").select("block"), "block").count()
        )
        return original_compare(entries)

    monkeypatch.setattr(similarity, "_compare", compare_spy)
    similarity.find_similar_pairs(
        make_df(spark, "id bigint, g int, t string", rows), "id", "t", ["g"]
    )
    assert sum(comparison_counts) < len(rows) ** 2 / 50


@pytest.mark.parametrize("tables", ["typical_dir", "awkward_dir"])
def test_similar_client_names_against_brute_force(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    clients = collect_tuples(
        Dataset(spark, data_dir).clients.dropna(subset=["birth_date", "name"]),
        "client_id",
        "birth_date",
        "name",
    )
    normalized = [
        (client_id, birth_date, " ".join(filter(None, name.lower().split(" "))))
        for client_id, birth_date, name in clients
    ]
    expected = brute_force_similar_pairs([row for row in normalized if row[2]])
    assert (
        expected
        and sorted(collect_tuples(similar_client_names(spark, data_dir))) == expected
    )
