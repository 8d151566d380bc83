"""Tests for reconstructing the order of events that share a timestamp."""

import random
from collections import defaultdict
from itertools import pairwise, permutations

from tallyhouse.operators.trails import trace_trails
from tallyhouse.plans.quality.audits import order_tied_events, resolve_timestamp_ties
from tests.helpers import connect_duckdb, events, make_df, collect_tuples


def test_shuffled_edges_form_one_eulerian_trail_per_group(spark):
    rng = random.Random(8)
    walks = [
        [rng.randrange(n_vertices) for _ in range(length)]
        for n_vertices in (2, 4, 9, 10**6)
        for length in (2, 3, 5, 9, 30) * 3
    ]
    walks += [[*walk, walk[0]] for walk in walks[::4]]
    edges = [
        (group, *edge) for group, walk in enumerate(walks) for edge in pairwise(walk)
    ]
    rng.shuffle(edges)
    edges_df = make_df(
        spark,
        "step bigint, g int, source int, target int",
        [(edge_id, *edge) for edge_id, edge in enumerate(edges)],
    )

    edges_by_group = defaultdict(list)
    for edge_id, trail_id, position in collect_tuples(
        trace_trails(edges_df.selectExpr("*", "step AS priority"), ["g"])
    ):
        group, source, target = edges[edge_id]
        edges_by_group[group].append((position, trail_id, edge_id, source, target))

    for group, walk in enumerate(walks):
        positions, trail_ids, edge_ids, sources, targets = zip(
            *sorted(edges_by_group[group]), strict=True
        )
        assert positions == tuple(range(len(walk) - 1))
        assert set(trail_ids) == {edge_ids[0]}
        assert sources[1:] == targets[:-1]
        assert walk[0] != walk[-1] or edge_ids[0] == min(edge_ids)


def test_timestamp_ties_are_resolved_using_reported_balances(spark):
    prior_day, tied_day = "2024-01-01", "2024-01-02"
    events_df = events(
        spark,
        # Transactions 1-5: delivered in reverse order, with one duplicate.
        *[
            (1, prior_day, 100, 100),
            (1, tied_day, -5, 125),
            (1, tied_day, 10, 130),
            (1, tied_day, 20, 120),
            (1, tied_day, 10, 130),
        ],
        # Transactions 6-8: a payment and its reversal reconcile in either order; only the prior balance breaks the tie.
        *[(2, prior_day, 50, 50), (2, tied_day, 30, 50), (2, tied_day, -30, 20)],
        # Transactions 9-12: one event is missing, and another has null amounts.
        *[
            (3, prior_day, 1, 1),
            (3, tied_day, 5, 99),
            (3, tied_day, None, None),
            (3, tied_day, 2, 3),
        ],
    )
    ordered_df = resolve_timestamp_ties(events_df).orderBy(
        "dim_account_id", "tie_position"
    )
    assert collect_tuples(
        ordered_df, "transaction_id", "tie_position", "is_repeat", "is_linked"
    ) == [
        *[
            (4, 1, False, True),
            (3, 2, False, True),
            (5, 3, True, None),
            (2, 4, False, True),
        ],
        *[(8, 1, False, True), (7, 2, False, True)],
        *[(12, 1, False, True), (10, 2, False, False), (11, 3, False, None)],
    ]


def test_tied_events_reconcile_whenever_a_valid_order_exists(spark, typical_dir):
    tie_groups = defaultdict(list)
    for row in order_tied_events(spark, typical_dir).orderBy("tie_position").collect():
        tie_groups[row.dim_account_id, row.event_date].append(row)

    def has_consistent_balances(rows):
        amounts = [
            (a.available_balance, b.available_balance_delta, b.available_balance)
            for a, b in pairwise(rows)
        ]
        return all(
            None not in (before, delta, after) and before + delta == after
            for before, delta, after in amounts
        )

    group_sizes = connect_duckdb(typical_dir).execute(
        """SELECT dim_account_id, event_date, count(*) FROM wh_transactions JOIN wh_dates USING (dim_date_id)
           WHERE dim_account_id IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""
    )
    expected_positions = {
        (account, timestamp): list(range(1, size + 1))
        for account, timestamp, size in group_sizes.fetchall()
    }
    assert {
        key: [row.tie_position for row in rows] for key, rows in tie_groups.items()
    } == expected_positions
    for rows in tie_groups.values():
        distinct_rows = [row for row in rows if not row.is_repeat]
        assert has_consistent_balances(distinct_rows) == any(
            map(has_consistent_balances, permutations(distinct_rows))
        )
