"""Order directed edges into trails, so that each edge starts at the vertex where the previous one ended.

This computes Euler trails without collecting a group on a single node. At each vertex, incoming edges are paired with
outgoing edges. This produces open trails and cycles, whose edges are ranked by pointer doubling in a logarithmic number
of joins. A cycle that shares a vertex with another trail is then spliced into it (Atallah and Vishkin, "Finding Euler
Tours in Parallel", 1984).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnull,
    least,
    struct,
    when,
)

from tallyhouse.operators.joins import first_per_key, lookup_join, semi_join, anti_join
from tallyhouse.operators.ordering import (
    lag_value,
    running_count,
    with_window_measures,
    running_sum,
)
from tallyhouse.operators.shaping import explode_records, union_all
from tallyhouse.operators.staging import IterationCheckpointer, stage, stage_with_metric


def trace_trails(steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Decompose each group's edges into the minimum number of trails.

    ``steps`` has one row per edge: a unique id ``step``, the vertices ``source`` and ``target`` (null if unknown), and
    a unique ``priority``. Returns each ``step`` with its zero-based ``position`` and its ``trail``, identified by the
    priority of the trail's first edge. A closed trail starts at the edge with the smallest priority value.
    """
    endpoints = explode_records(
        [
            {"point": col("target"), "arrives": True},
            {"point": col("source"), "arrives": False},
        ]
    )
    changes_vertex = (
        (~col("source").eqNullSafe(col("target"))).cast("int").alias("moves")
    )
    endpoints = steps.select(
        *keys, "step", "priority", changes_vertex, endpoints
    ).filter("point IS NOT NULL")
    # Rank a self-loop's outgoing end early and its incoming end at least one turn later, so it needs no splicing.
    order_by = [col("arrives") == (col("moves") == 0), "priority"]
    visits = (
        with_window_measures(
            endpoints,
            [*keys, "point", "arrives"],
            order_by,
            turn=running_count(),
            moved=running_sum("moves"),
        )
        .withColumn("turn", col("turn") + expr("arrives AND moved = 0").cast("int"))
        .groupBy(struct(*keys, "point").alias("place"), "turn")
        .agg(
            F.max(when(col("arrives"), col("step"))).alias("arrival"),
            F.max(when(~col("arrives"), col("step"))).alias("departure"),
        )
    )
    position_checkpointer, visit_checkpointer, queue_checkpointer = (
        IterationCheckpointer(steps.sparkSession) for _ in range(3)
    )
    visits = visit_checkpointer.advance(visits)
    positions = position_checkpointer.advance_by(
        _compute_trail_positions, steps, visits, keys
    )

    def recompute_positions(groups: DataFrame) -> DataFrame:
        unchanged = anti_join(positions, groups, keys)
        return unchanged.unionByName(
            _compute_trail_positions(semi_join(steps, groups, keys), visits, keys)
        )

    # Search for splices only in groups with a cycle, and recompute positions only for groups that were spliced.
    while not (cycle_edges := positions.filter("head.in_loop")).isEmpty():
        queue = queue_checkpointer.advance_by(
            _build_splice_queue, _filter_to_groups(visits, cycle_edges, keys), positions
        )
        if queue.isEmpty():
            break
        affected_groups = queue.select("place.*")
        visits = visit_checkpointer.advance_by(
            _splice_cycles, _filter_to_groups(visits, affected_groups, keys), queue
        )
        positions = position_checkpointer.advance_by(
            recompute_positions, affected_groups
        )
    visit_checkpointer.release()
    queue_checkpointer.release()
    return positions.select("step", col("head.priority").alias("trail"), "position")


def _compute_trail_positions(
    steps: DataFrame, visits: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each edge's ``head`` (the top-ranked start among its predecessors) and its ``position`` from that head.

    An edge with no predecessor always ranks first, so ``head.in_loop`` stays true only in a cycle. An edge converges
    when it reaches the start of its trail or sees the same head again. Each iteration rewrites only unconverged edges.
    """
    predecessors = visits.select(
        col("departure").alias("step"), col("arrival").alias("behind")
    )
    head = struct(col("behind").isNotNull().alias("in_loop"), "priority").alias("head")
    active = steps.join(predecessors, "step", "left").select(
        *keys, "step", "behind", head, expr("0L AS position")
    )
    converged, stride = [], 1
    while True:
        active, n_unconverged = stage_with_metric(active, count("behind"))
        all_edges = union_all([*converged, active])
        if not n_unconverged:
            return all_edges
        converged.append(active.filter("behind IS NULL"))
        ancestors = all_edges.select(
            col("step").alias("behind"),
            struct("behind", "head", "position").alias("was"),
        )
        has_smaller_head = col("was.head") < col("head")
        active = active.join(ancestors, "behind").select(
            *keys,
            "step",
            when(col("was.head") != col("head"), col("was.behind")).alias("behind"),
            least("head", "was.head").alias("head"),
            when(has_smaller_head, col("was.position") + stride)
            .otherwise(col("position"))
            .alias("position"),
        )
        stride *= 2


def _build_splice_queue(visits: DataFrame, placed: DataFrame) -> DataFrame:
    """Select one visit per cycle that shares a vertex with a trail with a smaller head, plus that ``host``'s visit."""
    labelled = visits.withColumn("step", coalesce("departure", "arrival")).join(
        placed.select("step", "head"), "step"
    )
    labelled = stage(labelled)
    host_visits = first_per_key(labelled, ["place"], struct("head", "turn"))
    host = struct("head", "turn", "arrival", "departure").alias("host")
    candidates = lookup_join(
        labelled.filter("head.in_loop"),
        host_visits.select("place", host),
        ["place"],
        "inner",
    )
    cycle_visits = stage(
        first_per_key(candidates.filter("head != host.head"), ["head"], "step").drop(
            "step"
        )
    )
    return cycle_visits.unionByName(
        cycle_visits.select("place", "host", "host.*").distinct()
    )


def _splice_cycles(visits: DataFrame, queue: DataFrame) -> DataFrame:
    """Relink incoming edges at each vertex so the host trail traverses every queued cycle before continuing."""
    queue = with_window_measures(
        queue,
        ["place"],
        [desc("head")],
        number=running_count(),
        handed=lag_value("arrival"),
    )
    new_arrival = when(col("number") == 1, col("host.arrival")).otherwise(col("handed"))
    relinked = queue.select(
        "place", "turn", struct(new_arrival.alias("arrival")).alias("relinked")
    )
    resolved_arrival = when(isnull("relinked"), col("arrival")).otherwise(
        col("relinked.arrival")
    )
    return (
        lookup_join(visits, relinked, ["place", "turn"])
        .withColumn("arrival", resolved_arrival)
        .drop("relinked")
    )


def _filter_to_groups(
    visits: DataFrame, groups: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return semi_join(
        visits.select("*", *(f"place.{key}" for key in keys)), groups, keys
    ).drop(*keys)
