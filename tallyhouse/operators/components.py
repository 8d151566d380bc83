"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It shortens long paths
geometrically and never collects a node's adjacency list: each step aggregates a minimum per node and joins it back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.shaping import explode_records
from tallyhouse.operators.staging import IterationCheckpointer


def edges_by_shared_value(df: DataFrame, node: str, value: Sequence[str]) -> DataFrame:
    """Build an edge from each node to the smallest node with the same value, avoiding all-pairs edges."""
    min_nodes = df.groupBy(*value).agg(F.min(node).alias("neighbour"))
    return lookup_join(df, min_nodes, value, "inner").select(
        col(node).alias("node"), "neighbour"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node``, given undirected ``node``-``neighbour`` edges.

    A component is identified by its smallest node, which has no row of its own in the result.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession)
    links = checkpointer.advance(_canonicalize_edges(edges))
    while not _is_star_forest(links):
        links = checkpointer.advance(_small_star(_large_star(links)))
    return links.withColumnRenamed("neighbour", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("node", "neighbour")
    links = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("neighbour")
    )
    return links.filter("node != neighbour").distinct()


def _summarize_neighbourhoods(links: DataFrame) -> DataFrame:
    """Return each node's ``degree`` and the ``smallest`` node among itself and its neighbours."""
    endpoints = links.select(
        explode(array("node", "neighbour")).alias("node"), "neighbour"
    )
    return endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.min("neighbour").alias("smallest")
    )


def _is_star_forest(links: DataFrame) -> bool:
    return (
        _summarize_neighbourhoods(links)
        .filter("smallest < node AND degree > 1")
        .isEmpty()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the smallest node in that endpoint's neighbourhood."""
    min_nodes = _summarize_neighbourhoods(links).select(
        col("node").alias("neighbour"), "smallest"
    )
    return lookup_join(links, min_nodes, ["neighbour"], "inner").select(
        "node", col("smallest").alias("neighbour")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_nodes = links.groupBy("node").agg(F.min("neighbour").alias("smallest"))
    new_edges = explode_records(
        {"node": col(endpoint), "neighbour": col("smallest")}
        for endpoint in ("node", "neighbour")
    )
    return _canonicalize_edges(
        lookup_join(links, min_nodes, ["node"], "inner").select(new_edges)
    )
