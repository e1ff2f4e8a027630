"""Distributed connected components, computed entirely on DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from classmill.llm.corpus import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node in a two-column edge table.

    The component ID is the smallest reachable node. Each iteration hooks every node to its minimum
    neighbour and replaces edge endpoints with their parents (Liu and Tarjan, 2019), until the graph
    is a star forest. The iteration count is polylogarithmic in the component size. Edges are only
    aggregated or joined, never collected into adjacency lists, so a single component can span most
    of the graph. Self-loops are ignored.
    """
    current_edges = _normalize_edges(edges, *map(col, edges.columns))
    while True:
        nodes = materialize(_find_parents(current_edges))
        if nodes.filter("unsettled").isEmpty():
            return nodes.select("node", col("parent").alias("component"))
        joined_edges = current_edges
        for end in ("high", "low"):
            parents = nodes.select(
                col("node").alias(end), col("parent").alias(f"{end}_parent")
            )
            joined_edges = joined_edges.join(parents, end)
        is_parent_edge = col("low") == col("high_parent")
        high_endpoint = when(is_parent_edge, col("high")).otherwise(col("high_parent"))
        current_edges = _normalize_edges(joined_edges, high_endpoint, col("low_parent"))


def _normalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return materialize(edges.filter(src != dst).select(*endpoints).distinct())


def _find_parents(edges: DataFrame) -> DataFrame:
    """Find each node's parent and flag unconverged nodes. In a star, non-roots have degree 1."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("parent"), count("*").alias("degree")
    )
    is_unconverged = (col("parent") < col("node")) & (col("degree") > 1)
    return nodes.select("node", "parent", is_unconverged.alias("unsettled"))
