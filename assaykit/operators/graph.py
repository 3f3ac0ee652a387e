"""Graph algorithms that use a logarithmic number of joins. Every iteration is checkpointed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from assaykit.operators.joins import skew_join
from assaykit.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum node id connected to it.

    ``edges`` holds undirected edges (``left``, ``right``). Alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until every
    component is a star centred on its minimum node. Neighbours are aggregated, never collected into
    lists, so high-degree nodes need no special handling.
    """
    oriented_edges = materialize(
        edges.filter(col("left") != col("right"))
        .select(
            greatest("left", "right").alias("node"),
            least("left", "right").alias("lower"),
        )
        .distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    roots = oriented_edges.select(col("lower").alias("node"), "lower").distinct()
    return oriented_edges.unionByName(roots).withColumnRenamed("lower", "component")


def find_reachable_nodes(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``start_nodes`` along ``edges`` (``node``, ``next``).

    The start nodes are included. The graph must be acyclic, with at most one outgoing edge per
    node. Uses pointer doubling, so a path of n nodes takes about log2(n) iterations.
    """
    reached, edges = start_nodes, materialize(edges)
    while not edges.isEmpty():
        successors = reached.join(edges, "node").select(col("next").alias("node"))
        reached = materialize(reached.unionByName(successors).distinct())
        next_hops = edges.select(col("node").alias("via"), "next")
        two_hop_edges = skew_join(
            edges.withColumnRenamed("next", "via"), next_hops, "via"
        )
        edges = materialize(two_hop_edges.select("node", "next"))
    return reached


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = skew_join(
        edges, _min_neighbours(edges).toDF("lower", "least"), "lower", "left"
    )
    return joined.select("node", coalesce("least", "lower").alias("lower"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    new_node = when(col("lower") == col("least"), col("node")).otherwise(col("lower"))
    joined = skew_join(edges, _min_neighbours(edges), "node")
    return joined.select(new_node.alias("node"), col("least").alias("lower")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("lower", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("upper"), count("*").alias("links")
    )
    return degrees.filter((col("upper") == 1) & (col("links") > 1)).isEmpty()
