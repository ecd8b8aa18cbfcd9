"""Connected components on DataFrames, computed by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never grows,
each iteration roughly halves a chain, and the edges of high-degree nodes are salted across all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downdraft.llm.hot_keys import with_group_summary
from downdraft.plans.staging import stage


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by the component's smallest node.

    ``input_edges`` has ``source`` and ``target`` columns of the same orderable type. Direction, duplicates,
    self-loops and edges with a null endpoint are ignored. Every iteration is staged in shared storage.
    """
    endpoints = F.greatest("source", "target").alias("high"), F.least(
        "source", "target"
    ).alias("low")
    edges = stage(
        input_edges.filter(F.col("source") != F.col("target"))
        .select(*endpoints)
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)).distinct())
    roots = edges.select(F.col("low").alias("high"), "low").distinct()
    return edges.unionByName(roots).toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "neighbour").union(edges.select("low", "high"))


def _with_min_neighbour(directed_edges: DataFrame) -> DataFrame:
    return with_group_summary(
        directed_edges, "node", F.min("neighbour").alias("least"), spread_by="neighbour"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        F.col("neighbour") > F.col("node")
    )
    return (
        larger_neighbours.select("neighbour", F.least("least", "node"))
        .toDF("high", "low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    smaller_neighbours = _with_min_neighbour(edges.toDF("node", "neighbour"))
    high_endpoint = F.when(
        F.col("neighbour") == F.col("least"), F.col("node")
    ).otherwise(F.col("neighbour"))
    return smaller_neighbours.select(high_endpoint, "least").toDF("high", "low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    has_smaller_neighbour = F.bool_or(F.col("neighbour") < F.col("node"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg((has_smaller_neighbour & (F.count("*") > 1)).alias("unsettled"))
    )
    return nodes.filter("unsettled").count() == 0
