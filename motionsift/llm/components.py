"""Distributed connected components on Spark DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionsift.llm.frames import store
from motionsift.operators.joins import salted_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Compute connected components from an edge list with two id columns.

    Returns ``node`` and ``component``, the smallest id reachable from that node. Isolated nodes and the smallest node
    of each component are omitted.

    Edges are directed from the larger id to the smaller, and a node's parent is its smallest target. Each iteration
    redirects a node's parent edge to its grandparent and reattaches its other targets to its parent, until only star
    graphs remain. This preserves the components, never increases the edge count, and halves path lengths. Adjacency
    lists are never collected: the joins are salted by node degree, so a high-degree node does not become a hot key.
    """
    left, right = map(F.col, edge_list.columns)
    directed_cols = [
        F.greatest(left, right).alias("node"),
        F.least(left, right).alias("target"),
    ]
    edges = store(
        edge_list.where(left != right).select(directed_cols).distinct(), "links"
    )
    node = F.col("node")
    target = F.col("target")
    parent = F.col("parent")
    while True:
        edges_by_node = (
            edges.select(node, target)
            .union(edges.select(target, F.lit(None)))
            .groupBy("node")
        )
        parents = store(
            edges_by_node.agg(
                F.min(target).alias("parent"), F.count("*").alias("n_links")
            ),
            "parents",
        )
        joined = salted_join(edges, parents, ["node"], ["target"], "n_links").drop(
            "n_links"
        )
        joined = salted_join(
            joined,
            parents.toDF("target", "grandparent", "n_links"),
            ["target"],
            ["node"],
            "n_links",
        )
        is_parent_edge = target == parent
        updated_edges = joined.groupBy(
            F.when(is_parent_edge, node).otherwise(target).alias("node"),
            F.when(is_parent_edge, F.coalesce("grandparent", parent))
            .otherwise(parent)
            .alias("target"),
        ).agg(
            F.max(~is_parent_edge | F.col("grandparent").isNotNull()).alias("changed")
        )
        edges = store(updated_edges, "links")
        if edges.where("changed").isEmpty():
            return edges.select(node, target.alias("component"))
