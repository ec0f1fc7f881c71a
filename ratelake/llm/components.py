"""Distributed connected components for graphs that may not fit on a single machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.operators.skew import skew_join
from ratelake.workspace import ScratchFolder


def connected_components(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Given edges (`node`, `other`), map each `node` to its component's smallest node as `root`. Roots are omitted.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which never increase the edge count and
    converge in a logarithmic number of rounds even on a path graph. Neighbours are reduced to their minimum before
    any shuffle, and Spark can split joins skewed by high-degree nodes. Each round is checkpointed to `scratch`.
    """
    edges = scratch.keep(_orient_edges(edges))
    while True:
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(node, other), struct(other AS node, node AS other)))"
        )
        nodes = symmetric_edges.groupBy("node").agg(
            F.expr("least(node, min(other)) AS lowest"), F.expr("count(*) AS degree")
        )
        nodes = scratch.keep(nodes)
        if nodes.filter("lowest < node AND degree > 1").count() == 0:
            return edges.withColumnRenamed("other", "root")

        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        min_neighbours = nodes.selectExpr("node AS other", "lowest")
        large_star_edges = (
            skew_join(edges, min_neighbours, ["other"])
            .selectExpr("node", "lowest AS other")
            .distinct()
        )
        # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
        edges_with_min = skew_join(
            large_star_edges,
            large_star_edges.groupBy("node").agg(F.expr("min(other) AS lowest")),
            ["node"],
        )
        edges = scratch.keep(
            _orient_edges(
                edges_with_min.selectExpr(
                    "if(other = lowest, node, other) AS node", "lowest AS other"
                )
            )
        )


def unite(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into a union-find forest in place. `roots` maps each node to its component's smallest node."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoint_exprs = ("greatest(node, other) AS node", "least(node, other) AS other")
    return edges.filter("node != other").selectExpr(*endpoint_exprs).distinct()
