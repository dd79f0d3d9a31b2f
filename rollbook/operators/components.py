"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the first node of its neighbourhood in a pseudo-random order and
drops the resulting self-loops. The graph shrinks by a constant factor in expectation regardless of
its topology, so a chain of a million nodes takes dozens of iterations rather than a million.
Fully contracted components drop out immediately, and no component is ever collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from rollbook.operators.joins import attach
from rollbook.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected component of each node that has an edge to another node.

    Args:
        edges: Two columns of node ids. Edge direction and duplicate edges are ignored.

    Returns:
        Each ``node``, its ``component`` (the smallest node id in it), and the component's ``size``.
    """
    edges = materialize(edges.toDF("a", "b").filter("a != b"), "edges")
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(_choose_contraction_targets(edges, seed=len(mappings)), "moves")
        )
        edges = materialize(_contract_edges(edges, mappings[-1]), "edges")

    # Compose the mappings in reverse so that the smaller, later ones are joined first.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = attach(mapping, labels.toDF("target", "final"), ["target"])
        labels = joined.selectExpr("node", "coalesce(final, target) AS target")
    components = labels.groupBy("target").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return attach(labels, components, ["target"]).select("node", "component", "size")


def _choose_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its contraction ``target``, which may be the node itself."""

    # The first iteration orders by id, which immediately contracts any star centred on its lowest id.
    def build_sort_key(node_col: str) -> str:
        return f"xxhash64({seed}, {node_col})" if seed else node_col

    min_endpoint_expr = (
        f"if({build_sort_key('a')} < {build_sort_key('b')}, a, b) AS first"
    )
    endpoints = edges.selectExpr("explode(array(a, b)) AS node", min_endpoint_expr)
    return endpoints.groupBy("node").agg(
        expr(f"min_by(first, {build_sort_key('first')}) AS target")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace both endpoints with their targets, then drop self-loops and duplicate edges."""
    for _ in range(2):
        joined = attach(edges.toDF("node", "other"), mapping, ["node"])
        edges = joined.selectExpr("other AS a", "target AS b")
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
