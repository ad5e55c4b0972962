"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.operators.frames import aggregate, project
from shelfcast.operators.joins import lookup_join
from shelfcast.sources.scratch import ScratchFolder

_BROADCAST_LINKS = 400_000


def connected_components(input_edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for each node connected to a smaller id.

    Input edges are (doc_id, other) pairs; edges with a null endpoint are ignored. Each iteration
    points every node at its smallest neighbour's smallest neighbour and reattaches its other edges
    to them (Liu and Tarjan, 2019). The edge count never grows, chains converge in a polylogarithmic
    number of iterations, and adjacency lists are never collected.
    """
    edges = _orient_edges(input_edges, "doc_id", "other", moved="true")
    while True:
        edges = scratch.stage(
            aggregate(edges, ["node", "parent"], moved="bool_or(moved)")
        )
        n_edges, n_moved = edges.selectExpr("count(*)", "count_if(moved)").first()
        if not n_moved:
            return project(edges, doc_id="node", component_id="parent")
        can_broadcast = n_edges <= _BROADCAST_LINKS
        min_parents = aggregate(edges, ["node"], low="min(parent)")
        grandparents = project(min_parents, parent="node", grandparent="low")
        joined = lookup_join(
            edges, grandparents, ["parent"], small=can_broadcast, salt_by="node"
        )
        edges = _orient_edges(
            lookup_join(
                joined, min_parents, ["node"], small=can_broadcast, salt_by="parent"
            ),
            "if(parent = low, node, low)",
            "coalesce(grandparent, parent)",
            moved="parent != low or grandparent is not null",
        )


def _orient_edges(edges: DataFrame, node: str, other: str, moved: str) -> DataFrame:
    edges = edges.filter(f"{node} != {other}")
    endpoints = f"({node}, {other})"
    return project(
        edges, node=f"greatest{endpoints}", parent=f"least{endpoints}", moved=moved
    )
