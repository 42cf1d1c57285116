"""Connected components of a graph stored as an edge list.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Each step is an aggregation and a join, so the adjacency
list of a high-degree node is never materialised, and the number of edges never grows.
"""

import numpy as np
from pyspark.sql import DataFrame

from scoreloom.llm.frames import checkpoint
from scoreloom.operators.relational import aggregate, lookup, project, unpivot


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has the columns ``high`` and ``low``, with high > low. Roots have no row of their own.
    """
    edges = checkpoint(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = checkpoint(
            _small_star_step(_large_star_step(edges)).distinct(), "links"
        )
    return project(edges, node="high", root="low")


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest neighbour, if it is smaller."""
    min_neighbours = aggregate(
        project(edges, low="high", next="low"), ["low"], least="min(next)"
    )
    return project(
        lookup(edges, min_neighbours, ["low"]), "high", low="coalesce(least, low)"
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = aggregate(edges, ["high"], least="min(low)")
    return project(
        lookup(edges, min_neighbours, ["high"]),
        high="IF(low = least, high, low)",
        low="least",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a root or has a single edge, to its root."""
    endpoints = unpivot(
        edges,
        [],
        [dict(node="high", is_high="true"), dict(node="low", is_high="false")],
    )
    nodes = aggregate(
        endpoints, ["node"], is_unsettled="bool_or(is_high) AND count(*) > 1"
    )
    return nodes.where("is_unsettled").isEmpty()


def spanning_forest_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal set of (high, low) edges with the same connectivity. Runs within a task."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]
