"""Connected components of a graph stored as a DataFrame of edges."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.execution import step
from shelfcast.session import cached

EDGE_SCHEMA = "node long, component long"

# One million edges at Spark's default Arrow batch size.
_BATCHES_PER_CONTRACTION = 100


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the connected component of each node in ``range(n_nodes)``."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of a partition's edges into star graphs, preserving connectivity."""
    for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        ]
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *np.split(node_indices, 2))]
        yield pa.record_batch(
            {"node": nodes[roots < nodes], "component": roots[roots < nodes]}
        )


def _contract_edges(edges: DataFrame) -> DataFrame:
    return step(edges.mapInArrow(_contract_partition, EDGE_SCHEMA), "components")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (node, points)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.expr("any(points) AND count(*) > 1 AS unsettled")
    )
    return degrees.where("unsettled").count() == 0


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours to the smallest, then do one round of pointer jumping."""
    with cached(
        edges.groupBy("node").agg(F.min("component").alias("parent"))
    ) as parents:
        siblings = edges.join(parents, "node").where("component != parent")
        parent_edges = parents.unionByName(
            siblings.selectExpr("component AS node", "parent")
        )
        grandparents = parents.selectExpr("node AS parent", "parent AS grandparent")
        joined = parent_edges.join(grandparents, "parent", "left")
        compressed = joined.selectExpr(
            "node", "coalesce(grandparent, parent) AS component"
        )
        return _contract_edges(compressed.distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Map each id in the two-column edge list ``links`` to the smallest id in its component.

    Returns (node, component) rows, omitting component roots. Edges are undirected and may be
    duplicated; self-loops and edges with a null endpoint are ignored. Adjacency lists are never
    collected: neighbours are either aggregated before each shuffle or joined in a way that lets
    Spark split skewed partitions.
    """
    valid_links = links.toDF("one", "other").where("one != other")
    edges = valid_links.selectExpr(
        "bigint(greatest(one, other)) AS node", "bigint(least(one, other)) AS component"
    )
    edges = _contract_edges(edges)
    while not _is_star_forest(edges):
        edges = _compress_paths(edges)
    return edges
