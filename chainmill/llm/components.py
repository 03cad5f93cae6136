"""Connected components of the near-duplicate graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.llm.jobs import Batches, map_batches, save
from chainmill.operators.skew import lookup_join

EDGE_SCHEMA = "node long, parent long"

# Number of edges a task buffers before running union-find.
EDGES_PER_UNION = 2**20


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a star forest that links each node to the minimum node of its component."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(indices, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes[non_roots], "parent": nodes[parent[non_roots]]}
    )


def _merge_local_components(batches: Batches) -> Batches:
    def merge_edges(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(buffer)
        return build_star_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())

    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += len(batch)
        if n_edges >= EDGES_PER_UNION:
            yield merge_edges(buffer)
            buffer, n_edges = [], 0
    if buffer:
        yield merge_edges(buffer)


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    min_parents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, min_parents, ["parent"]).selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    return lookup_join(edges, _get_min_parents(edges), ["node"], "inner").selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, 1, false, parent, 0, true) AS (node, ups, is_parent)"
    )
    counts = endpoints.groupBy("node").agg(
        F.expr("sum(ups) + int(any(is_parent)) AS uses")
    )
    return counts.filter("uses > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce (node, parent) edges to one edge from each node to its component's minimum node.

    The minimum node itself has no output row. Edges are undirected and may be duplicated. Edges
    with a null endpoint are ignored.

    Iterations alternate large-star and small-star (Kiveris et al., "Connected components in
    MapReduce and beyond", 2014), so their number grows with the logarithm of a component's size,
    not with its diameter. In between, each task runs union-find on its local edges, which
    eliminates most iterations. No task needs a whole component, and each iteration is checkpointed,
    so losing an executor costs at most one iteration.
    """
    edges = edges.filter("node != parent").selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    )
    prev_checkpoint = None
    while True:
        checkpoint = save(
            map_batches(
                edges.hint("rebalance", "node"), _merge_local_components, EDGE_SCHEMA
            )
        )
        if prev_checkpoint:
            prev_checkpoint.discard()
        if _is_star_forest(checkpoint.rows):
            return checkpoint.rows
        prev_checkpoint = checkpoint
        edges = _small_star(_large_star(checkpoint.rows)).distinct()
