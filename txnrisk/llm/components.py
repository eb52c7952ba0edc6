"""Distributed connected components for graphs of any size.

Each iteration contracts chunks of edges within tasks, then applies the large-star and small-star
steps of Kiveris et al. (2014), which converge in a polylogarithmic number of iterations on any
graph. The steps use aggregations and joins, so high-degree nodes do not create skewed groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.scratch import Scratch

_CHUNK_EDGES = 1 << 20


def _compute_local_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Return edges from each node to the smallest node of its component within these batches."""
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [col.to_numpy() for col in edges.columns], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    is_child = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[parent[is_child]]})


def reduce_to_stars(edges: DataFrame, chunk_edges: int = _CHUNK_EDGES) -> DataFrame:
    """Reduce the edges in each partition without a shuffle, preserving connectivity."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            pending.append(batch)
            if sum(map(len, pending)) >= chunk_edges:
                yield _compute_local_stars(pending)
                pending = []
        if pending:
            yield _compute_local_stars(pending)

    return edges.select("node", "root").mapInArrow(
        reduce_partition, "node long, root long"
    )


def _repartition_and_reduce(edges: DataFrame, chunk_edges: int) -> DataFrame:
    num_partitions = max(1, math.ceil(edges.count() / chunk_edges))
    return reduce_to_stars(edges.repartition(num_partitions), chunk_edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every child node has exactly one edge."""
    nodes = edges.selectExpr(
        "inline(array((node AS id, 1 AS child), (root AS id, 0 AS child)))"
    )
    degrees = nodes.groupBy("id").agg(
        F.max("child").alias("child"), F.count("*").alias("degree")
    )
    return degrees.filter("child = 1 AND degree > 1").isEmpty()


def _run_star_steps(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Run one large-star and one small-star step on edges directed from larger to smaller nodes."""

    def get_min_roots(df: DataFrame, join_key: str) -> DataFrame:
        by_node = df.groupBy(F.col("node").alias(join_key))
        return scratch.keep(by_node.agg(F.min("root").alias("smallest")))

    large_star = edges.join(get_min_roots(edges, "root"), "root", "left").selectExpr(
        "node", "nvl(smallest, root) AS root"
    )
    joined = large_star.join(get_min_roots(large_star, "node"), "node")
    small_star = joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
    return small_star.distinct()


def connected_components(
    edges: DataFrame, scratch: Scratch, chunk_edges: int = _CHUNK_EDGES
) -> DataFrame:
    """Map each node to the smallest node in its component, given (``node``, ``root``) edges.

    The smallest node has no row of its own. Self-loops and duplicate edges are allowed. ``edges``
    is read twice, so it should be materialized.
    """
    while True:
        edges = scratch.keep(
            _repartition_and_reduce(edges.select("node", "root"), chunk_edges)
        )
        if _is_star_forest(edges):
            return edges
        edges = scratch.keep(_run_star_steps(edges, scratch))
