"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.functions.frames import (
    aggregate,
    explode_structs_sql,
    select_columns,
    struct_sql,
)
from tickloom.llm.skew import select_hot_keys, salted_join
from tickloom.sources.store import materialize, release


def connected_components(
    input_edges: DataFrame, links_per_task: int = 1 << 20
) -> DataFrame:
    """Map each non-root ``node`` in the edge list ``a``-``b`` to its ``root``, the smallest reachable node.

    Edges point from a node to a smaller parent. Each iteration reattaches a node's children to its smallest parent
    (large-star), then connects all parents of a node (small-star). The iteration count is logarithmic in the longest
    path. No step collects a node's children, so a component of any size stays distributed across tasks.
    """
    edges = materialize(
        select_columns(
            input_edges.where("a != b"), node="greatest(a, b)", parent="least(a, b)"
        )
    )
    while True:
        endpoints = edges.selectExpr(
            explode_structs_sql(
                [
                    struct_sql("node", "parent"),
                    struct_sql(node="parent", parent="bigint(NULL)"),
                ]
            )
        )
        is_leaf = "min(parent) = max(parent) AND count(parent) = count(*)"
        nodes = aggregate(
            endpoints, ["node"], root="min(parent)", count="count(*)", is_leaf=is_leaf
        )
        nodes = materialize(nodes.where("root IS NOT NULL"))
        if nodes.where("NOT is_leaf").isEmpty():
            release(edges)
            return nodes.select("node", "root")
        parents = nodes.withColumnRenamed("node", "parent")
        num_edges = edges.count()
        hot_keys = select_hot_keys(parents, "parent", 2 * num_edges)
        joined = salted_join(
            edges, parents.select("parent", "root"), "parent", "node", hot_keys
        )
        reparented = select_columns(joined, "node", parent="coalesce(root, parent)")
        by_node = reparented.repartition(-(-num_edges // links_per_task), "node")
        previous_edges = edges
        edges = materialize(
            by_node.mapInArrow(_link_to_local_roots, "node bigint, parent bigint")
        )
        release(previous_edges, nodes, hot_keys)


def _link_to_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each non-root node to the smallest node in its local component."""
    edge_arrays = [
        np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[is_non_root], "parent": nodes[roots[is_non_root]]}
    )
