"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.operators.joins import lookup_join
from carespark.session import cut_lineage, ship_package

EDGES_PER_CHUNK = 1_000_000


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a chunk of edges to the lowest-priority node reachable within that chunk."""
    encoded = pa.concat_arrays(
        edges["src"].chunks + edges["dst"].chunks
    ).dictionary_encode()
    endpoints = encoded.indices.to_numpy()
    priority = np.empty(len(encoded.dictionary), np.int64)
    priority[endpoints] = np.concatenate(
        [edges["src_priority"].to_numpy(), edges["dst_priority"].to_numpy()]
    )
    # Reindex the nodes by priority, so the smallest index in a component is its root.
    priority_order = np.argsort(priority)
    src, dst = np.split(np.argsort(priority_order)[endpoints], 2)
    root = np.arange(len(priority))
    # Vectorized union-find: attach the larger root to the smaller one, then apply path compression.
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    nodes = encoded.dictionary.take(priority_order)
    return pa.RecordBatch.from_arrays([nodes, nodes.take(root)], ["node", "root"])


def _contract_edges(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    """Contract each partition's edges into star graphs. A node that spans partitions can get multiple roots."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            for start in range(0, len(batch), edges_per_chunk):
                chunk.append(batch.slice(start, edges_per_chunk))
                num_edges += len(chunk[-1])
                if num_edges >= edges_per_chunk:
                    yield _to_star_edges(pa.Table.from_batches(chunk))
                    chunk, num_edges = [], 0
        if chunk:
            yield _to_star_edges(pa.Table.from_batches(chunk))

    return (
        edges.selectExpr(
            "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
        )
        # Co-locate each node's edges, but split high-degree nodes across partitions to avoid skew.
        .hint("rebalance", "src")
        .sortWithinPartitions("src")
        .selectExpr(
            "*",
            f"xxhash64({seed}, src) AS src_priority",
            f"xxhash64({seed}, dst) AS dst_priority",
        )
        .mapInArrow(contract_partition, "node string, root string")
    )


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Compute ``(node, component)`` labels from undirected ``(src, dst)`` edges with string node ids.

    Each component is labelled with an arbitrary one of its nodes. Every iteration contracts each partition's
    subgraph to its roots, then connects roots that share a node to form the next graph. Roots are chosen
    with a new hash seed per iteration, so even a long chain shrinks by a constant factor, and the number
    of iterations is logarithmic in the size of the largest component.
    """
    ship_package(edges.sparkSession)
    levels = []
    for seed in count():
        star_edges = cut_lineage(_contract_edges(edges, seed, edges_per_chunk))
        assignments = star_edges.groupBy("node").agg(
            F.expr(f"min(struct(xxhash64({seed}, root), root)).root AS component"),
            F.expr("min(root) != max(root) AS shared"),
        )
        assignments = cut_lineage(assignments)
        levels.append(assignments.drop("shared"))
        shared_nodes = assignments.filter("shared")
        if shared_nodes.isEmpty():
            break
        roots_to_merge = lookup_join(star_edges, shared_nodes, ["node"]).filter(
            "root != component"
        )
        edges = roots_to_merge.selectExpr("root AS src", "component AS dst")

    labels = levels.pop()
    for level in reversed(levels):
        parent_labels = labels.selectExpr("node AS component", "component AS above")
        joined = lookup_join(level, parent_labels, ["component"], "left")
        labels = cut_lineage(
            joined.selectExpr("node", "coalesce(above, component) AS component")
        )
    return labels
