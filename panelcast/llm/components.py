"""Connected components by iterative local contraction.

Each task contracts the nodes connected by the edges in its partition. Contracted nodes from
different tasks that share a member are connected in the next, smaller graph. Each iteration is
expected to eliminate at least a quarter of the nodes (Lacki, Mirrokni and Wlodarczyk, 2018), so
even a long chain converges in a few iterations.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import mix64
from panelcast.llm.tasks import Batches, batch_by_size, map_batches
from panelcast.operators.lookup import LookupTable
from panelcast.sources.scratch import materialize


def connected_components(
    edges: DataFrame, *, task_links: int = 1_000_000
) -> LookupTable:
    """Map each ``node`` in ``edges`` (long columns ``a`` and ``b``) to its component's ``root``.

    The root is an arbitrary member of the component. Each task holds about ``task_links`` edges in
    memory at a time, and the edges of high-degree nodes are split across tasks.
    """
    root_mappings = []

    def contract_partitions(df: DataFrame) -> DataFrame:
        contract = partial(
            _find_local_roots, seed=len(root_mappings), task_links=task_links
        )
        return map_batches(df, contract, "node long, root long")

    edges = materialize(edges.distinct())
    while not root_mappings or edges.count() > task_links:
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        partitioned_edges = symmetric_edges.repartitionByRange(
            "a", "b"
        ).sortWithinPartitions("a", "b")
        local_roots = materialize(contract_partitions(partitioned_edges))
        mapping = LookupTable.store(
            local_roots.groupBy("node").agg(F.min("root").alias("root")), ["node"]
        )
        root_mappings.append(mapping)
        root_edges = mapping.attach(local_roots, ["node"], {"a": "root"}).selectExpr(
            "a", "root AS b"
        )
        edges = materialize(root_edges.filter("a <> b").distinct())

    # The remaining edges fit in one task; distributing them would only add iterations.
    roots = LookupTable.store(contract_partitions(edges.coalesce(1)), ["node"])
    for mapping in reversed(root_mappings):
        resolved = roots.attach(mapping.table, ["root"], {"final": "root"})
        resolved = resolved.select("node", F.coalesce("final", "root").alias("root"))
        roots = LookupTable.store(resolved, ["node"])
    return roots


def min_reachable_nodes(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id (0-based) reachable from each node over undirected edges."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def _find_local_roots(batches: Batches, seed: int, task_links: int) -> Batches:
    for edge_batches in batch_by_size(batches, len, task_links):
        yield _contract_components(pa.Table.from_batches(edge_batches), seed)


def _contract_components(edges: pa.Table, seed: int) -> pa.RecordBatch:
    """Map each node to the member of its component with the smallest seeded hash."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    hashes = mix64(endpoints.view(np.uint64) + np.uint64(seed))
    _, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = min_reachable_nodes(len(nodes), *np.split(node_indices, 2))
    return pa.record_batch({"node": nodes, "root": nodes[roots]})
