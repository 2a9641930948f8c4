"""Connected components by iterative graph contraction.

In each pass, every task merges each locally connected set of nodes into the node with the lowest hash,
and the edges are relabelled accordingly. Each node is compared with all its neighbours, so the graph shrinks
by a constant factor in expectation and even a long chain needs only a logarithmic number of passes
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). Iteration stops once the
remaining edges fit in one task's fixed memory budget, since each further pass would cost several shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeledger.checkpoints import pin, checkpoint_to_parquet
from rangeledger.operators.lookups import lookup_join, union_by_name

# A task contracts this many Arrow batches at a time, which bounds its memory.
_BATCHES_PER_MERGE = 200
LAST_PASS_EDGES = 1_000_000

_MERGE_SCHEMA = "node long, root long, rank long"


def connected_components(
    edges: DataFrame, last_pass_edges: int = LAST_PASS_EDGES
) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by the component's lowest node ID.

    ``edges`` must have two integer columns. Self-loops, duplicates and edges with a null endpoint are ignored.
    """
    edges = pin(edges.toDF("node", "other").where("node != other"))
    root_mappings: list[DataFrame] = []
    while edges.count() > last_pass_edges:
        root_mappings.append(pin(_contract_graph(edges, len(root_mappings))))
        edges = pin(_relabel_edges(edges, root_mappings[-1]))

    roots = (
        edges.coalesce(1)
        .mapInArrow(_make_local_merge_fn(None), _MERGE_SCHEMA)
        .drop("rank")
    )
    if not root_mappings:
        return checkpoint_to_parquet(roots.toDF("node", "component"))
    for root_mapping in reversed(root_mappings):
        final_roots = roots.selectExpr("node AS root", "root AS final")
        roots = pin(
            lookup_join(root_mapping, final_roots, "root").selectExpr(
                "node", "coalesce(final, root) AS root"
            )
        )
    component_ids = roots.groupBy("root").agg(F.min("node").alias("component"))
    return checkpoint_to_parquet(
        lookup_join(roots, component_ids, "root", "inner").drop("root")
    )


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add the component ID of ``node_col`` as ``output_col``. An isolated node is its own component."""
    joined = lookup_join(
        df, connected_components(edges).toDF(node_col, output_col), node_col
    )
    return joined.withColumn(output_col, F.coalesce(output_col, node_col))


def _contract_graph(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = union_by_name(edges, edges.toDF("other", "node"))
    # Range partitioning co-locates a node's edges but still splits a high-degree node across tasks.
    partitioned = symmetric_edges.repartitionByRange(
        "node", "other"
    ).sortWithinPartitions("node")
    merged = partitioned.mapInArrow(_make_local_merge_fn(seed), _MERGE_SCHEMA)
    return merged.groupBy("node").agg(F.expr("min_by(root, rank) AS root"))


def _relabel_edges(edges: DataFrame, root_mapping: DataFrame) -> DataFrame:
    src_relabelled = lookup_join(edges, root_mapping, "node", "inner").selectExpr(
        "root AS first", "other AS node"
    )
    relabelled = lookup_join(src_relabelled, root_mapping, "node", "inner").where(
        "first != root"
    )
    return relabelled.selectExpr(
        "least(first, root) AS node", "greatest(first, root) AS other"
    ).distinct()


def _make_local_merge_fn(
    seed: int | None,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a self-contained ``mapInArrow`` function, so executors do not need this package installed.

    If ``seed`` is None, it processes the whole partition at once and uses the lowest node IDs as roots.
    """
    odd_multipliers = np.random.default_rng(seed).integers(
        0, 2**64, 2, dtype=np.uint64
    ) | np.uint64(1)

    def compute_ranks(nodes: np.ndarray) -> np.ndarray:
        if seed is None:
            return nodes
        mixed = nodes.astype(np.uint64) * odd_multipliers[0]
        return ((mixed ^ (mixed >> np.uint64(32))) * odd_multipliers[1]).astype(
            np.int64
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while batch_group := list(
            islice(batches, None if seed is None else _BATCHES_PER_MERGE)
        ):
            edges = pa.Table.from_batches(batch_group)
            endpoints = np.concatenate(
                [edges["node"].to_numpy(), edges["other"].to_numpy()]
            ).astype(np.int64)
            ranks, first_indices, node_indices = np.unique(
                compute_ranks(endpoints), return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            left, right = np.split(node_indices, 2)
            parent = np.arange(len(nodes))
            while (left != right).any():
                np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                left, right = parent[left], parent[right]
            yield pa.record_batch(
                {"node": nodes, "root": nodes[parent], "rank": ranks[parent]}
            )

    return merge
