"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each pass merges every node into the lowest-ranked node it is known to reach, which shrinks the graph
by a constant factor regardless of its diameter. Each task first computes components
locally, so co-located edges are contracted in a single pass.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.kernels.arrays import label_components
from scoreatlas.storage.scratch import stage, stage_with_metric

# Maximum number of edges a task processes in memory at a time.
EDGES_PER_TASK = 1_000_000


def _find_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node reachable through ``edges``."""
    nodes, ranks = (
        pa.chunked_array(edges[a_col].chunks + edges[b_col].chunks).combine_chunks()
        for a_col, b_col in (("a", "b"), ("a_rank", "b_rank"))
    )
    encoded = nodes.dictionary_encode()
    node_ranks = np.empty(len(encoded.dictionary), dtype=np.int64)
    node_ranks[encoded.indices.to_numpy()] = ranks.to_numpy()
    order = np.argsort(node_ranks)
    root_idx = label_components(
        *np.split(np.argsort(order)[encoded.indices.to_numpy()], 2), len(order)
    )
    sorted_nodes = encoded.dictionary.take(order)
    return pa.record_batch(
        {
            "node": sorted_nodes,
            "root": sorted_nodes.take(root_idx),
            "rank": node_ranks[order][root_idx],
        }
    )


def _find_local_components(
    edges: DataFrame, seed: int, edges_per_task: int
) -> DataFrame:
    def find_partition_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _find_roots(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _find_roots(pa.Table.from_batches(buffer))

    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.selectExpr(
        "a", "b", f"xxhash64(a, {seed}) AS a_rank", f"xxhash64(b, {seed}) AS b_rank"
    )
    return ranked.mapInArrow(
        find_partition_roots, f"node {node_type}, root {node_type}, rank bigint"
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping = labels.select(
        F.col("node").alias(column), F.col("component").alias("renamed")
    )
    return (
        df.join(mapping, column, "left")
        .withColumn(column, F.coalesce("renamed", column))
        .drop("renamed")
    )


def _contract_graph(local_roots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each node's current ``component`` and the remaining edges between components.

    A node seen by several tasks is assigned to its lowest-ranked root, which is then linked to its other roots.
    All other nodes inherit their root's label, so only the first aggregation has to shuffle every node.
    """
    min_roots = local_roots.groupBy("node").agg(
        F.min_by("root", "rank").alias("component"), F.count("*").alias("n_roots")
    )
    shared_nodes = stage(min_roots.filter("n_roots > 1").drop("n_roots"))
    relabelled = _relabel(local_roots, "root", shared_nodes)
    labels = (
        relabelled.join(shared_nodes, "node", "left_anti")
        .selectExpr("node", "root AS component")
        .union(shared_nodes)
    )
    edges = relabelled.join(shared_nodes, "node").filter("root <> component")
    return (
        labels,
        edges.selectExpr(
            "least(root, component) AS a", "greatest(root, component) AS b"
        ).distinct(),
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in a two-column edge table with its ``component``, identified by a representative node."""
    edges, n_edges = stage_with_metric(edges.toDF("a", "b"))
    labels_by_pass = []
    while n_edges > edges_per_task:
        labels, remaining_edges = _contract_graph(
            stage(_find_local_components(edges, len(labels_by_pass), edges_per_task))
        )
        edges, n_edges = stage_with_metric(remaining_edges)
        labels_by_pass.append(labels)

    final_roots = _find_local_components(
        edges.coalesce(1), len(labels_by_pass), edges_per_task
    )
    components = stage(final_roots.selectExpr("node", "root AS component"))
    for labels in reversed(labels_by_pass):
        components = stage(
            _relabel(labels, "component", components).select("node", "component")
        )
    return components
