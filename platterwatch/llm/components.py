"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterwatch.llm.frames import materialize

MAX_UNION_FIND_EDGES = 50_000


def connected_components(
    edge_list: DataFrame, max_union_find_edges: int = MAX_UNION_FIND_EDGES
) -> DataFrame:
    """Return ``node`` and ``component`` for every node that has an edge to another node.

    ``edge_list`` has two columns of numeric node IDs. A component is labelled with one of its IDs.

    Each iteration relabels every node with the minimum of itself and its neighbours under a new
    pseudo-random ordering. This shrinks any graph, even a long chain, by a constant fraction.
    Neighbours are only aggregated, so node degree is unrestricted. Once the graph has at most
    ``max_union_find_edges`` edges, counting both directions, per-iteration overhead would dominate,
    so a single-task union-find contracts the remainder.
    """
    edges = _normalize_edges(edge_list.toDF("a", "b"))
    label_history = []
    while not label_history or 2 * edges.count() > max_union_find_edges:
        labels = _relabel_nodes(edges, seed=len(label_history))
        label_history.append(labels)
        edges = _normalize_edges(
            edges.join(labels.toDF("a", "new_a"), "a")
            .join(labels.toDF("b", "new_b"), "b")
            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        )

    components = edges.coalesce(1).mapInArrow(_union_find, "node long, component long")
    for labels in reversed(label_history):
        components = labels.join(
            components.toDF("component", "later"), "component", "left"
        ).select("node", F.coalesce("later", "component").alias("component"))
    return materialize(components, "components")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that ``a < b``, and deduplicate."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return materialize(edges.filter("a != b").select(*endpoints).distinct(), "edges")


def _relabel_nodes(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: Column | str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    min_hash_node = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    symmetric_edges = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    labels = (
        edges.select(F.inline(symmetric_edges))
        .groupBy("a")
        .agg(F.min_by(min_hash_node, hash_node(min_hash_node)))
    )
    return materialize(labels.toDF("node", "component"), "names")


def _union_find(edges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in edges:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            parent[find_root(a)] = find_root(b)
    if parent:
        yield pa.record_batch(
            {"node": list(parent), "component": list(map(find_root, parent))}
        )
