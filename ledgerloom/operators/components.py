"""Connected components by randomized contraction.

Each iteration merges every node into the node with the lowest random priority among those it is known to be
connected to, then rewrites the edges. This shrinks the graph by a constant factor per iteration in
expectation, regardless of its diameter (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each task first finds the components within its own partition, so an iteration reaches well
beyond direct neighbours.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from ledgerloom.operators.joins import lookup_join
from ledgerloom.storage.scratch import materialize

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Label each `node` of an undirected graph with its `component`. Edge columns `a` and `b` must share a type.

    The label is one of the component's nodes. Nodes with only self-loops are excluded.
    """
    mappings = []
    edges = materialize(edges.filter("a <> b").select("a", "b").distinct())
    while edge_count := edges.count():
        num_partitions = math.ceil(edge_count / edges_per_task)
        # Range partitioning colocates a node's edges, while splitting those of high-degree nodes evenly.
        partitioned = (
            edges.repartitionByRange(num_partitions, "a", "b")
            if num_partitions > 1
            else edges.coalesce(1)
        )
        mapping = materialize(
            _local_component_roots(partitioned, seed=len(mappings))
            .groupBy("node")
            .agg(min_by("leader", struct("priority", "leader")).alias("component"))
        )
        mappings.append(mapping)
        if num_partitions == 1:
            break
        merged = _relabel(_relabel(edges, "a", mapping), "b", mapping).filter("a <> b")
        edges = materialize(
            merged.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )

    if not mappings:
        return edges.toDF("node", "component")
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels)
    return labels


def union_components(parent: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Apply union-find to `edges` (shape 2 x n) and return the smallest node in each node's component.

    Nodes are numbered from 0. `parent` is a previous result, or the identity mapping if there are no edges yet.
    """
    parent = parent.copy()
    # Link each edge's larger root to its smaller one, then compress paths, until no edge spans two components.
    while True:
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
        if not edges.size:
            return parent
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    labelled = lookup_join(df, labels.toDF(column, "_label"), [column], "left")
    return labelled.withColumn(column, coalesce("_label", column)).drop("_label")


def _local_component_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-priority node in its partition-local component."""

    def find_roots(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batch_iter)
        if not batches:
            return
        encoded = pa.concat_arrays(
            [batch[end] for end in "ab" for batch in batches]
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()
        priority = np.empty(len(encoded.dictionary), np.int64)
        priority[codes] = np.concatenate(
            [batch[f"priority_{end}"] for end in "ab" for batch in batches]
        )
        by_priority = np.argsort(priority)
        nodes = encoded.dictionary.take(by_priority)
        priority = priority[by_priority]
        roots = union_components(
            np.arange(len(nodes)), np.argsort(by_priority)[codes].reshape(2, -1)
        )
        yield pa.record_batch(
            {"node": nodes, "leader": nodes.take(roots), "priority": priority[roots]}
        )

    priorities = {f"priority_{end}": xxhash64(end, lit(seed)) for end in "ab"}
    node_type = edges.schema["a"].dataType.simpleString()
    return edges.withColumns(priorities).mapInArrow(
        find_roots, f"node {node_type}, leader {node_type}, priority bigint"
    )
