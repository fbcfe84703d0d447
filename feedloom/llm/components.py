"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014).

Neither step increases the edge count, and no task needs to hold a whole component in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from feedloom.llm.relational import Materialiser, join_lookup

_EDGE_SCHEMA = "node bigint, component bigint"


def connected_components(
    edges: DataFrame, materialise: Materialiser, links_at_once: int = 1 << 20
) -> DataFrame:
    """Map each `node` to its `component`, the smallest reachable node ID. Root nodes are omitted.

    Args:
        edges: Two columns of integer node IDs. Self-loops and edges with a null ID are ignored.
        materialise: Writes each iteration's result to shared storage.
        links_at_once: The number of edges a task buffers before merging them in memory.
    """
    src, dst = (col(name).cast("bigint") for name in edges.columns)
    edges = edges.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("component")
    )
    while True:
        sorted_edges = edges.repartition("node").sortWithinPartitions("node")
        edges = materialise(
            sorted_edges.mapInArrow(
                lambda batches: _contract_local_components(batches, links_at_once),
                _EDGE_SCHEMA,
            )
        )
        if _is_star_forest(edges):
            return edges
        parents_df = (
            edges.groupBy("node").agg(F.min("component")).toDF("component", "above")
        )
        edges = join_lookup(edges, parents_df, "component", "node").select(
            "node", coalesce("above", "component").alias("component")
        )


class UnionFind:
    """Disjoint sets over `range(size)`. `roots` maps each element to its set's smallest member."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing `left[i]` and `right[i]` for each `i`."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def _contract_local_components(
    batches: Iterator[pa.RecordBatch], buffer_size: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest one connected to it in its buffer. Input must be sorted by node."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if buffer.shape[1] >= buffer_size:
            # Carry over the last node: its edges may continue in the next batch and must be merged.
            contracted, buffer = np.hsplit(_merged(buffer), [-1])
            yield pa.record_batch(list(contracted), names=["node", "component"])
    yield pa.record_batch(list(_merged(buffer)), names=["node", "component"])


def _merged(edges: np.ndarray) -> np.ndarray:
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    forest = UnionFind(len(nodes))
    forest.link(*node_indices.reshape(2, -1))
    return np.stack([nodes, nodes[forest.roots]])[:, nodes != nodes[forest.roots]]


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree 1."""
    endpoints_df = edges.select(
        posexplode(array("component", "node")).alias("points", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees_df.filter("points = 1 AND links > 1").count() == 0
