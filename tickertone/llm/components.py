"""Connected components by star contraction (Kiveris et al., SoCC 2014), with union-find inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.frames import salted_left_join
from tickertone.session import materialize

EDGE_SCHEMA = "node long, root long"
EDGES_PER_BATCH = 500_000


class StarForest:
    """A union-find forest in which each non-root node points directly to the smallest node in its component."""

    def __init__(self) -> None:
        self.nodes = self.roots = np.empty(0, np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add edges and merge the components they connect."""
        if not len(left):
            return
        node_ids, endpoints = np.unique(
            np.concatenate([self.nodes, left, self.roots, right]), return_inverse=True
        )
        left, right = np.split(endpoints, 2)
        parent = np.arange(len(node_ids))
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            roots_differ = parent[left] != parent[right]
            left = parent[left[roots_differ]]
            right = parent[right[roots_differ]]
        is_child = node_ids != node_ids[parent]
        self.nodes, self.roots = node_ids[is_child], node_ids[parent[is_child]]

    def root_of(self, nodes: np.ndarray) -> np.ndarray:
        """Return the smallest node in each node's component, which may be the node itself."""
        if not len(self.nodes):
            return nodes
        idx = np.searchsorted(self.nodes[:-1], nodes)
        return np.where(self.nodes[idx] == nodes, self.roots[idx], nodes)

    def batch(self) -> pa.RecordBatch:
        """Return the edges as an Arrow record batch."""
        return pa.record_batch({"node": self.nodes, "root": self.roots})


def connected_components(
    edges: DataFrame, links_at_once: int = EDGES_PER_BATCH
) -> DataFrame:
    """Label each connected ``node`` with its ``component_id``, the smallest node in its component.

    ``edges`` has the non-null long columns ``node`` and ``root``. Edges are undirected and may be
    duplicated. The edge count never grows, and long chains shrink geometrically. Each iteration is
    materialized to shared storage, and no task buffers more than about ``links_at_once`` edges.
    """

    def contract(partitioned: DataFrame) -> DataFrame:
        ordered = partitioned.sortWithinPartitions("node")
        return materialize(
            ordered.mapInArrow(
                lambda rows: _contract_edges(rows, links_at_once), EDGE_SCHEMA
            ),
            "stars",
        )

    oriented_edges = edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    # A high-degree node may be split across tasks here. Afterwards each node has at most one edge per task.
    stars = contract(oriented_edges.hint("rebalance", "node"))
    while True:
        endpoints = stars.select(
            F.explode(F.array("node", "root")).alias("node"), "root"
        )
        candidate_labels = endpoints.groupBy("node").agg(
            F.min("root").alias("component_id"),
            (F.min("root") < F.max("root")).alias("unsettled"),
        )
        labels = materialize(candidate_labels, "components")
        unconverged = labels.filter("unsettled").select(
            F.col("node").alias("root"), "component_id"
        )
        if unconverged.isEmpty():
            return labels.drop("unsettled")
        updated_edges = salted_left_join(stars, unconverged, "root", "node")
        updated_edges = updated_edges.select(
            "node", F.coalesce("component_id", "root").alias("root")
        )
        stars = contract(updated_edges.repartition("node"))


def _contract_edges(
    batches: Iterator[pa.RecordBatch], links_at_once: int
) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars in chunks of bounded size. The input must be sorted by node."""

    def contract_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.concat_batches(buffer)
        forest = StarForest()
        forest.add(edges["node"].to_numpy(), edges["root"].to_numpy())
        return forest.batch()

    buffer = []
    for batch in batches:
        if sum(map(len, buffer)) >= links_at_once:
            yield contract_buffer(buffer)
            # Carry over the last edge so that a node spanning the chunk boundary still has its roots merged.
            buffer = [buffer[-1][-1:]]
        buffer.append(batch)
    if buffer:
        yield contract_buffer(buffer)
