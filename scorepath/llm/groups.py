"""Group duplicates into connected components and select a canonical row for each group."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    struct,
)

from scorepath.llm.arrays import coalesce_batches
from scorepath.llm.workers import Batches, map_batches
from scorepath.operators.joins import lookup_join
from scorepath.plans.lineage import materialize, materialize_with_metrics

LINKS_SCHEMA = "node long, parent long"
LINKS_PER_MERGE = 1 << 20


class UnionFind:
    """Vectorized union-find over ``range(size)`` that processes edges in batches without storing them."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def roots(self, indices: np.ndarray) -> np.ndarray:
        """Return the root of each index, which is the smallest index in its component."""
        current = self._parent[indices]
        while not np.array_equal(parents := self._parent[current], current):
            self._parent[current] = self._parent[parents]
            current = self._parent[current]
        self._parent[indices] = current
        return current

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each ``(left[i], right[i])`` pair."""
        while len(left):
            left, right = self.roots(left), self.roots(right)
            disjoint = left != right
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )

    def smallest(self, node_ids: np.ndarray) -> np.ndarray:
        """Return the smallest node id in each element's component. ``node_ids`` maps indices to ids."""
        roots = self.roots(np.arange(len(node_ids)))
        min_ids = node_ids.copy()
        np.minimum.at(min_ids, roots, node_ids)
        return min_ids[roots]

    def stars(self, node_ids: np.ndarray) -> pa.RecordBatch:
        """Return each component as a star graph, with an edge from every other node to the :meth:`smallest`."""
        parents = self.smallest(node_ids)
        is_leaf = parents != node_ids
        return pa.record_batch({"node": node_ids[is_leaf], "parent": parents[is_leaf]})


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest id (``root``) in its connected component. Root nodes are omitted.

    Each iteration merges the edges within a partition into star graphs, then repoints every edge to its grandparent
    (pointer jumping). Dense components converge in two or three iterations and chains in O(log n). Edges are
    partitioned by their larger endpoint to avoid skew at the root of a large component.
    """
    edges = edges.select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    while True:
        star_edges = materialize(
            map_batches(edges.repartition("node"), _merge_links, LINKS_SCHEMA)
        )
        roots = star_edges.groupBy("node").agg(
            F.min("parent").alias("root"), F.max("parent").alias("rival")
        )
        roots, metrics = materialize_with_metrics(
            roots, forks=count_if(col("root") != col("rival"))
        )
        joined = lookup_join(
            star_edges,
            roots.select(col("node").alias("parent"), "root"),
            "parent",
            "left",
        )
        if not metrics["forks"] and joined.filter(col("root").isNotNull()).isEmpty():
            return roots.select("node", "root")
        edges = joined.select("node", coalesce("root", "parent").alias("parent"))


def mark_canonical_rows(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to materialized rows that have ``file``, ``row`` and ``doc_id``.

    Exactly one row per group is kept: the one with the smallest ``doc_id``, nulls last, with ties broken by row
    address. Groups are partially aggregated before the shuffle, and hot keys are split in the join.
    """
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "file", "row")
    groups = df.groupBy(*group_cols).agg(
        F.min(sort_key).alias("keeper"), count("*").alias("group_size")
    )
    is_canonical = (col("file") == col("keeper.file")) & (
        col("row") == col("keeper.row")
    )
    joined = lookup_join(df, materialize(groups), group_cols)
    return joined.withColumns(
        {"keep_id": col("keeper.doc_id"), "kept": is_canonical}
    ).drop("keeper")


def _merge_links(batches: Batches) -> Batches:
    for edges in coalesce_batches(batches, LINKS_PER_MERGE):
        endpoints = np.concatenate(
            [edges["node"].to_numpy(), edges["parent"].to_numpy()]
        )
        node_ids, indices = np.unique(endpoints, return_inverse=True)
        union_find = UnionFind(len(node_ids))
        union_find.link(*np.split(indices, 2))
        yield union_find.stars(node_ids)
