"""Minimum spanning forest using Boruvka's algorithm."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, struct, when

from scorepath.graph.edges import (
    symmetrize_edges,
    relabel,
    canonicalize_edges,
    drop_self_loops,
)
from scorepath.operators.joins import lookup_join
from scorepath.plans.lineage import IterationCheckpointer, materialize


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the undirected edges (``id_a`` < ``id_b``, ``cost``) of the minimum spanning forest.

    Cost ties are broken by id, so the result is unique. In each iteration, every tree selects its cheapest edge to
    another tree and the joined trees are contracted into one vertex, which at least halves their number.
    """
    edge = struct("cost", col("src").alias("id_a"), col("dst").alias("id_b")).alias(
        "edge"
    )
    checkpointer = IterationCheckpointer()
    active_edges, metrics = checkpointer.materialize(
        canonicalize_edges(drop_self_loops(edges)).select("src", "dst", edge)
    )
    forest_edges = active_edges.select("edge").limit(0)
    while metrics["rows"]:
        min_edges = (
            symmetrize_edges(active_edges)
            .groupBy("src")
            .agg(F.min(struct("edge", "dst")).alias("pick"))
        )
        min_edges = materialize(
            min_edges.select(
                col("src").alias("id"), col("pick.dst").alias("label"), "pick.edge"
            )
        )
        forest_edges = forest_edges.unionByName(min_edges.select("edge"))
        cross_tree_edges = canonicalize_edges(
            drop_self_loops(relabel(active_edges, _find_roots(min_edges.drop("edge"))))
        )
        active_edges, metrics = checkpointer.materialize(
            cross_tree_edges.groupBy("src", "dst").agg(F.min("edge").alias("edge"))
        )
    return forest_edges.select("edge.id_a", "edge.id_b", "edge.cost").distinct()


def _find_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each ``label`` to its root by pointer jumping, quadrupling the jump length in each iteration.

    Each tree ends in two vertices that point to each other, and the smaller one becomes the root.
    """
    reached_root = col("fourth") == col("second")
    next_label = when(reached_root, least("second", "third")).otherwise(col("fourth"))
    checkpointer = IterationCheckpointer()
    while True:
        ancestors = pointers
        for join_key, parent_col in pairwise(["label", "second", "third", "fourth"]):
            parents = pointers.select("id", "label").toDF(join_key, parent_col)
            ancestors = lookup_join(
                ancestors,
                parents,
                join_key,
                keys_like=pointers.select("label").toDF(join_key),
            )
        next_pointers = ancestors.select(
            "id", next_label.alias("label"), reached_root.alias("arrived")
        )
        pointers, metrics = checkpointer.materialize(
            next_pointers, arrived=count_if("arrived")
        )
        if metrics["arrived"] == metrics["rows"]:
            return pointers
