"""Modularity-based community detection using a parallel variant of the Louvain method."""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from scorepath.graph.components import connected_components, remap_labels
from scorepath.graph.edges import (
    symmetrize_edges,
    join_vertex_attributes,
    endpoints,
    relabel,
    assign_shuffled_labels,
    drop_self_loops,
)
from scorepath.graph.propagation import (
    previous_value,
    partitioned,
    add_state_self_loops,
)
from scorepath.operators.joins import lookup_join
from scorepath.plans.lineage import IterationCheckpointer, materialize

# Percentage of vertices allowed to move per step. If all moved at once, neighbours would keep swapping communities.
MOVE_PERCENT = 70


def find_communities(edges: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Assign each ``id`` to a connected ``community``, identified by its smallest id.

    Edges must have a positive ``weight``. Direction and self-loops are ignored. Vertices move to the neighbouring
    community with the highest modularity gain until a step gains less than ``min_gain``. Each community is then
    contracted into one vertex, and the process repeats until a whole level gains less than ``min_gain``.
    """
    edges = materialize(drop_self_loops(edges.select("src", "dst", "weight")))
    vertices = materialize(endpoints(edges))
    labels = assign_shuffled_labels(vertices)
    link_checkpointer = IterationCheckpointer()
    degree_checkpointer = IterationCheckpointer()
    label_checkpointer = IterationCheckpointer()
    graph = _CommunityGraph(
        symmetrize_edges(relabel(edges, labels)), link_checkpointer, degree_checkpointer
    )
    while graph.total_weight:
        label_mapping, gain = graph.move_vertices(min_gain)
        labels, _ = label_checkpointer.materialize(remap_labels(labels, label_mapping))
        if gain < min_gain:
            break
        graph = _CommunityGraph(
            relabel(graph.links, label_mapping), link_checkpointer, degree_checkpointer
        )
    # Simultaneous moves can disconnect a community. Splitting it into its components always increases modularity.
    internal_edges = join_vertex_attributes(edges, labels).filter(
        col("src_label") == col("dst_label")
    )
    return connected_components(vertices, internal_edges).select(
        "id", col("component").alias("community")
    )


class _CommunityGraph:
    """A contracted graph with one vertex per community. Edges are symmetric, and self-loops hold internal weight."""

    def __init__(
        self,
        links: DataFrame,
        link_checkpointer: IterationCheckpointer,
        degree_checkpointer: IterationCheckpointer,
    ):
        edge_weights = links.groupBy("src", "dst").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        self.links, _ = link_checkpointer.materialize(edge_weights)
        degrees = self.links.groupBy(col("src").alias("id")).agg(
            F.sum("weight").alias("degree")
        )
        self.degrees, metrics = degree_checkpointer.materialize(
            degrees, total=F.sum("degree")
        )
        self.total_weight = metrics["total"]

    def move_vertices(self, min_gain: float) -> tuple[DataFrame, float]:
        """Run greedy local moves from singleton communities; return the best ``label`` per ``id`` and the total gain."""
        degrees = self.degrees.select(
            col("id").alias("dst"), col("degree").alias("dst_degree")
        )
        edges = lookup_join(
            add_state_self_loops(drop_self_loops(self.links), self.degrees),
            degrees,
            "dst",
        )
        other_members_degree = col("size") - when(col("stay"), col("degree")).otherwise(
            0
        )
        modularity_score = (
            coalesce("tie", lit(0.0))
            - col("degree") * other_members_degree / self.total_weight
        ) / self.total_weight

        # Each step proposes the ``next`` labels and evaluates the current ones, whose scores (``pull``) sum to their gain.
        state = self.degrees.select(
            "id", "degree", col("id").alias("label"), col("id").alias("next")
        )
        checkpointer = IterationCheckpointer()
        previous_gain = -math.inf
        with partitioned(edges) as graph:
            for step in count():
                state = state.select(
                    "id",
                    "degree",
                    col("label").alias("earlier"),
                    col("next").alias("label"),
                )
                state_with_totals = lookup_join(
                    state,
                    state.groupBy("label").agg(F.sum("degree").alias("size")),
                    "label",
                )
                candidates = graph.leaving(state_with_totals).groupBy(
                    col("dst").alias("id"), "label"
                )
                candidates = candidates.agg(
                    F.sum("weight").alias("tie"),
                    F.max("size").alias("size"),
                    F.max("stay").alias("stay"),
                    F.max("dst_degree").alias("degree"),
                    previous_value("earlier").alias("earlier"),
                )
                can_move = (
                    pmod(xxhash64("id", "degree", lit(step)), lit(100)) < MOVE_PERCENT
                )
                next_label = when(
                    can_move, max_by("label", struct("pull", "stay", "label"))
                ).otherwise(previous_value("label"))
                retained_cols = [
                    previous_value(name).alias(name)
                    for name in ("earlier", "label", "pull")
                ]
                state = (
                    candidates.withColumn("pull", modularity_score)
                    .groupBy("id", "degree")
                    .agg(next_label.alias("next"), *retained_cols)
                )
                state, metrics = checkpointer.materialize(state, gain=F.sum("pull"))
                if metrics["gain"] - previous_gain < min_gain:
                    gain, best_label_col = max(
                        (metrics["gain"], "label"), (previous_gain, "earlier")
                    )
                    return state.select("id", col(best_label_col).alias("label")), gain
                previous_gain = metrics["gain"]
