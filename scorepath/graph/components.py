"""Connected and strongly connected components.

Both algorithms return each ``id`` with its ``component`` (the smallest member id) and that component's ``size``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    shiftright,
    struct,
    when,
)

from scorepath.graph.edges import (
    symmetrize_edges,
    join_vertex_attributes,
    endpoints,
    relabel,
    assign_shuffled_labels,
    drop_self_loops,
)
from scorepath.graph.propagation import propagate_minimum
from scorepath.operators.joins import lookup_join
from scorepath.plans.lineage import IterationCheckpointer

STEPS_PER_CONTRACTION = 12


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Find connected components, ignoring edge direction.

    The minimum label is propagated for a few steps, which is enough for a low-diameter graph to converge. Otherwise,
    vertices with the same label are contracted and the process repeats on the much smaller graph, so a long chain takes
    a logarithmic number of steps.
    """
    labels = assign_shuffled_labels(vertices)
    active_edges = relabel(edges.select("src", "dst"), labels)
    edge_checkpointer = IterationCheckpointer()
    label_checkpointer = IterationCheckpointer()
    while True:
        active_edges, _ = edge_checkpointer.materialize(active_edges)
        seeds = endpoints(active_edges).withColumn("value", col("id"))
        min_labels, converged = propagate_minimum(
            symmetrize_edges(active_edges), seeds, col("value"), STEPS_PER_CONTRACTION
        )
        label_mapping = min_labels.select("id", col("value").alias("label"))
        labels, _ = label_checkpointer.materialize(remap_labels(labels, label_mapping))
        if converged:
            return _label_components_by_min_id(labels)
        active_edges = drop_self_loops(relabel(active_edges, label_mapping)).distinct()


def strongly_connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Find groups of vertices that are mutually reachable along directed edges.

    Each vertex is coloured with its minimum upstream and downstream labels. If they match, it belongs to that label's
    component. Any other vertex can only share a component with vertices of the same colour, so all other edges are
    dropped and the process repeats on the remaining subgraphs.
    """
    labels = assign_shuffled_labels(vertices)
    resolved = labels.select(col("label").alias("id"), "label").limit(0)
    checkpointer = IterationCheckpointer()
    active_edges, metrics = checkpointer.materialize(
        relabel(edges.select("src", "dst"), labels)
    )
    while metrics["rows"]:
        colours = _min_labels_both_directions(active_edges)
        is_resolved = col("upstream") == col("downstream")
        resolved = resolved.unionByName(
            colours.filter(is_resolved).select("id", col("upstream").alias("label"))
        )
        unresolved = colours.filter(~is_resolved).select(
            "id", struct("upstream", "downstream").alias("colour")
        )
        same_colour_edges = join_vertex_attributes(active_edges, unresolved).filter(
            col("src_colour") == col("dst_colour")
        )
        same_colour_edges, _ = checkpointer.materialize(
            same_colour_edges.select("src", "dst")
        )
        active_edges, metrics = checkpointer.materialize(
            _trim_dead_ends(same_colour_edges)
        )
    return _label_components_by_min_id(
        checkpointer.materialize(remap_labels(labels, resolved))[0]
    )


def remap_labels(labels: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Map each ``label`` through ``label_mapping`` (``id`` to ``label``), leaving unmatched labels unchanged."""
    replacements = label_mapping.select(
        col("id").alias("label"), col("label").alias("new_label")
    )
    joined = lookup_join(labels, replacements, "label", "left")
    return joined.select("id", coalesce("new_label", "label").alias("label"))


def _min_labels_both_directions(edges: DataFrame) -> DataFrame:
    """Propagate minimum labels both ways in one run, on a forward copy (even ids) and a reversed copy (odd ids)."""
    src, dst = col("src") * 2, col("dst") * 2
    forward = struct(src.alias("src"), dst.alias("dst"))
    backward = struct((dst + 1).alias("src"), (src + 1).alias("dst"))
    doubled_edges = edges.select(inline(array(forward, backward)))
    original_id = shiftright("id", 1)
    min_labels, _ = propagate_minimum(
        doubled_edges,
        endpoints(doubled_edges).withColumn("value", original_id),
        col("value"),
    )
    agg_exprs = [
        F.min(when(col("id") % 2 == parity, col("value"))).alias(name)
        for parity, name in enumerate(["upstream", "downstream"])
    ]
    return min_labels.groupBy(original_id.alias("id")).agg(*agg_exprs)


def _trim_dead_ends(edges: DataFrame) -> DataFrame:
    """Drop edges incident to a source or sink vertex, since they cannot be part of a cycle."""
    interior_vertices = (
        edges.select(col("src").alias("id"))
        .distinct()
        .intersect(edges.select("dst").distinct())
    )
    return join_vertex_attributes(edges, interior_vertices)


def _label_components_by_min_id(labels: DataFrame) -> DataFrame:
    components = labels.groupBy("label").agg(
        F.min("id").alias("component"), count("*").alias("size")
    )
    return lookup_join(labels, components, "label").select("id", "component", "size")
