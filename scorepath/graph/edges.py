"""Edge DataFrame transformations shared by the graph algorithms."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from scorepath.operators.joins import HotKeyProfile, lookup_join
from scorepath.plans.lineage import materialize


def endpoints(edges: DataFrame) -> DataFrame:
    """Return each distinct ``id`` that appears as ``src`` or ``dst``."""
    return edges.select(explode(array("src", "dst")).alias("id")).distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` on every edge."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse in a single scan."""
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    attribute_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(
        inline(array(struct("src", "dst"), reversed_edge)), *attribute_cols
    )


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that ``src`` <= ``dst``, making an edge and its reverse identical."""
    return edges.withColumns(
        {"src": least("src", "dst"), "dst": greatest("src", "dst")}
    )


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Keep only edges between two different vertices."""
    return edges.filter(col("src") != col("dst"))


def join_vertex_attributes(
    edges: DataFrame, vertices: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the columns of ``vertices`` onto both endpoints, prefixed with ``src_`` and ``dst_``."""
    joined = edges
    profile = HotKeyProfile(edges, "src", "dst")
    for endpoint in ("src", "dst"):
        prefixed_cols = [
            endpoint if name == "id" else f"{endpoint}_{name}"
            for name in vertices.columns
        ]
        joined = lookup_join(
            joined, vertices.toDF(*prefixed_cols), endpoint, how, profile
        )
    return joined


def relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace ``src`` and ``dst`` with the ``label`` of the matching ``id`` in ``labels``."""
    joined = join_vertex_attributes(edges, labels.select("id", "label"))
    return joined.withColumns(
        {"src": col("src_label"), "dst": col("dst_label")}
    ).select(*edges.columns)


def assign_shuffled_labels(vertices: DataFrame) -> DataFrame:
    """Assign each ``id`` a unique 64-bit ``label`` in pseudorandom order.

    Integers are cheaper to shuffle and compare than strings, and the pseudorandom order avoids the worst case for label
    propagation: ids that increase along a chain.
    """
    shuffled = (
        vertices.select("id")
        .repartition("id")
        .sortWithinPartitions(xxhash64("id"), "id")
    )
    return materialize(shuffled.withColumn("label", monotonically_increasing_id()))
