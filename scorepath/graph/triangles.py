"""Triangle counts and local clustering coefficients."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    when,
)

from scorepath.graph.edges import (
    join_vertex_attributes,
    canonicalize_edges,
    drop_self_loops,
)
from scorepath.operators.joins import lookup_join
from scorepath.plans.lineage import materialize


def local_clustering(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``id`` with its ``neighbours`` and ``triangles`` counts and its local ``clustering`` coefficient.

    Each edge is oriented towards its higher-degree endpoint. This bounds out-degree by ``sqrt(2 * edges)`` and leaves
    hubs with almost no outgoing edges, so an edge's triangles are found by intersecting two short adjacency lists.
    """
    unique_edges = materialize(
        canonicalize_edges(drop_self_loops(edges.select("src", "dst"))).distinct()
    )
    endpoints = unique_edges.select(explode(array("src", "dst")).alias("id"))
    degrees = materialize(endpoints.groupBy("id").agg(count("*").alias("neighbours")))

    src_is_lower = col("src_neighbours") <= col("dst_neighbours")
    lower, higher = (
        when(src_is_lower, col(a)).otherwise(col(b))
        for a, b in (("src", "dst"), ("dst", "src"))
    )
    adjacency = (
        join_vertex_attributes(unique_edges, degrees)
        .groupBy(lower.alias("low"))
        .agg(collect_list(higher).alias("above"))
    )
    adjacency = materialize(adjacency)

    oriented_edges = adjacency.withColumn("middle", explode("above"))
    triangles = lookup_join(
        oriented_edges, adjacency.toDF("middle", "above_middle"), "middle"
    ).select(
        "low", "middle", explode(array_intersect("above", "above_middle")).alias("high")
    )
    triangle_vertices = triangles.select(
        explode(array("low", "middle", "high")).alias("id")
    )
    triangle_counts = triangle_vertices.groupBy("id").agg(count("*").alias("triangles"))
    vertex_stats = (
        vertices.select("id")
        .join(degrees, "id", "left")
        .join(triangle_counts, "id", "left")
    )
    return vertex_stats.fillna(0, ["neighbours", "triangles"]).withColumn(
        "clustering", _clustering_coefficient()
    )


def _clustering_coefficient() -> Column:
    degree = col("neighbours").cast("double")
    return when(degree > 1, 2 * col("triangles") / (degree * (degree - 1))).otherwise(
        0.0
    )
