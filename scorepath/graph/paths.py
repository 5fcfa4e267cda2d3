"""Shortest and earliest-arrival paths from a source, with no hop limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from scorepath.graph.edges import join_vertex_attributes
from scorepath.graph.propagation import propagate_minimum


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``id`` with its minimum ``total_cost`` from a source and the fewest ``steps`` at that cost.

    Edges must have a positive integer ``cost``.
    """
    seeds = sources.select("id", lit(0).cast("long").alias("value"))
    distances, _ = propagate_minimum(
        edges.select("src", "dst", "cost"), seeds, col("value") + col("cost")
    )
    return distances.withColumnRenamed("value", "total_cost")


def shortest_path_tree(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return :func:`shortest_paths` plus ``previous_id``, the smallest shortest-path predecessor (null for sources)."""
    distances = shortest_paths(edges, sources)
    edges_with_distances = join_vertex_attributes(
        edges, distances.select("id", "total_cost")
    )
    path_edges = edges_with_distances.filter(
        col("src_total_cost") + col("cost") == col("dst_total_cost")
    )
    predecessors = path_edges.groupBy(col("dst").alias("id")).agg(
        F.min("src").alias("previous_id")
    )
    return distances.join(predecessors, "id", "left")


def earliest_arrivals(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the earliest ``arrival`` at each ``id`` reachable from a source, excluding the sources themselves.

    Edges must have integer times ``departs`` < ``arrives``. An edge is usable if its ``src`` is reached by ``departs``.
    """
    seeds = sources.select("id", lit(-(2**63)).alias("value"))
    feasible_arrival = when(col("departs") >= col("value"), col("arrives"))
    arrivals, _ = propagate_minimum(
        edges.select("src", "dst", "departs", "arrives"), seeds, feasible_arrival
    )
    return arrivals.filter(col("steps") > 0).select("id", col("value").alias("arrival"))
