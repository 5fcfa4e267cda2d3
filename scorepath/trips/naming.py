"""Station name lookups for edges and map lines, and detection of conflicting station records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, greatest, least, when

from scorepath.graph.edges import join_vertex_attributes, canonicalize_edges
from scorepath.operators.overlap import count_overlapping_members
from scorepath.plans.lineage import materialize
from scorepath.trips.model import COORDINATES, TripGraph, sightings

UNKNOWN_NAME = "unknown"


def with_station_names(graph: TripGraph) -> DataFrame:
    """Add the canonical ``src_name`` and ``dst_name`` to each edge, using ``unknown`` for ids without a name."""
    named_edges = join_vertex_attributes(
        graph.edges, graph.vertices.select("id", "name"), "left"
    )
    return named_edges.fillna(UNKNOWN_NAME, ["src_name", "dst_name"])


def build_map_lines(graph: TripGraph, **label_filters: Column) -> DataFrame:
    """Build one line per unordered pair of station names linked by a trip, with the largest ride id as its ``label``.

    Stations that share a name are merged and self-loops are kept. Trips are aggregated to routes before the name join.
    Each entry in ``label_filters`` adds a label column of that name, computed from the trips that meet its condition.
    """
    labels = {"label": col("id")} | {
        name: when(cond, col("id")) for name, cond in label_filters.items()
    }
    max_labels = [F.max(name).alias(name) for name in labels]
    routes = (
        canonicalize_edges(graph.edges)
        .withColumns(labels)
        .groupBy("src", "dst")
        .agg(*max_labels)
    )
    named_routes = with_station_names(TripGraph(graph.vertices, routes))
    name_pair = [
        least("src_name", "dst_name").alias("name_a"),
        greatest("src_name", "dst_name").alias("name_b"),
    ]
    return named_routes.groupBy(*name_pair).agg(*max_labels)


def find_identity_conflicts(trips: DataFrame) -> DataFrame:
    """Return station ids that share a name with another id or do not have exactly one name and one position."""
    variants = materialize(sightings(trips).groupBy("id", "name", *COORDINATES).count())
    counts = variants.groupBy("id").agg(
        F.sum("count").alias("sightings"),
        count_distinct("name").alias("names"),
        count_distinct(*COORDINATES).alias("positions"),
    )
    name_overlaps = count_overlapping_members(
        variants.select("id", "name").dropna().distinct().toDF("member", "label")
    )
    station_stats = counts.join(
        name_overlaps.toDF("id", "namesakes"), "id", "left"
    ).fillna(0, ["namesakes"])
    return station_stats.filter(
        (col("names") != 1) | (col("positions") != 1) | (col("namesakes") > 0)
    )
