"""The station graph, derived from raw trip rows in which every column is a string."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    nullif,
    struct,
    trunc,
)

from scorepath.functions.geo import parse_latitude, parse_longitude
from scorepath.functions.times import (
    duration_millis,
    epoch_millis,
    parse_bound,
    parse_time,
    time_literal,
)
from scorepath.plans.evaluation import evaluate_once, with_columns_once
from scorepath.plans.lineage import materialize

COORDINATES = ("latitude", "longitude")
VERTEX_SCHEMA = "id string, name string, latitude double, longitude double"
EDGE_SCHEMA = "id string, rideable_type string, started_at timestamp_ntz, ended_at timestamp_ntz, src string, dst string"


def trip_end(side: str) -> Column:
    """Return a trip's ``start`` or ``end`` as a struct of ``id``, ``name``, ``latitude`` and ``longitude`` strings."""
    return struct(
        col(f"{side}_station_id").alias("id"),
        col(f"{side}_station_name").alias("name"),
        col(f"{side}_lat").alias("latitude"),
        col(f"{side}_lng").alias("longitude"),
    )


def sightings(trips: DataFrame) -> DataFrame:
    """Return every trip endpoint that has a station id, with parsed coordinates, in a single scan."""
    return _with_typed_coordinates(_explode_endpoints(trips))


def _explode_endpoints(trips: DataFrame) -> DataFrame:
    return trips.select(inline(array(trip_end("start"), trip_end("end")))).dropna(
        subset=["id"]
    )


def _with_typed_coordinates(endpoints: DataFrame) -> DataFrame:
    return endpoints.withColumns(
        {
            "latitude": parse_latitude("latitude"),
            "longitude": parse_longitude("longitude"),
        }
    )


def build_station_vertices(trips: DataFrame) -> DataFrame:
    """Deduplicate named trip endpoints by station id, with their count as ``sightings``. Supports streaming input.

    Records for the same id often conflict. The smallest (name, latitude, longitude) is kept, preferring records with
    both coordinates, so each vertex matches an actual input record and does not depend on row order.
    """
    missing_coordinates = col("latitude").isNull() | col("longitude").isNull()
    nulls_last_keys = [
        coalesce(name, lit(math.inf)).alias(name) for name in COORDINATES
    ]
    endpoints = _explode_endpoints(trips).dropna(subset=["name"])
    # Pre-aggregate duplicates so fewer rows are parsed and sorted. Skip this for streams, which allow one aggregation.
    variants = (
        endpoints.withColumn("count", lit(1))
        if trips.isStreaming
        else endpoints.groupBy(*endpoints.columns).count()
    )
    endpoints = evaluate_once(_with_typed_coordinates(variants), *COORDINATES)
    stations = endpoints.groupBy("id").agg(
        F.min(
            struct(missing_coordinates.alias("unplaced"), "name", *nulls_last_keys)
        ).alias("best"),
        F.sum("count").alias("sightings"),
    )
    coordinates = [
        nullif(col(f"best.{name}"), lit(math.inf)).alias(name) for name in COORDINATES
    ]
    return stations.select("id", "best.name", *coordinates, "sightings")


def has_both_stations() -> Column:
    """Return a predicate for trips that have both station ids and therefore form an edge."""
    return col("start_station_id").isNotNull() & col("end_station_id").isNotNull()


def build_trip_edges(trips: DataFrame) -> DataFrame:
    """Build one directed edge per trip with both station ids, even self-loops, duplicates or invalid timestamps."""
    return trips.filter(has_both_stations()).select(
        col("ride_id").alias("id"),
        "rideable_type",
        *(parse_time(name).alias(name) for name in ("started_at", "ended_at")),
        col("start_station_id").alias("src"),
        col("end_station_id").alias("dst"),
    )


def with_duration(edges: DataFrame) -> DataFrame:
    """Add ``duration_ms``, which may be null, zero or negative."""
    return with_columns_once(
        edges, {"duration_ms": duration_millis(col("started_at"), col("ended_at"))}
    )


def epoch_ms_columns() -> list[Column]:
    """Return an edge's timestamps in epoch milliseconds as ``started_ms`` and ``ended_ms``."""
    return [
        epoch_millis(col(f"{event}_at")).alias(f"{event}_ms")
        for event in ("started", "ended")
    ]


def in_slice(start: str | None, end: str | None) -> Column:
    """Return a predicate for edges that start at or after ``start`` and end at or before ``end``.

    A bound is a timestamp like ``2021-12-25 18:30:00``, a date like ``25-12-2021`` (the start of that day), or ``None``
    for unbounded.
    """
    start_filter = (
        lit(True)
        if start is None
        else col("started_at") >= time_literal(parse_bound(start))
    )
    return (
        start_filter
        if end is None
        else start_filter & (col("ended_at") <= time_literal(parse_bound(end)))
    )


@dataclass(frozen=True)
class TripGraph:
    """A graph of stations and trips. Ids that never appear with a name have no vertex, so edges may be dangling.

    A stored graph also exposes ``by_month``: the edges with their ``start_month`` partition column.
    """

    vertices: DataFrame
    edges: DataFrame
    by_month: DataFrame | None = None
    vertices_computed: bool = False

    @classmethod
    def from_trips(cls, trips: DataFrame) -> "TripGraph":
        """Build a lazily evaluated graph from raw trip rows."""
        return cls(
            build_station_vertices(trips).drop("sightings"), build_trip_edges(trips)
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "TripGraph":
        """Read a graph written by :meth:`store`."""
        vertices = spark.read.schema(VERTEX_SCHEMA).parquet(f"{path}/vertices")
        by_month = spark.read.schema(f"{EDGE_SCHEMA}, start_month date").parquet(
            f"{path}/edges"
        )
        return cls(
            vertices, by_month.drop("start_month"), by_month, vertices_computed=True
        )

    def store(self, path: str) -> "TripGraph":
        """Write the ``vertices`` and ``edges`` tables and return a graph backed by them.

        Edges are partitioned by ``start_month`` and keep their input order within a partition, so a time slice prunes
        earlier partitions and skips most other files using Parquet statistics.
        """
        self.vertices.write.parquet(f"{path}/vertices")
        edges_with_month = self.edges.withColumn(
            "start_month", _truncate_to_month(col("started_at"))
        )
        edges_with_month.write.partitionBy("start_month").parquet(f"{path}/edges")
        return self.read(self.edges.sparkSession, path)

    def with_computed_vertices(self) -> "TripGraph":
        """Return the graph with its vertices materialized, for queries that read them more than once."""
        if self.vertices_computed:
            return self
        return replace(
            self, vertices=materialize(self.vertices), vertices_computed=True
        )

    def between(self, start: str | None, end: str | None) -> "TripGraph":
        """Return the subgraph with all vertices and the edges that satisfy :func:`in_slice`."""
        edges = self.edges
        if start is not None and self.by_month is not None:
            edges = self.by_month.filter(
                col("start_month")
                >= _truncate_to_month(time_literal(parse_bound(start)))
            )
        return replace(
            self,
            edges=edges.filter(in_slice(start, end)).drop("start_month"),
            by_month=None,
        )


def _truncate_to_month(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")
