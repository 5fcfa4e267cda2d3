"""End-to-end trip jobs: build the graph, generate its report and export the station map."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from scorepath.functions.times import duration_millis
from scorepath.graph.edges import join_vertex_attributes
from scorepath.operators.ranking import top_k_per_group
from scorepath.plans.lineage import materialize
from scorepath.sources.delimited import read_csv
from scorepath.sources.tables import store_table
from scorepath.trips.geography import find_nearest_station
from scorepath.trips.model import TripGraph, build_trip_edges, in_slice
from scorepath.trips.naming import build_map_lines


def build_graph_from_csv(
    spark: SparkSession, input_dir: str, output_dir: str, *, multiline: bool = False
) -> DataFrame:
    """Write ``vertices`` and ``edges`` tables from trip CSV files with headers and return one row of statistics."""
    trips = read_csv(spark, input_dir, multiline=multiline)
    # Count the trips during the edge write to avoid parsing the files again.
    observation = Observation()
    edges = build_trip_edges(trips.observe(observation, count("*").alias("trips")))
    stored_graph = TripGraph(TripGraph.from_trips(trips).vertices, edges).store(
        output_dir
    )
    trips_read = lit(observation.get["trips"]).cast("long")
    return compute_graph_stats(stored_graph).select(
        trips_read.alias("trips_read"),
        "vertices",
        "edges",
        (trips_read - col("edges")).alias("dropped_trips"),
        "self_loops",
        "edges_off_graph",
        "untimed_edges",
    )


def compute_graph_stats(graph: TripGraph) -> DataFrame:
    """Return one row of counts: vertices, edges, self-loops, dangling edges and edges with a null timestamp."""
    edges = join_vertex_attributes(
        graph.edges, graph.vertices.select("id", lit(True).alias("known")), "left"
    )
    edge_counts = edges.agg(
        count("*").alias("edges"),
        count_if(col("src") == col("dst")).alias("self_loops"),
        count_if(col("src_known").isNull() | col("dst_known").isNull()).alias(
            "edges_off_graph"
        ),
        count_if(col("started_at").isNull() | col("ended_at").isNull()).alias(
            "untimed_edges"
        ),
    )
    return edge_counts.select(
        graph.vertices.agg(count("*")).scalar().alias("vertices"), "*"
    )


def build_graph_report(
    graph: TripGraph, station_id: str, start: str, end: str, k: int = 10
) -> DataFrame:
    """Return the results of five queries as rows of ``question``, ``position``, ``station_id`` and ``value``.

    * ``slice``: the number of trips between ``start`` and ``end``. The other queries use all trips.
    * ``top_incoming``, ``top_outgoing``: the ``k`` busiest stations and their trip counts.
    * ``nearest_distance``: the station closest to ``station_id`` and its distance in kilometres.
    * ``nearest_time``: the destination of the shortest trip from ``station_id`` and its duration in milliseconds.
    """

    def to_report_rows(
        df: DataFrame, question: Column, station: Column, value_col: str
    ) -> DataFrame:
        position = col("position") if "position" in df.columns else lit(1)
        columns = [
            question,
            position,
            station.cast("string"),
            col(value_col).cast("double"),
        ]
        return df.select(*columns).toDF("question", "position", "station_id", "value")

    # A single scan computes trip counts per station and direction, plus slice count and min duration per destination.
    is_outbound = (col("src") == station_id) & (col("dst") != station_id)
    duration = when(is_outbound, duration_millis(col("started_at"), col("ended_at")))
    event_schema = (
        "struct<question string, station_id string, sliced boolean, duration_ms long>"
    )
    arrival = struct(lit("top_incoming"), "dst", in_slice(start, end), duration).cast(
        event_schema
    )
    departure = struct(lit("top_outgoing"), "src", lit(False), lit(None)).cast(
        event_schema
    )
    totals = (
        graph.edges.select(inline(array(arrival, departure)))
        .groupBy("question", "station_id")
        .agg(
            count("*").alias("trips"),
            count_if("sliced").alias("sliced"),
            F.min("duration_ms").alias("duration_ms"),
        )
    )
    totals = materialize(totals)

    slice_count = totals.agg(coalesce(F.sum("sliced"), lit(0)).alias("trips"))
    top_stations = top_k_per_group(
        totals, ["question"], [desc("trips"), "station_id"], k
    )
    nearest_by_time = (
        totals.dropna(subset=["duration_ms"])
        .orderBy("duration_ms", "station_id")
        .limit(1)
    )
    sections = [
        to_report_rows(slice_count, lit("slice"), lit(None), "trips"),
        to_report_rows(top_stations, col("question"), col("station_id"), "trips"),
        to_report_rows(
            find_nearest_station(graph.vertices, station_id),
            lit("nearest_distance"),
            col("id"),
            "distance_km",
        ),
        to_report_rows(
            nearest_by_time, lit("nearest_time"), col("station_id"), "duration_ms"
        ),
    ]
    return reduce(DataFrame.unionByName, sections)


def export_station_map(
    graph: TripGraph, start: str, end: str, output_dir: str
) -> DataFrame:
    """Write the map lines for ``all`` trips and for a time ``slice``, and return their union labelled by ``scope``."""
    lines = materialize(build_map_lines(graph, slice_label=in_slice(start, end)))
    slice_lines = lines.dropna(subset=["slice_label"]).withColumn(
        "label", col("slice_label")
    )
    stored_tables = [
        store_table(df.drop("slice_label"), f"{output_dir}/{scope}").select(
            lit(scope).alias("scope"), "*"
        )
        for scope, df in {"all": lines, "slice": slice_lines}.items()
    ]
    return reduce(DataFrame.unionByName, stored_tables)
