"""Predefined trip queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from scorepath.graph.communities import find_communities
from scorepath.graph.edges import (
    symmetrize_edges,
    endpoints,
    canonicalize_edges,
    drop_self_loops,
)
from scorepath.graph.pagerank import pagerank
from scorepath.operators.spatial import (
    find_nearest_neighbours,
    find_pairs_within_radius,
)
from scorepath.plans.lineage import materialize, new_scratch_path
from scorepath.sources.tables import read_table
from scorepath.trips import durations, geography, jobs, naming, recovery, traffic
from scorepath.trips.model import (
    TripGraph,
    build_trip_edges,
    epoch_ms_columns,
    sightings,
    trip_end,
    with_duration,
)

DEFAULT_STATION = "JC013"
DEFAULT_START = "05-12-2021"
DEFAULT_END = "25-12-2021"


def trip_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's raw start endpoint, using the station column names."""
    return (
        read_table(spark, data_dir, "trips")
        .select(trip_end("start").alias("origin"))
        .select("origin.*")
    )


def named_trip_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`trip_origins` that have both an id and a name."""
    return trip_origins(spark, data_dir).dropna(subset=["id", "name"])


def station_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip endpoint with an id and a name. Station vertices are derived from these records."""
    return sightings(read_table(spark, data_dir, "trips")).dropna(subset=["name"])


def station_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one vertex per station."""
    return _graph(spark, data_dir).vertices


def trip_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one directed edge per trip that has both station ids, with its timestamps and duration."""
    edges = _edges(spark, data_dir).select(
        "id", "rideable_type", "src", "dst", *epoch_ms_columns()
    )
    return edges.withColumn("duration_ms", col("ended_ms") - col("started_ms"))


def trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's start and end times in epoch milliseconds, or null where they cannot be parsed."""
    return geography.with_trip_metrics(read_table(spark, data_dir, "trips")).select(
        "ride_id", *epoch_ms_columns()
    )


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each edge."""
    return with_duration(_edges(spark, data_dir)).select(
        "src", "dst", "id", "duration_ms"
    )


def trip_graph_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vertex and edge counts without storing the graph."""
    return jobs.compute_graph_stats(_graph(spark, data_dir).with_computed_vertices())


def time_subgraph(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Return the edges that fall entirely within a time range."""
    edges = _graph(spark, data_dir).between(start, end).edges
    return edges.select("id", "rideable_type", "src", "dst", *epoch_ms_columns())


def trip_graph_report(
    spark: SparkSession,
    data_dir: str,
    station_id: str = DEFAULT_STATION,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Report a time slice's trip count, the busiest stations and the nearest neighbours of ``station_id``."""
    return jobs.build_graph_report(
        _graph(spark, data_dir).with_computed_vertices(), station_id, start, end
    )


def labelled_trip_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge with the ids and canonical names of both endpoints."""
    named_edges = naming.with_station_names(
        _graph(spark, data_dir).with_computed_vertices()
    )
    return named_edges.select("id", "src", "dst", "src_name", "dst_name")


def trips_by_station_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge with station names in place of station ids."""
    return labelled_trip_edges(spark, data_dir).drop("src", "dst")


def station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the undirected lines of the station map."""
    return naming.build_map_lines(_graph(spark, data_dir).with_computed_vertices())


def station_map_export(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the lines of the station map for all trips and for a time slice."""
    graph = _graph(spark, data_dir).with_computed_vertices()
    return jobs.export_station_map(
        graph, start, end, output_dir or new_scratch_path(spark, "station-map")
    )


def station_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station ids with conflicting records, which deduplicating to one vertex per id hides."""
    return naming.find_identity_conflicts(read_table(spark, data_dir, "trips"))


def station_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that end at each station."""
    return traffic.count_trips_per_station(_edges(spark, data_dir), "incoming")


def station_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that start at each station."""
    return traffic.count_trips_per_station(_edges(spark, data_dir), "outgoing")


def station_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's in-degree, out-degree, net inflow and neighbour count."""
    return traffic.degrees(_edges(spark, data_dir))


def top_stations_incoming(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` stations with the most arrivals."""
    return traffic.find_busiest_stations(_edges(spark, data_dir), "incoming", k)


def top_stations_outgoing(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` stations with the most departures."""
    return traffic.find_busiest_stations(_edges(spark, data_dir), "outgoing", k)


def daily_top_stations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` busiest stations per day and direction."""
    return traffic.find_busiest_per_day(_edges(spark, data_dir), k)


def approx_busiest_routes(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all trips."""
    return traffic.find_busiest_routes(_edges(spark, data_dir), min_share)


def trips_in_progress(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Count the active trips and their distinct origin stations at each hourly snapshot."""
    return traffic.build_hourly_snapshots(_edges(spark, data_dir), start, end)


def trip_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's parsed coordinates and the great-circle distance between them."""
    trip_metrics = geography.with_trip_metrics(read_table(spark, data_dir, "trips"))
    return trip_metrics.select(
        "ride_id", *geography.TRIP_COORDINATE_PARSERS, "distance_km"
    )


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's straight-line distance, duration and speed."""
    trip_metrics = geography.with_trip_metrics(read_table(spark, data_dir, "trips"))
    return trip_metrics.select("ride_id", "distance_km", "duration_ms", "speed_kmh")


def station_distances(
    spark: SparkSession, data_dir: str, station_id: str = DEFAULT_STATION
) -> DataFrame:
    """Return the distance from ``station_id`` to every other station."""
    return geography.compute_distances_from(
        _materialize_stations(spark, data_dir), station_id
    )


def nearest_by_distance(
    spark: SparkSession, data_dir: str, station_id: str = DEFAULT_STATION
) -> DataFrame:
    """Return the station closest to ``station_id``."""
    return geography.find_nearest_station(
        _materialize_stations(spark, data_dir), station_id
    )


def nearest_station_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's nearest neighbour by distance."""
    return find_nearest_neighbours(_materialize_stations(spark, data_dir))


def stations_within_radius(
    spark: SparkSession, data_dir: str, radius_km: float = 0.5
) -> DataFrame:
    """Return the pairs of stations within ``radius_km`` of each other."""
    return find_pairs_within_radius(_materialize_stations(spark, data_dir), radius_km)


def min_duration_by_destination(
    spark: SparkSession, data_dir: str, station_id: str = DEFAULT_STATION
) -> DataFrame:
    """Return the minimum direct trip duration from ``station_id`` to each other station."""
    return durations.compute_min_route_durations(
        _edges(spark, data_dir).filter(col("src") == station_id)
    ).drop("src")


def nearest_by_time(
    spark: SparkSession, data_dir: str, station_id: str = DEFAULT_STATION
) -> DataFrame:
    """Return the destination of the quickest outbound trip from ``station_id``."""
    return durations.find_quickest_destination(_edges(spark, data_dir), station_id)


def nearest_station_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination of each station's quickest outbound trip."""
    return durations.find_quickest_destinations(_edges(spark, data_dir))


def route_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and median trip duration of each route."""
    return durations.summarize_routes(_edges(spark, data_dir))


def approx_trip_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of trip duration per origin station."""
    return durations.estimate_duration_percentiles(_edges(spark, data_dir))


def station_fastest_paths(
    spark: SparkSession, data_dir: str, station_id: str = DEFAULT_STATION
) -> DataFrame:
    """Return the shortest-path riding time from ``station_id`` to every other station, allowing multiple hops."""
    return durations.find_fastest_paths(_edges(spark, data_dir), station_id)


def station_earliest_arrival(
    spark: SparkSession,
    data_dir: str,
    station_id: str = DEFAULT_STATION,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Return the earliest arrival at each station from ``station_id``, following a time slice's trips in time order."""
    return durations.find_earliest_journeys(
        _graph(spark, data_dir).between(start, end).edges, station_id
    )


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's PageRank, weighting routes by trip count."""
    routes = materialize(traffic.compute_route_weights(_edges(spark, data_dir)))
    return pagerank(endpoints(routes), routes)


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station communities and return them with each station's weighted degree, excluding self-loops."""
    routes = materialize(
        traffic.compute_route_weights(
            canonicalize_edges(drop_self_loops(_edges(spark, data_dir)))
        )
    )
    degrees = (
        symmetrize_edges(routes)
        .groupBy(col("src").alias("id"))
        .agg(F.sum("weight").alias("degree"))
    )
    return degrees.join(find_communities(routes), "id")


def station_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of bikes each station needs at the start of each day."""
    return traffic.compute_daily_shortfalls(_edges(spark, data_dir))


def dropped_trip_recovery(
    spark: SparkSession, data_dir: str, radius_km: float = 0.5
) -> DataFrame:
    """Return the trips with a missing station id, imputing it from the nearest station within ``radius_km``."""
    return recovery.recover_dropped_trips(
        read_table(spark, data_dir, "trips"), radius_km
    )


def _graph(spark: SparkSession, data_dir: str) -> TripGraph:
    return TripGraph.from_trips(read_table(spark, data_dir, "trips"))


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_trip_edges(read_table(spark, data_dir, "trips"))


def _materialize_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(station_vertices(spark, data_dir))
