"""Great-circle distances between stations and between trip endpoints."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from scorepath.functions.geo import haversine_km, parse_latitude, parse_longitude
from scorepath.functions.times import SECONDS_PER_HOUR, duration_millis, parse_time
from scorepath.operators.spatial import round_distance_km
from scorepath.trips.model import COORDINATES

TRIP_COORDINATE_PARSERS = {
    "start_lat": parse_latitude,
    "start_lng": parse_longitude,
    "end_lat": parse_latitude,
    "end_lng": parse_longitude,
}


def compute_distances_from(vertices: DataFrame, station_id: str) -> DataFrame:
    """Compute ``distance_km`` from ``station_id`` to every other station.

    The distance is null if either station is missing a coordinate. The result is empty if ``station_id`` is unknown.
    """
    origin = vertices.filter(col("id") == station_id).select(*COORDINATES).first()
    origin_coords = [lit(value).cast("double") for value in origin or (None, None)]
    other_stations = vertices.filter(
        lit(origin is not None) & (col("id") != station_id)
    )
    return other_stations.select(
        "id",
        "name",
        haversine_km(*origin_coords, *map(col, COORDINATES)).alias("distance_km"),
    )


def find_nearest_station(vertices: DataFrame, station_id: str) -> DataFrame:
    """Return the nearest station from :func:`compute_distances_from`, whether or not a trip connects the two."""
    distances = compute_distances_from(vertices, station_id).dropna(
        subset=["distance_km"]
    )
    return distances.orderBy(round_distance_km(col("distance_km")), "id").limit(1)


def with_trip_metrics(trips: DataFrame) -> DataFrame:
    """Parse the timestamps and coordinates of raw trips and add ``distance_km``, ``duration_ms`` and ``speed_kmh``.

    ``speed_kmh`` is null unless the duration is positive.
    """
    parsers = {
        **TRIP_COORDINATE_PARSERS,
        "started_at": parse_time,
        "ended_at": parse_time,
    }
    parsed_trips = trips.withColumns(
        {name: parse(name) for name, parse in parsers.items()}
    )
    trips_with_metrics = parsed_trips.withColumns(
        {
            "distance_km": haversine_km(*map(col, TRIP_COORDINATE_PARSERS)),
            "duration_ms": duration_millis(col("started_at"), col("ended_at")),
        }
    )
    duration_hours = col("duration_ms") / (SECONDS_PER_HOUR * 1000)
    return trips_with_metrics.withColumn(
        "speed_kmh", when(duration_hours > 0, col("distance_km") / duration_hours)
    )
