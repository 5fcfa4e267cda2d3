"""Trip duration analysis. Zero and negative durations are included unless otherwise noted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    percentile_approx,
    when,
)

from scorepath.functions.times import epoch_millis
from scorepath.graph.edges import endpoints, drop_self_loops
from scorepath.graph.paths import shortest_paths, earliest_arrivals
from scorepath.operators.quantiles import median_summary
from scorepath.operators.ranking import top_k_per_group
from scorepath.plans.evaluation import with_columns_once
from scorepath.plans.lineage import materialize
from scorepath.trips.model import with_duration

PERCENTILES = (50, 90, 99)


def compute_min_route_durations(edges: DataFrame) -> DataFrame:
    """Compute ``min_duration_ms`` for each directed route, excluding self-loops; null if no trip has a duration."""
    return (
        with_duration(drop_self_loops(edges))
        .groupBy("src", "dst")
        .agg(F.min("duration_ms").alias("min_duration_ms"))
    )


def find_quickest_destinations(edges: DataFrame) -> DataFrame:
    """Return the destination of the quickest direct trip from each origin ``id``, excluding self-loops."""
    route_durations = compute_min_route_durations(edges).dropna(
        subset=["min_duration_ms"]
    )
    quickest_routes = top_k_per_group(
        route_durations, ["src"], ["min_duration_ms", "dst"], 1
    )
    return quickest_routes.drop("position").toDF("id", "nearest_id", "duration_ms")


def find_quickest_destination(edges: DataFrame, station_id: str) -> DataFrame:
    """Run :func:`find_quickest_destinations` for one station; empty if it has no outbound trip with a duration."""
    return find_quickest_destinations(edges.filter(col("src") == station_id))


def summarize_routes(edges: DataFrame) -> DataFrame:
    """Compute trip counts and the minimum and exact median duration for each directed route, excluding self-loops."""
    summary = median_summary(
        with_duration(drop_self_loops(edges)), ["src", "dst"], "duration_ms"
    )
    return summary.toDF(
        "src", "dst", "trips", "timed_trips", "min_duration_ms", "median_duration_ms"
    )


def estimate_duration_percentiles(edges: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate duration percentiles per origin. Each is an observed value with rank error at most ``n / accuracy``."""
    fractions = [percent / 100 for percent in PERCENTILES]
    by_origin = with_duration(edges).dropna(subset=["duration_ms"]).groupBy("src")
    percentiles_expr = percentile_approx("duration_ms", fractions, accuracy)
    by_origin = by_origin.agg(count("*").alias("n"), percentiles_expr.alias("at"))
    return by_origin.select(
        "src", "n", *(col("at")[i].alias(f"p{p}_ms") for i, p in enumerate(PERCENTILES))
    )


def find_fastest_paths(edges: DataFrame, station_id: str) -> DataFrame:
    """Find shortest paths from ``station_id`` to every station, weighting each route by its minimum positive duration.

    ``legs`` is the minimum number of trips that achieves ``total_ms``. Both are null for unreachable stations.
    """
    positive_duration = when(col("duration_ms") > 0, col("duration_ms"))
    routes = materialize(
        with_duration(edges)
        .groupBy("src", "dst")
        .agg(F.min(positive_duration).alias("cost"))
    )
    paths = shortest_paths(
        drop_self_loops(routes).dropna(subset=["cost"]),
        _create_source_vertex(routes, station_id),
    )
    return endpoints(routes).join(paths, "id", "left").toDF("id", "total_ms", "legs")


def find_earliest_journeys(edges: DataFrame, station_id: str) -> DataFrame:
    """Find the earliest arrival at each other station via a time-ordered sequence of trips with positive duration."""
    time_columns = {
        "departs": epoch_millis(col("started_at")),
        "arrives": epoch_millis(col("ended_at")),
    }
    trips = with_columns_once(drop_self_loops(edges), time_columns).filter(
        col("departs") < col("arrives")
    )
    trips = materialize(
        trips.groupBy("src", "dst", "departs").agg(F.min("arrives").alias("arrives"))
    )
    return earliest_arrivals(trips, _create_source_vertex(trips, station_id)).toDF(
        "id", "arrival_ms"
    )


def _create_source_vertex(edges: DataFrame, station_id: str) -> DataFrame:
    return edges.sparkSession.range(1, numPartitions=1).select(
        explode(array(lit(station_id))).alias("id")
    )
