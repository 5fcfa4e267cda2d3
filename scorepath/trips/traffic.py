"""Traffic metrics for stations and routes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from scorepath.functions.times import (
    SECONDS_PER_HOUR,
    duration_millis,
    format_time,
    parse_bound,
    time_literal,
)
from scorepath.operators.frequent import find_heavy_hitters
from scorepath.operators.ranking import top_k, top_k_per_group
from scorepath.plans.evaluation import evaluate_once, with_columns_once

STATION_COLUMN_BY_DIRECTION = {"incoming": "dst", "outgoing": "src"}


def count_trips_per_station(edges: DataFrame, direction: str) -> DataFrame:
    """Count the ``incoming`` or ``outgoing`` ``trips`` of each ``station_id`` that has any, including self-loops."""
    return edges.groupBy(
        col(STATION_COLUMN_BY_DIRECTION[direction]).alias("station_id")
    ).agg(count("*").alias("trips"))


def find_busiest_stations(
    edges: DataFrame, direction: str, k: int | None = 10
) -> DataFrame:
    """Return the ``k`` stations with the most trips in one direction, breaking ties by ascending id."""
    ranked = top_k(
        count_trips_per_station(edges, direction), [desc("trips"), "station_id"], k
    )
    return ranked.select("position", "station_id", "trips")


def find_busiest_per_direction(
    edges: DataFrame, k: int = 10, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` busiest stations per group and direction, in a single scan."""
    endpoint_structs = [
        struct(lit(direction).alias("direction"), col(station_col).alias("station_id"))
        for direction, station_col in STATION_COLUMN_BY_DIRECTION.items()
    ]
    endpoints = edges.select(*group_cols, inline(array(*endpoint_structs)))
    counts = endpoints.groupBy(*group_cols, "direction", "station_id").agg(
        count("*").alias("trips")
    )
    ranked = top_k_per_group(
        counts, [*group_cols, "direction"], [desc("trips"), "station_id"], k
    )
    return ranked.select(*group_cols, "direction", "position", "station_id", "trips")


def find_busiest_per_day(edges: DataFrame, k: int = 10) -> DataFrame:
    """Apply :func:`find_busiest_per_direction` per ``day`` to trips that start on it and end by the next midnight."""
    edges_with_day = evaluate_once(edges, "started_at", "ended_at").withColumn(
        "day", col("started_at").cast("date")
    )
    same_day_edges = edges_with_day.filter(
        col("ended_at") <= date_add("day", 1).cast("timestamp_ntz")
    )
    return find_busiest_per_direction(same_day_edges, k, ["day"])


def degrees(edges: DataFrame) -> DataFrame:
    """Return the in-degree, out-degree, net inflow and neighbour count (excluding itself) of every id on an edge."""

    def build_endpoint(id_col: str, other_col: str, arrivals: int) -> Column:
        return struct(
            col(id_col).alias("id"),
            col(other_col).alias("other"),
            lit(arrivals).alias("arrivals"),
        )

    endpoints = edges.select(
        inline(array(build_endpoint("src", "dst", 0), build_endpoint("dst", "src", 1)))
    )
    pair_counts = endpoints.groupBy("id", "other").agg(
        F.sum("arrivals").alias("arrivals"), count("*").alias("trips")
    )
    departures = col("trips") - col("arrivals")
    return pair_counts.groupBy("id").agg(
        F.sum("arrivals").alias("in_degree"),
        F.sum(departures).alias("out_degree"),
        F.sum(col("arrivals") - departures).alias("net_inflow"),
        count_if(col("other") != col("id")).alias("neighbours"),
    )


def compute_route_weights(edges: DataFrame) -> DataFrame:
    """Aggregate to one edge per ordered pair of stations, with the trip count as its ``weight``."""
    return edges.groupBy("src", "dst").agg(count("*").alias("weight"))


def find_busiest_routes(edges: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all trips."""
    return find_heavy_hitters(edges, ["src", "dst"], min_share).toDF(
        "src", "dst", "trips", "total_trips"
    )


def build_hourly_snapshots(edges: DataFrame, start: str, end: str) -> DataFrame:
    """Count the active ``trips`` and their distinct ``origins`` at every hour from ``start`` to ``end``.

    Each trip emits +1 at the first snapshot where it is active and -1 at the first where it no longer is, so a
    multi-day trip costs no more than a short one. After aggregation, each origin has at most one row per snapshot.
    """
    start_time = parse_bound(start)
    end_time = parse_bound(end)
    num_snapshots = max(
        0, int((end_time - start_time).total_seconds()) // SECONDS_PER_HOUR + 1
    )

    def ceil_to_snapshot(time_col: str) -> Column:
        return ceil(
            duration_millis(time_literal(start_time), col(time_col))
            / (SECONDS_PER_HOUR * 1000)
        )

    intervals = with_columns_once(
        edges,
        {
            "appears": ceil_to_snapshot("started_at"),
            "vanishes": ceil_to_snapshot("ended_at"),
        },
    )
    start_index = greatest("appears", lit(0))
    end_index = least("vanishes", lit(num_snapshots))
    events = [
        struct(start_index.alias("hour"), lit(1).alias("change")),
        struct(end_index.alias("hour"), lit(-1).alias("change")),
    ]
    deltas = (
        intervals.dropna(subset=["appears", "vanishes"])
        .filter(start_index < end_index)
        .select("src", inline(array(*events)))
        .groupBy("src", "hour")
        .agg(F.sum("change").alias("trips"))
    )
    window = Window.partitionBy("src").orderBy("hour")
    active_counts = deltas.withColumns(
        {"open": F.sum("trips").over(window), "until": lead("hour").over(window)}
    )
    hourly_counts = (
        active_counts.filter(col("open") > 0)
        .select("open", explode(sequence("hour", col("until") - 1)).alias("hour"))
        .groupBy("hour")
        .agg(F.sum("open").alias("trips"), count("*").alias("origins"))
    )
    all_hours = (
        edges.sparkSession.range(num_snapshots)
        .toDF("hour")
        .join(hourly_counts, "hour", "left")
        .fillna(0)
    )
    snapshot_time = time_literal(start_time) + col("hour").cast("interval hour")
    return all_hours.select(
        format_time(snapshot_time).alias("snapshot_at"), "trips", "origins"
    )


def compute_daily_shortfalls(edges: DataFrame) -> DataFrame:
    """Compute the ``lowest_balance`` (arrivals minus departures) and ``bikes_needed`` per station and ``day``.

    The balance starts each day at 0, and events in the same second are applied together. The running sum is over
    per-second aggregates rather than trips, which bounds the window partition size even for the busiest station.
    """

    def build_event(id_col: str, time_col: str, is_departure: bool) -> Column:
        return struct(
            col(id_col).alias("station_id"),
            col(time_col).alias("time"),
            lit(is_departure).alias("departs"),
        )

    events = edges.select(
        inline(
            array(
                build_event("src", "started_at", True),
                build_event("dst", "ended_at", False),
            )
        )
    ).dropna()
    counts_per_second = events.groupBy(
        "station_id", col("time").cast("date").alias("day"), "time"
    ).agg(
        count_if("departs").alias("departures"),
        count_if(~col("departs")).alias("arrivals"),
    )
    window = (
        Window.partitionBy("station_id", "day")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    balances = counts_per_second.withColumn(
        "balance", F.sum(col("arrivals") - col("departures")).over(window)
    )
    daily_totals = balances.groupBy("station_id", "day").agg(
        *(F.sum(name).alias(name) for name in ("departures", "arrivals")),
        least(F.min("balance"), lit(0)).alias("lowest_balance"),
    )
    return daily_totals.withColumn("bikes_needed", -col("lowest_balance"))
