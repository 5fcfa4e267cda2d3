"""Streaming jobs that build the station graph and hourly traffic counts from raw trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    substring_index,
)

from scorepath.functions.times import format_time, hour_start
from scorepath.plans.lineage import cached, materialize
from scorepath.sources.versioned import AppendTable, KeyedTable
from scorepath.streaming.job import StreamJob, add_stored_counts
from scorepath.trips.model import (
    EDGE_SCHEMA,
    VERTEX_SCHEMA,
    build_trip_edges,
    has_both_stations,
    build_station_vertices,
)

_VERTEX_TABLE_SCHEMA = f"{VERTEX_SCHEMA}, sightings bigint"
_TRAFFIC_SCHEMA = (
    "station_id string, hour_start string, departures bigint, arrivals bigint"
)
_EDGE_TABLE_SCHEMA = f"{EDGE_SCHEMA}, start_day date"


def build_station_table_job(trips: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that upserts new stations and updated station attributes into the ``vertices`` table."""
    vertices_table = KeyedTable(
        trips.sparkSession, f"{output_dir}/vertices", _VERTEX_TABLE_SCHEMA, ["id"]
    )
    return StreamJob.of_aggregate(
        build_station_vertices(trips), output_dir, vertices_table
    )


def build_hourly_traffic_job(trips: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that upserts hourly departure and arrival counts per station into the ``traffic`` table.

    A null timestamp drops only that departure or arrival, not the whole trip.
    """
    day_col = substring_index("hour_start", " ", 1)
    traffic_table = KeyedTable(
        trips.sparkSession,
        f"{output_dir}/traffic",
        _TRAFFIC_SCHEMA,
        ["hour_start", "station_id"],
        day_col,
    )

    def build_event(station_col: str, time_col: str, is_departure: bool) -> Column:
        hour = hour_start(col(time_col)).alias("hour")
        return struct(
            col(station_col).alias("station_id"),
            hour,
            lit(is_departure).alias("departs"),
        )

    def write_batch(events: DataFrame, batch_id: int) -> None:
        counts = events.groupBy("station_id", "hour").agg(
            count_if("departs").alias("departures"),
            count_if(~col("departs")).alias("arrivals"),
        )
        counts = counts.withColumn("hour_start", format_time(col("hour"))).drop("hour")
        traffic_table.upsert(add_stored_counts(traffic_table, counts), batch_id)

    trip_events = array(
        build_event("src", "started_at", is_departure=True),
        build_event("dst", "ended_at", is_departure=False),
    )
    return StreamJob(
        build_trip_edges(trips).select(inline(trip_events)).dropna(subset=["hour"]),
        output_dir,
        write_batch,
        traffic_table.read,
    )


def build_edge_table_job(trips: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that inserts deduplicated trips into ``edges`` and appends those missing a station to ``rejected``.

    Edges are partitioned by ``start_day``. Duplicates are identical and so share a partition, which lets each batch
    deduplicate against only its own partitions. Files left by an interrupted write are never visible to readers.
    """
    spark = trips.sparkSession
    edges_table = KeyedTable(
        spark,
        f"{output_dir}/edges",
        _EDGE_TABLE_SCHEMA,
        ["id"],
        col("start_day"),
        insert_only=True,
    )
    rejected_table = AppendTable(spark, f"{output_dir}/rejected", trips.schema.toDDL())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            rejected_table.append(batch.filter(~has_both_stations()), batch_id)
            new_edges = (
                build_trip_edges(batch)
                .distinct()
                .withColumn("start_day", col("started_at").cast("date"))
            )
            if edges_table.has_version(0):
                new_edges = materialize(new_edges)
                new_edges = new_edges.join(
                    edges_table.rows_for(new_edges), "id", "left_anti"
                )
            edges_table.upsert(new_edges, batch_id)

    return StreamJob(trips, output_dir, write_batch, edges_table.read)
