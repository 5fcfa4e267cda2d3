"""Tests for the trip jobs, using a graph small enough to verify by hand."""

import csv
from bisect import bisect_left, bisect_right

import pytest

from scorepath.plans.settings import scoped_settings
from scorepath.sources import schemas
from scorepath.trips import queries
from scorepath.trips.jobs import (
    build_graph_from_csv,
    export_station_map,
    build_graph_report,
)
from scorepath.trips.model import TripGraph
from scorepath.trips.questions import answer_question
from scorepath.trips.sql import GRAPH_CTES
from scorepath.trips.traffic import build_hourly_snapshots
from tests.odd_rows import make_trip
from tests.support import assert_same_rows, get_physical_plan, fetch_sql_rows

STATION_COORDINATES = {"A": ("0", "0"), "B": ("0", "1"), "C": ("2", "0")}
START, END = "05-01-2024", "25-01-2024"


def make_trip_with_coordinates(ride_id, src, dst, started_at, ended_at, **overrides):
    latitude, longitude = STATION_COORDINATES[src]
    timestamps = f"2024-01-{started_at}", f"2024-01-{ended_at}"
    return make_trip(
        ride_id,
        src,
        dst,
        *timestamps,
        start_lat=latitude,
        start_lng=longitude,
        **overrides,
    )


TRIPS = [
    make_trip_with_coordinates("t1", "A", "B", "05 00:00:00", "05 00:10:00"),
    make_trip_with_coordinates("t2", "A", "C", "10 08:00:00", "10 08:05:00"),
    make_trip_with_coordinates("t3", "B", "A", "24 23:59:00", "25 00:00:00"),
    make_trip_with_coordinates("t4", "A", "A", "25 09:00:00", "25 09:00:10"),
    make_trip_with_coordinates(
        "t5", "C", "X", "04 23:59:00", "05 00:09:00", end_station_name=None
    ),
    make_trip_with_coordinates("t6", "A", None, "06 10:00:00", "06 10:00:01"),
]


@pytest.fixture(scope="module")
def graph(spark):
    return TripGraph.from_trips(
        spark.createDataFrame(TRIPS, schemas.TRIPS_SCHEMA)
    ).with_computed_vertices()


def test_graph_built_from_csv_round_trips(spark, graph, tmp_path):
    with open(tmp_path / "trips.csv", "w", newline="") as file:
        csv.writer(file).writerows([schemas.TRIPS_SCHEMA.names, *TRIPS])
    assert_same_rows(
        build_graph_from_csv(spark, f"{tmp_path}/trips.csv", f"{tmp_path}/graph"),
        [(6, 3, 5, 1, 1, 1, 0)],
    )
    stored_graph = TripGraph.read(spark, f"{tmp_path}/graph")
    assert_same_rows(
        stored_graph.vertices,
        [("A", "A", 0.0, 0.0), ("B", "B", 0.0, 1.0), ("C", "C", 2.0, 0.0)],
    )
    assert stored_graph.edges.columns == [
        "id",
        "rideable_type",
        "started_at",
        "ended_at",
        "src",
        "dst",
    ]
    assert_same_rows(stored_graph.edges, graph.edges.collect())


def test_time_slice_is_inclusive_idempotent_and_keeps_all_vertices(graph):
    sliced_twice = graph.between(START, END).between("2024-01-05 00:00:00", END)
    assert_same_rows(sliced_twice.edges.select("id"), [("t1",), ("t2",), ("t3",)])
    assert (sliced_twice.vertices, sliced_twice.edges.dtypes) == (
        graph.vertices,
        graph.edges.dtypes,
    )


def test_report_nearest_station_ignores_inbound_trips_and_self_loops(graph):
    expected = [
        ("slice", 1, None, 3.0),
        ("top_incoming", 1, "A", 2.0),
        ("top_outgoing", 1, "A", 3.0),
    ]
    expected += [
        ("nearest_distance", 1, "B", 111.19492664),
        ("nearest_time", 1, "C", 300_000.0),
    ]
    assert_same_rows(build_graph_report(graph, "A", START, END, k=1), expected)


def test_report_runs_on_time_slice_and_skips_unknown_station(graph):
    report_df = build_graph_report(
        graph.between(START, "11-01-2024"), "nowhere", START, END, k=1
    )
    assert_same_rows(
        report_df,
        [
            ("slice", 1, None, 2.0),
            ("top_incoming", 1, "B", 1.0),
            ("top_outgoing", 1, "A", 2.0),
        ],
    )


def test_station_map_merges_directions_and_is_written_per_scope(spark, graph, tmp_path):
    export_station_map(graph, START, END, str(tmp_path))
    slice_edges = [("A", "B", "t3"), ("A", "C", "t2")]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/slice"), slice_edges)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/all"),
        [*slice_edges, ("A", "A", "t4"), ("C", "unknown", "t5")],
    )


def test_snapshot_includes_trip_starting_at_snapshot_time(graph):
    snapshots_df = build_hourly_snapshots(
        graph.edges, "2024-01-04 23:00:00", "2024-01-05 01:30:00"
    )
    expected = [
        ("2024-01-04 23:00:00", 0, 0),
        ("2024-01-05 00:00:00", 2, 2),
        ("2024-01-05 01:00:00", 0, 0),
    ]
    assert_same_rows(snapshots_df, expected)


def test_approx_percentiles_are_observed_durations_within_rank_tolerance(
    spark, small_data
):
    durations_sql = f"""WITH {GRAPH_CTES}
        SELECT src, list_sort(list(duration_ms)) FROM edges WHERE duration_ms IS NOT NULL GROUP BY src"""
    durations = dict(fetch_sql_rows(small_data, durations_sql))
    actual = queries.approx_trip_duration_percentiles(spark, small_data).collect()
    assert {row.src: row.n for row in actual} == {
        src: len(values) for src, values in durations.items()
    }
    for src, n, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(durations[src], estimate) + 1,
                bisect_right(durations[src], estimate) + 1,
            )
            assert any(abs(rank - quantile * n) <= 0.01 * n + 1 for rank in ranks)


def test_vertices_scan_once_and_shuffle_per_aggregation_while_edges_avoid_shuffle(
    spark, odd_data
):
    vertices_plan = get_physical_plan(queries.station_vertices(spark, odd_data))
    assert (vertices_plan.count("FileScan"), vertices_plan.count("Exchange")) == (1, 2)
    assert "Exchange" not in get_physical_plan(queries.time_subgraph(spark, odd_data))
    degrees_plan = get_physical_plan(queries.station_degrees(spark, odd_data))
    assert "struct<start_station_id:string,end_station_id:string>" in degrees_plan


def test_answer_question_returns_same_results_for_csv_and_stored_graph(
    spark, graph, tmp_path
):
    with open(tmp_path / "trips.csv", "w", newline="") as file:
        csv.writer(file).writerows([schemas.TRIPS_SCHEMA.names, *TRIPS])
    graph.store(f"{tmp_path}/graph")
    for source in (f"{tmp_path}/trips.csv", f"{tmp_path}/graph"):
        assert_same_rows(
            answer_question(spark, source, "top_outgoing", k=1), [(1, "A", 3.0)]
        )
        assert_same_rows(
            answer_question(spark, source, "top_outgoing", None, START, END),
            [(1, "A", 2.0), (2, "B", 1.0)],
        )
        assert_same_rows(
            answer_question(spark, source, "nearest_time", "A", end="06-01-2024"),
            [(1, "B", 600_000.0)],
        )
        assert_same_rows(
            answer_question(spark, source, "nearest_distance", "A").drop("value"),
            [(1, "B")],
        )
    assert "PartitionFilters: [isnotnull(start_month" in get_physical_plan(
        answer_question(spark, source, "top_incoming", start=START)
    )
    with pytest.raises(ValueError, match="needs a station id"):
        answer_question(spark, source, "nearest_time")


def test_station_observations_are_aggregated_before_parsing_and_sorting(
    spark, odd_data
):
    first_stage = get_physical_plan(
        queries.station_vertices(spark, odd_data)
    ).rpartition("Exchange")[2]
    assert (
        "HashAggregate" in first_stage
        and "Sort" not in first_stage
        and "double" not in first_stage
    )


@pytest.mark.parametrize("job", [queries.trip_graph_report, queries.station_map_export])
def test_job_scans_trips_once_for_stations_and_once_for_edges(
    spark, odd_data, stored_plans, job
):
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        final_plan = get_physical_plan(job(spark, odd_data))
    assert "".join([*stored_plans, final_plan]).count("trips.parquet") == 2
