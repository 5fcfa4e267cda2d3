"""Tests that queries sharing a graph compute its station vertices only once."""

import csv

import pytest

from scorepath.sources import schemas
from scorepath.trips.questions import QUESTIONS, answer_question, load_graph
from tests.odd_rows import make_trip
from tests.scaling.usage import measured
from tests.support import assert_same_rows, collect_rows

# Synthetic test data: duplicate rides with missing IDs and names, a malformed timestamp and a malformed coordinate.
TRIPS = 100 * [
    make_trip(
        "t1",
        "A",
        "B",
        "2024-01-05 08:00:00",
        "2024-01-05 08:10:00",
        start_lat="0",
        start_lng="0",
    ),
    make_trip(
        "t2", "B", "A", "2024-01-06 08:00:00", "never", start_lat="0", start_lng="1"
    ),
    make_trip(
        "t3",
        "A",
        "X",
        "2024-01-07 08:00:00",
        "2024-01-07 07:59:00",
        end_station_name=None,
    ),
    make_trip("t4", "C", None, None, None, start_lat="north"),
]


@pytest.fixture
def trip_file(tmp_path):
    with open(tmp_path / "trips.csv", "w", newline="") as file:
        csv.writer(file).writerows([schemas.TRIPS_SCHEMA.names, *TRIPS])
    return f"{tmp_path}/trips.csv"


def test_precomputed_stations_are_not_recomputed_or_rematerialized(
    spark, trip_file, stored_plans, tmp_path
):
    graph = load_graph(spark, trip_file).with_computed_vertices()
    graph.store(f"{tmp_path}/graph")
    stored_plans.clear()
    for source in (f"{tmp_path}/graph", graph):
        with measured(spark) as usage:
            assert (
                answer_question(spark, source, "nearest_distance", "A", "05-01-2024")
                .first()
                .station_id
                == "B"
            )
        assert not stored_plans
        assert usage.scanned_rows < len(TRIPS)


def test_preloaded_graph_returns_same_results_as_source_path(spark, trip_file):
    graph = load_graph(spark, trip_file).with_computed_vertices()
    for query_name in QUESTIONS:
        query_args = query_name, "A", "05-01-2024", "25-01-2024"
        expected = collect_rows(answer_question(spark, trip_file, *query_args))
        assert expected
        assert_same_rows(answer_question(spark, graph, *query_args), expected)
