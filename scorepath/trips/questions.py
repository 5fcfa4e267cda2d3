"""Run any of the four graph queries individually against raw CSV files or a stored graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scorepath.sources import filesystem
from scorepath.sources.delimited import read_csv
from scorepath.trips.durations import find_quickest_destination
from scorepath.trips.geography import find_nearest_station
from scorepath.trips.model import TripGraph
from scorepath.trips.traffic import find_busiest_stations

QUESTIONS = ("top_incoming", "top_outgoing", "nearest_distance", "nearest_time")


def load_graph(spark: SparkSession, path: str, *, multiline: bool = False) -> TripGraph:
    """Read the graph stored at ``path`` or, if there is none, build it from the CSV files (with headers) there."""
    if filesystem.exists(spark, f"{path}/vertices"):
        return TripGraph.read(spark, path)
    return TripGraph.from_trips(read_csv(spark, path, multiline=multiline))


def answer_question(
    spark: SparkSession,
    source: str | TripGraph,
    question: str,
    station_id: str | None = None,
    start: str | None = None,
    end: str | None = None,
    *,
    k: int = 10,
    multiline: bool = False,
) -> DataFrame:
    """Return ``position``, ``station_id`` and ``value`` for one query over the trips between ``start`` and ``end``.

    * ``top_incoming``, ``top_outgoing``: the ``k`` busiest stations and their trip counts.
    * ``nearest_distance``: the station closest to ``station_id`` and its distance in kilometres.
    * ``nearest_time``: the destination of the shortest trip from ``station_id`` and its duration in milliseconds.

    ``source`` is a directory path or a graph from :func:`load_graph`. Pass a graph to reuse it, along with any
    materialized vertices, across calls.
    """
    if question not in QUESTIONS:
        raise ValueError(
            f"The question {question!r} is none of {', '.join(QUESTIONS)}."
        )
    if question.startswith("nearest") and station_id is None:
        raise ValueError(f"The question {question} needs a station id.")
    full_graph = (
        source
        if isinstance(source, TripGraph)
        else load_graph(spark, source, multiline=multiline)
    )
    graph = full_graph.between(start, end)
    rank = lit(1)
    if question == "nearest_distance":
        result = find_nearest_station(
            graph.with_computed_vertices().vertices, station_id
        ).select(rank, "id", "distance_km")
    elif question == "nearest_time":
        result = find_quickest_destination(graph.edges, station_id).select(
            rank, "nearest_id", "duration_ms"
        )
    else:
        result = find_busiest_stations(graph.edges, question.removeprefix("top_"), k)
    return result.toDF("position", "station_id", "value").withColumn(
        "value", col("value").cast("double")
    )
