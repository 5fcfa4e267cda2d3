"""Entry points that run the streaming jobs on the tables in a data directory.

Each call processes the available files and returns the current result. Calling it again with the same
``output_dir`` resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from scorepath.plans.lineage import new_scratch_path
from scorepath.sources.tables import read_table, stream_table
from scorepath.streaming import matches, ratings, reviews, trips
from scorepath.trips.model import epoch_ms_columns


def stream_movie_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the rating count, mean and Bayesian average for each rated movie."""
    return ratings.build_movie_scores_job(
        *_read_rating_inputs(spark, data_dir), _folder(spark, output_dir)
    ).catch_up()


def stream_trending_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top ten movies by rating count for each week."""
    return ratings.build_weekly_charts_job(
        *_read_rating_inputs(spark, data_dir), _folder(spark, output_dir)
    ).catch_up()


def stream_trip_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return deduplicated edges for trips that have both a start and an end station."""
    edges = trips.build_edge_table_job(
        stream_table(spark, data_dir, "trips"), _folder(spark, output_dir)
    ).catch_up()
    return edges.select("id", "src", "dst", *epoch_ms_columns(), "start_day")


def stream_station_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return hourly departure and arrival counts for each station."""
    return trips.build_hourly_traffic_job(
        stream_table(spark, data_dir, "trips"), _folder(spark, output_dir)
    ).catch_up()


def stream_station_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one vertex per station, with its observation count."""
    return trips.build_station_table_job(
        stream_table(spark, data_dir, "trips"), _folder(spark, output_dir)
    ).catch_up()


def stream_player_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the game count, mean kills and total score for each player."""
    return matches.build_player_scores_job(
        stream_table(spark, data_dir, "match_stats"), _folder(spark, output_dir)
    ).catch_up()


def stream_player_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each named player's play sessions, using a 30-minute session gap."""
    return matches.build_play_sessions_job(
        stream_table(spark, data_dir, "match_stats"), _folder(spark, output_dir)
    ).catch_up()


def stream_review_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return review and recommendation counts for each game."""
    return reviews.build_review_tables_job(
        stream_table(spark, data_dir, "review_lines"), _folder(spark, output_dir)
    ).catch_up()


def _read_rating_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    movies, users = (
        read_table(spark, data_dir, name) for name in ("movies", "movie_users")
    )
    return stream_table(spark, data_dir, "ratings"), movies, users


def _folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "stream")
