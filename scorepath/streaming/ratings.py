"""Streaming jobs that compute movie scores and weekly charts from ratings. Movies and users are static tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from scorepath.functions.times import date_from_epoch_seconds, week_start
from scorepath.operators.ranking import top_k_per_group
from scorepath.plans.tasks import limit_task_size
from scorepath.ratings.model import (
    RatingTables,
    rating_aggregates,
    mean_from_aggregates,
)
from scorepath.ratings.rankings import SCORE_COLUMNS, with_scores
from scorepath.sources.versioned import KeyedTable
from scorepath.streaming.job import StreamJob, add_stored_counts, sized_for

_RATING_TOTALS_SCHEMA = "facts bigint, rated bigint, rating_sum bigint"
_SCORES_SCHEMA = f"movie_id bigint, title string, num_reviews bigint, avg_rating double, bayesian_avg double, {_RATING_TOTALS_SCHEMA}"
_WEEKLY_TOTALS_SCHEMA = f"week_start date, movie_id bigint, {_RATING_TOTALS_SCHEMA}"
_CHARTS_SCHEMA = "week_start date, position int, movie_id bigint, num_ratings bigint, avg_rating double"


def build_movie_scores_job(
    ratings: DataFrame, movies: DataFrame, users: DataFrame, output_dir: str
) -> StreamJob:
    """Build a job that upserts each rated movie's rating count, mean and Bayesian average into the ``scores`` table."""
    scores_table = KeyedTable(
        ratings.sparkSession, f"{output_dir}/scores", _SCORES_SCHEMA, ["movie_id"]
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with sized_for(batch, scores_table) as (target_table,):
            batch_totals = (
                RatingTables(movies, users, batch)
                .ratings_of_known_users()
                .groupBy("movie_id")
                .agg(*rating_aggregates())
            )
            running_totals = add_stored_counts(target_table, batch_totals).join(
                movies.select("movie_id", "title"), "movie_id"
            )
            target_table.upsert(with_scores(running_totals), batch_id)

    return StreamJob(
        ratings.drop("rated_at"),
        output_dir,
        write_batch,
        lambda: scores_table.read().select(*SCORE_COLUMNS),
    )


def build_weekly_charts_job(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    output_dir: str,
    k: int = 10,
) -> StreamJob:
    """Build a job that upserts each week's ``k`` most rated movies into ``charts``. Late ratings update their week."""
    spark = ratings.sparkSession
    week_col = col("week_start")
    weekly_table = KeyedTable(
        spark,
        f"{output_dir}/weekly",
        _WEEKLY_TOTALS_SCHEMA,
        ["week_start", "movie_id"],
        week_col,
    )
    charts_table = KeyedTable(
        spark,
        f"{output_dir}/charts",
        _CHARTS_SCHEMA,
        ["week_start", "position"],
        week_col,
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with sized_for(batch, weekly_table) as (target_table,):
            known_user_ratings = RatingTables(
                movies, users, batch
            ).ratings_of_known_users()
            batch_totals = (
                known_user_ratings.groupBy(*target_table.keys)
                .agg(*rating_aggregates())
                .join(movies, "movie_id", "left_semi")
            )
            running_totals = add_stored_counts(target_table, batch_totals)
            with limit_task_size(running_totals):
                target_table.upsert(running_totals, batch_id)

        weekly_totals = target_table.read(target_table.parts(written_by=batch_id))
        top_movies = top_k_per_group(
            weekly_totals, ["week_start"], [desc("facts"), "movie_id"], k
        )
        metric_columns = col("facts").alias(
            "num_ratings"
        ), mean_from_aggregates().alias("avg_rating")
        with limit_task_size(weekly_totals):
            charts_table.upsert(
                top_movies.select(*charts_table.keys, "movie_id", *metric_columns),
                batch_id,
            )

    ratings_with_week = ratings.withColumn(
        "week_start", week_start(date_from_epoch_seconds(col("rated_at")))
    )
    return StreamJob(
        ratings_with_week.dropna(subset=["week_start"]).drop("rated_at"),
        output_dir,
        write_batch,
        charts_table.read,
    )
