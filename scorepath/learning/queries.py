"""Queries that train models on the tables in a data directory and score the held-out rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from scorepath.learning import matches, ratings, reviews, trips
from scorepath.matches.model import typed
from scorepath.plans.lineage import materialize
from scorepath.ratings.model import RatingTables
from scorepath.reviews.records import parse_reviews
from scorepath.sources.tables import read_table

DEFAULT_RATING_CUTOFF = 1_625_097_600  # 2021-07-01 00:00 UTC
DEFAULT_CUTOFF = "25-12-2021"


def rating_prediction(
    spark: SparkSession, data_dir: str, train_before: int = DEFAULT_RATING_CUTOFF
) -> DataFrame:
    """Return the actual and predicted rating for each user-movie pair rated at or after the cutoff."""
    tables = RatingTables.read(spark, data_dir)
    train_df, test_df = ratings.split_by_time(tables, train_before)
    pairs_df = materialize(
        test_df.groupBy("user_id", "movie_id").agg(avg("rating").alias("actual"))
    )
    return ratings.TasteModel.fit(train_df, tables.movies).predict(pairs_df)


def learned_recommendations(
    spark: SparkSession,
    data_dir: str,
    train_before: int = DEFAULT_RATING_CUTOFF,
    k: int = 10,
) -> DataFrame:
    """Recommend the top ``k`` unseen movies for each user with ratings before the cutoff."""
    tables = RatingTables.read(spark, data_dir)
    train_df, _ = ratings.split_by_time(tables, train_before)
    return ratings.recommend_movies(train_df, tables.movies, k)


def review_verdict_classifier(
    spark: SparkSession, data_dir: str, hold_out_every: int = 5
) -> DataFrame:
    """Predict the probability that each review recommends its game. By default, every fifth line is held out."""
    lines_df = read_table(spark, data_dir, "review_lines")
    return reviews.classify_verdicts(
        parse_reviews(lines_df), held_out=col("line_id") % hold_out_every == 0
    )


def trip_duration_model(
    spark: SparkSession, data_dir: str, train_before: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the actual and predicted duration of each ride starting at or after the cutoff."""
    return trips.predict_durations(read_table(spark, data_dir, "trips"), train_before)


def placement_model(
    spark: SparkSession, data_dir: str, train_before: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the actual and predicted placement for each match row after the cutoff."""
    return matches.predict_placements(
        typed(read_table(spark, data_dir, "match_stats")), train_before
    )


def player_style_clusters(
    spark: SparkSession, data_dir: str, styles: int = 4
) -> DataFrame:
    """Cluster regular players by playing style."""
    return matches.cluster_playing_styles(
        typed(read_table(spark, data_dir, "match_stats")), styles
    )
