"""Predefined rating queries over the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, to_json

from scorepath.functions.lists import list_length
from scorepath.functions.times import format_time, from_epoch_seconds
from scorepath.plans.lineage import new_scratch_path
from scorepath.ratings import (
    audiences,
    catalogue,
    questions,
    rankings,
    recommendations,
    requests,
)
from scorepath.ratings.audit import audit_join
from scorepath.ratings.files import MOVIES_FILE, RATINGS_FILE
from scorepath.ratings.merging import MovieDimension, CurrentRatings
from scorepath.ratings.model import RatingTables, genre_list, has_genre
from scorepath.sources.tables import read_table

DEFAULT_GENRE = "Comedy"
DEFAULT_USER_ID = 1
DEFAULT_TITLE = "Velmora Lantern, The (1987)"
EXAMPLE_GENRE_REQUESTS = (" Comedy ", "Comedie")
EXAMPLE_USER_REQUESTS = ("1", " 2 ", "-5", "abc")

_RATER_COLUMNS = ["user_id", "age", "gender", "occupation", "rating"]


def rating_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rating with a matching movie and user, denormalized with the attributes of both."""
    tables = RatingTables.read(spark, data_dir)
    movies = tables.movies.withColumn("genre_count", list_length(genre_list()))
    facts = RatingTables(movies, tables.users.drop("zip_code"), tables.ratings).facts()
    return facts.select("movie_id", "title", "genres", "genre_count", *_RATER_COLUMNS)


def ratings_of_user(
    spark: SparkSession, data_dir: str, user_id: int = DEFAULT_USER_ID
) -> DataFrame:
    """Return a user's rating history with formatted timestamps and their mean rating."""
    tables = RatingTables.read(spark, data_dir).of_users(user_id)
    return tables.facts().select(
        "movie_id",
        "title",
        "rating",
        format_time(from_epoch_seconds(col("rated_at"))).alias("rated_time"),
        recommendations.compute_user_mean(tables, user_id)
        .scalar()
        .alias("mean_rating"),
    )


def ratings_of_title(
    spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE
) -> DataFrame:
    """Return ratings and user attributes for movies that exactly match ``title``."""
    facts = (
        RatingTables.read(spark, data_dir).where_movie(col("title") == title).facts()
    )
    return facts.select("movie_id", "title", "genres", *_RATER_COLUMNS)


def ratings_of_genre(
    spark: SparkSession, data_dir: str, genre: str = DEFAULT_GENRE
) -> DataFrame:
    """Return ratings and user attributes for movies in ``genre``."""
    facts = RatingTables.read(spark, data_dir).where_movie(has_genre(genre)).facts()
    return facts.select("movie_id", "title", "genres", *_RATER_COLUMNS)


def ratings_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each rating into one row per genre listed for its movie."""
    facts = RatingTables.read(spark, data_dir).facts_with_genres()
    return facts.select(
        "movie_id", "user_id", "rating", explode("genre_list").alias("genre")
    )


def rating_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rating with its epoch seconds formatted as a UTC timestamp."""
    rated_time = format_time(from_epoch_seconds(col("rated_at")))
    return read_table(spark, data_dir, "ratings").withColumn("rated_time", rated_time)


def movie_genre_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every movie with its genres as a JSON array."""
    return read_table(spark, data_dir, "movies").select(
        "movie_id",
        to_json(genre_list()).alias("genre_list"),
        list_length(genre_list()).alias("genre_count"),
    )


def distinct_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct genre combinations in the catalogue."""
    return catalogue.count_movies_by_genre_set(read_table(spark, data_dir, "movies"))


def available_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genres that are valid in a request."""
    return catalogue.count_movies_by_genre(read_table(spark, data_dir, "movies"))


def genre_exists(
    spark: SparkSession, data_dir: str, genre: str = DEFAULT_GENRE
) -> DataFrame:
    """Check whether any movie lists ``genre``."""
    return catalogue.check_genre_exists(read_table(spark, data_dir, "movies"), genre)


def user_exists(
    spark: SparkSession, data_dir: str, user_id: int = DEFAULT_USER_ID
) -> DataFrame:
    """Check whether ``user_id`` exists in the users table."""
    return catalogue.check_user_exists(
        read_table(spark, data_dir, "movie_users"), user_id
    )


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, mean and Bayesian average of every rated movie."""
    return _scores(spark, data_dir).select(*rankings.SCORE_COLUMNS)


def movie_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shrinkage of each rated movie's mean towards the prior."""
    shrinkage = (col("bayesian_avg") - col("avg_rating")).alias("pull")
    return _scores(spark, data_dir).select(
        "movie_id", "num_reviews", "avg_rating", "bayesian_avg", shrinkage
    )


def top_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top and bottom ``k`` movies by Bayesian average."""
    return rankings.top_and_bottom_k(_scores(spark, data_dir), k)


def bottom_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the bottom ``k`` movies by Bayesian average."""
    return rankings.worst_movies(_scores(spark, data_dir), k)


def top_movies_by_genre(
    spark: SparkSession, data_dir: str, genre: str = DEFAULT_GENRE, k: int = 10
) -> DataFrame:
    """Return the top ``k`` movies in ``genre`` by Bayesian average."""
    return questions.answer(
        RatingTables.read(spark, data_dir), "best_in_genre", genre=genre, k=k
    )


def bottom_movies_by_genre(
    spark: SparkSession, data_dir: str, genre: str = DEFAULT_GENRE, k: int = 10
) -> DataFrame:
    """Return the bottom ``k`` movies in ``genre`` by Bayesian average."""
    return questions.answer(
        RatingTables.read(spark, data_dir), "worst_in_genre", genre=genre, k=k
    )


def top_movies_by_mean(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` movies by unsmoothed mean. A movie with a single high rating can rank first."""
    return rankings.best_movies(_scores(spark, data_dir), k, by="avg_rating").drop(
        "bayesian_avg"
    )


def genre_leaderboards(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top and bottom ``k`` movies per genre."""
    return rankings.top_and_bottom_k(
        rankings.explode_by_genre(_scores(spark, data_dir)), k, ["genre"]
    )


def movie_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's change in rank due to Bayesian smoothing."""
    return rankings.compute_rank_shift(_scores(spark, data_dir))


def top_genres(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` genres by mean rating."""
    return rankings.best_genres(RatingTables.read(spark, data_dir).movie_totals(), k)


def genre_mean_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all genres by mean rating."""
    return rankings.best_genres(
        RatingTables.read(spark, data_dir).movie_totals(), k=None
    )


def genre_ranking_request(
    spark: SparkSession,
    data_dir: str,
    raw_inputs: Sequence[str] = EXAMPLE_GENRE_REQUESTS,
) -> DataFrame:
    """Validate raw genre inputs and rank the movies in each genre that exists."""
    return requests.handle_genre_requests(
        RatingTables.read(spark, data_dir), raw_inputs
    )


def genre_taste_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each genre's ratings by gender, age band and occupation."""
    return audiences.summarize_genres_by_demographic(RatingTables.read(spark, data_dir))


def monthly_genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly rating count and mean per genre."""
    return audiences.compute_monthly_trend(RatingTables.read(spark, data_dir))


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each genre."""
    return audiences.estimate_genre_audience(RatingTables.read(spark, data_dir))


def user_mean_rating(
    spark: SparkSession, data_dir: str, user_id: int = DEFAULT_USER_ID
) -> DataFrame:
    """Compute a user's mean rating, which is their recommendation threshold."""
    return recommendations.compute_user_mean(
        RatingTables.read(spark, data_dir), user_id
    )


def recommend_for_user(
    spark: SparkSession, data_dir: str, user_id: int = DEFAULT_USER_ID
) -> DataFrame:
    """Return one movie row for each rating, by any user, at or above this user's mean."""
    return recommendations.facts_above_user_mean(
        RatingTables.read(spark, data_dir), user_id
    )


def first_recommendations(
    spark: SparkSession, data_dir: str, user_id: int = DEFAULT_USER_ID, k: int = 10
) -> DataFrame:
    """Return the first ``k`` distinct movies from :func:`recommend_for_user`, ordered by id."""
    return questions.answer(
        RatingTables.read(spark, data_dir), "recommended", user_id=user_id, k=k
    )


def recommendation_request(
    spark: SparkSession,
    data_dir: str,
    raw_inputs: Sequence[str] = EXAMPLE_USER_REQUESTS,
) -> DataFrame:
    """Validate raw user id inputs and recommend movies to the users that exist."""
    return requests.handle_recommendation_requests(
        RatingTables.read(spark, data_dir), raw_inputs
    )


def threshold_recommendations_all_users(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return each user's candidate counts and first ``k`` movie ids under the threshold rule."""
    return recommendations.summarize_threshold_recommendations(
        RatingTables.read(spark, data_dir), k
    )


def genre_affinity_recommendations(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Recommend the top ``k`` movies each user has not rated in their favourite genre."""
    return recommendations.recommend_from_favourite_genre(
        RatingTables.read(spark, data_dir), k
    )


def similar_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours by audience overlap."""
    return recommendations.find_similar_by_audience(
        RatingTables.read(spark, data_dir), k
    )


def rating_join_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the ratings the join drops and the suspect ones it retains, and write out the dropped rows."""
    return audit_join(
        RatingTables.read(spark, data_dir),
        output_dir or new_scratch_path(spark, "dropped-ratings"),
    )


def ratings_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize a table with the latest rating per user and movie, then upsert the incoming rating lines."""
    table = CurrentRatings(
        spark, output_dir or new_scratch_path(spark, "current-ratings")
    )
    table.initialize(read_table(spark, data_dir, "ratings"))
    return table.merge(_read_incoming_lines(spark, data_dir, RATINGS_FILE))


def movie_catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the movie dimension from the catalogue, then upsert the incoming movie lines."""
    table = MovieDimension(spark, output_dir or new_scratch_path(spark, "catalogue"))
    table.initialize(read_table(spark, data_dir, "movies"))
    return table.merge(_read_incoming_lines(spark, data_dir, MOVIES_FILE))


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.with_scores(RatingTables.read(spark, data_dir).movie_totals())


def _read_incoming_lines(
    spark: SparkSession, data_dir: str, file_name: str
) -> DataFrame:
    return read_table(spark, data_dir, "rating_file_lines").filter(
        col("file_name") == file_name
    )
