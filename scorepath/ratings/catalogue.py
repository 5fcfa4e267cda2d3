"""Queries on the movie catalogue and the users table that do not read ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, count, explode

from scorepath.functions.lists import list_length
from scorepath.ratings.model import genre_list, has_genre


def count_movies_by_genre_set(movies: DataFrame) -> DataFrame:
    """Count ``movies`` per raw ``genres`` value, and include the number of genres in that value."""
    movie_counts = movies.groupBy("genres").agg(count("*").alias("movies"))
    return movie_counts.select(
        "genres", list_length(genre_list()).alias("genre_count"), "movies"
    )


def count_movies_by_genre(movies: DataFrame) -> DataFrame:
    """Count ``movies`` per ``genre``, ignoring duplicate genres within a movie."""
    movie_genres = movies.select(explode(array_distinct(genre_list())).alias("genre"))
    return movie_genres.groupBy("genre").agg(count("*").alias("movies"))


def check_genre_exists(movies: DataFrame, genre: str) -> DataFrame:
    """Return one row whose ``found`` column is true if any movie, rated or not, has ``genre``."""
    return _check_non_empty(movies.filter(has_genre(genre)))


def check_user_exists(users: DataFrame, user_id: int) -> DataFrame:
    """Return one row whose ``found`` column is true if the user exists, with or without ratings."""
    return _check_non_empty(users.filter(col("user_id") == user_id))


def _check_non_empty(df: DataFrame) -> DataFrame:
    return df.limit(1).agg((count("*") > 0).alias("found"))
