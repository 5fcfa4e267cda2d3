"""Tests that a user's rating history is not reshuffled for each genre's candidate list."""

from scorepath.learning.ratings import recommend_movies
from tests.scaling.usage import measured


def test_ratings_of_multi_genre_movies_are_shuffled_only_a_few_times(
    spark, without_broadcasts
):
    num_users, num_ratings = 2000, 40_000
    genres = "concat_ws('|', id % 3, 3 + id % 5, 8 + id % 7, 15 + id % 11) genres"
    movies = spark.range(3000).selectExpr("id movie_id", genres)
    ratings = spark.range(num_ratings).selectExpr(
        f"id % {num_users} user_id", "pmod(xxhash64(id), 3000) movie_id", "5 rating"
    )
    with measured(spark) as usage:
        assert recommend_movies(ratings, movies).count() == 10 * num_users
    assert usage.shuffled_rows < 10 * num_ratings
