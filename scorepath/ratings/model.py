"""The three rating tables and the joins between them.

A *fact* is a rating with a matching movie and user. Facts are used as stored: duplicate ratings are counted
separately, and null or out-of-range ratings are not filtered out.
"""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, lit, try_divide, when

from scorepath.functions.lists import split_exact
from scorepath.operators.joins import HotKeyProfile, lookup_join
from scorepath.plans.lineage import with_known_size
from scorepath.sources.tables import read_table

GENRE_SEPARATOR = "|"


def genre_list() -> Column:
    """Split the ``genres`` string into an array without normalizing the values."""
    return split_exact(col("genres"), GENRE_SEPARATOR)


def has_genre(genre: str) -> Column:
    """Check whether an element of ``genres`` exactly matches ``genre``, including case and whitespace."""
    return array_contains(genre_list(), genre)


def rating_aggregates() -> list[Column]:
    """Return the additive aggregates ``facts`` (row count), ``rated`` (non-null count) and ``rating_sum``."""
    return [
        count("*").alias("facts"),
        count("rating").alias("rated"),
        F.sum("rating").alias("rating_sum"),
    ]


def rollup_rating_aggregates() -> list[Column]:
    """Return expressions that roll up :func:`rating_aggregates` to a coarser grain."""
    return [F.sum(name).alias(name) for name in ("facts", "rated", "rating_sum")]


def mean_from_aggregates() -> Column:
    """Compute the mean of the non-null ratings from their aggregates, or null if there are none."""
    return try_divide("rating_sum", "rated")


@dataclass(frozen=True)
class RatingTables:
    """The movies, users and ratings tables.

    Raw files may contain duplicate ids. With ``unique_ids=False``, every duplicate is counted, as in a regular join.
    """

    movies: DataFrame
    users: DataFrame
    ratings: DataFrame
    unique_ids: bool = True

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RatingTables":
        """Read the tables stored in ``data_dir``."""
        return cls(
            *(
                read_table(spark, data_dir, name)
                for name in ("movies", "movie_users", "ratings")
            )
        )

    @cached_property
    def profile(self) -> HotKeyProfile:
        """The hot-key profile of movie and user ids, shared by all joins that shuffle the ratings."""
        return HotKeyProfile(self.ratings, "movie_id", "user_id")

    def where_movie(self, condition: Column) -> "RatingTables":
        """Return a copy with the movies filtered by ``condition``."""
        return replace(self, movies=with_known_size(self.movies.filter(condition)))

    def of_movies(self, condition: Column) -> "RatingTables":
        """Apply :meth:`where_movie` and filter the ratings to those movies ahead of later joins and aggregations."""
        filtered = self.where_movie(condition)
        movie_ids = filtered.movies.select("movie_id")
        return replace(
            filtered,
            ratings=lookup_join(
                self.ratings, movie_ids, "movie_id", "left_semi", self.profile
            ),
        )

    def of_users(self, *user_ids: int) -> "RatingTables":
        """Return a copy with the users and ratings filtered to ``user_ids``."""
        user_filter = col("user_id").isin(list(user_ids))
        users, ratings = (
            with_known_size(table.filter(user_filter))
            for table in (self.users, self.ratings)
        )
        return replace(self, users=users, ratings=ratings)

    def facts(self) -> DataFrame:
        """Return the denormalized facts, with all movie and user columns."""
        with_movies = lookup_join(
            self.ratings, self.movies, "movie_id", keys_like=self.profile
        )
        return lookup_join(with_movies, self.users, "user_id", keys_like=self.profile)

    def narrow_facts(self) -> DataFrame:
        """Return the ratings with a matching movie and user, reading only the join keys from the dimensions."""
        movie_ids = self.movies.select("movie_id")
        return lookup_join(
            self.ratings_of_known_users(),
            movie_ids,
            "movie_id",
            "left_semi",
            keys_like=self.profile,
        )

    def facts_with_genres(self) -> DataFrame:
        """Return every fact with its movie's ``genre_list``, which is split once per movie."""
        genres = self.movies.select("movie_id", genre_list().alias("genre_list"))
        return lookup_join(
            self.ratings_of_known_users(), genres, "movie_id", keys_like=self.profile
        )

    def ratings_of_known_users(self) -> DataFrame:
        """Return the ratings with a matching user, whether or not the movie exists."""
        return lookup_join(
            self.ratings,
            self.users.select("user_id"),
            "user_id",
            "left_semi",
            self.profile,
        )

    def movie_totals(self, user_id: int | None = None) -> DataFrame:
        """Return one row per rated catalogue entry, with its rating aggregates and ``best_rating``.

        Ratings are aggregated before the catalogue join, which avoids copying titles to each rating and removes skew
        from popular movies. Duplicate users become a weight instead of fanning out rows. If ``user_id`` is given,
        that user's aggregates are added as ``own_rated`` and ``own_rating_sum``.
        """
        if self.unique_ids:
            ratings, weight = self.ratings_of_known_users(), lit(1)
        else:
            user_counts = self.users.groupBy("user_id").agg(count("*").alias("copies"))
            ratings, weight = lookup_join(
                self.ratings, user_counts, "user_id", keys_like=self.profile
            ), col("copies")
        measures = {
            "rated": col("rating").isNotNull().cast("int") * weight,
            "rating_sum": col("rating") * weight,
        }
        if user_id is not None:
            measures |= {
                f"own_{name}": when(col("user_id") == user_id, expr)
                for name, expr in measures.items()
            }
        sums = [
            F.sum(expr).alias(name)
            for name, expr in {"facts": weight, **measures}.items()
        ]
        totals = ratings.groupBy("movie_id").agg(
            *sums, F.max("rating").alias("best_rating")
        )
        return (
            self.movies.join(totals, "movie_id")
            if self.unique_ids
            else lookup_join(self.movies, totals, "movie_id")
        )

    def title_totals(self) -> DataFrame:
        """Return rating aggregates per ``movie_id`` and ``title``, summed across duplicate catalogue entries."""
        totals = self.movie_totals()
        return (
            totals
            if self.unique_ids
            else totals.groupBy("movie_id", "title").agg(*rollup_rating_aggregates())
        )
