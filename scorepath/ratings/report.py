"""End-to-end ratings job: read the three input files and report the results of all six queries."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, lit, try_divide, when

from scorepath.plans.lineage import materialize
from scorepath.ratings.catalogue import check_genre_exists, check_user_exists
from scorepath.ratings.files import read_rating_files
from scorepath.ratings.model import RatingTables, has_genre, rollup_rating_aggregates
from scorepath.ratings.rankings import top_and_bottom_k, best_genres, with_scores
from scorepath.ratings.recommendations import get_first_movies_above_threshold

log = logging.getLogger(__name__)


def build_report_from_files(
    spark: SparkSession,
    input_dir: str,
    genre: str,
    user_id: int,
    *,
    k: int = 10,
    encoding: str = "UTF-8"
) -> DataFrame:
    """Run :func:`build_ratings_report` on the valid rows of ``movies.dat``, ``users.dat`` and ``ratings.dat``."""
    return build_ratings_report(
        read_rating_files(spark, input_dir, encoding), genre, user_id, k
    )


def build_ratings_report(
    tables: RatingTables, genre: str, user_id: int, k: int = 10
) -> DataFrame:
    """Return up to ``k`` rows per query, labelled by ``question``, from a single join of the three tables.

    * ``best_movies``, ``worst_movies``, ``best_in_genre``, ``worst_in_genre``: by Bayesian average of ``n`` ratings.
    * ``best_genres``: by unsmoothed mean of ``n`` ratings.
    * ``recommended``: the first movies by id with any rating at or above the user's mean.

    An unknown genre or user logs a warning and yields no rows for the queries that need it; the rest are unaffected.
    """
    if not check_genre_exists(tables.movies, genre).first().found:
        log.warning("No movie lists the genre %r.", genre)
    if not check_user_exists(tables.users, user_id).first().found:
        log.warning("There is no user with the id %d.", user_id)

    movie_totals = materialize(tables.movie_totals(user_id))
    top_genres = best_genres(movie_totals, k).withColumnsRenamed(
        {"num_ratings": "n", "avg_rating": "score"}
    )
    user_mean = movie_totals.agg(
        try_divide(F.sum("own_rating_sum"), F.sum("own_rated"))
    )
    recommended = get_first_movies_above_threshold(movie_totals, user_mean.scalar(), k)
    return (
        _build_movie_rankings(movie_totals, genre, k)
        .unionByName(
            top_genres.withColumn("question", lit("best_genres")),
            allowMissingColumns=True,
        )
        .unionByName(
            recommended.withColumn("question", lit("recommended")),
            allowMissingColumns=True,
        )
        .select("question", "position", "movie_id", "title", "genre", "n", "score")
    )


def _build_movie_rankings(movie_totals: DataFrame, genre: str, k: int) -> DataFrame:
    scopes = when(has_genre(genre), lit(["movies", "in_genre"])).otherwise(
        lit(["movies"])
    )
    scope_totals = (
        movie_totals.withColumn("scope", explode(scopes))
        .groupBy("scope", "movie_id", "title")
        .agg(*rollup_rating_aggregates())
    )
    return top_and_bottom_k(with_scores(scope_totals), k, ["scope"]).select(
        concat_ws("_", "side", "scope").alias("question"),
        "position",
        "movie_id",
        "title",
        col("num_reviews").alias("n"),
        col("bayesian_avg").alias("score"),
    )
