"""Rankings of movies and genres, built on :meth:`RatingTables.movie_totals`.

Score comparisons ignore floating-point noise, nulls sort last in both directions, and ties break by ascending id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    explode,
    lit,
    when,
)

from scorepath.functions.scores import Prior, bayesian_average, score_sort_key
from scorepath.operators.ranking import top_k, top_k_per_group, with_position
from scorepath.plans.lineage import materialize
from scorepath.ratings.model import (
    genre_list,
    rollup_rating_aggregates,
    mean_from_aggregates,
)

SCORE_COLUMNS = ["movie_id", "title", "num_reviews", "avg_rating", "bayesian_avg"]


def with_scores(totals: DataFrame, prior: Prior = Prior()) -> DataFrame:
    """Add ``num_reviews`` (including null ratings), the unsmoothed ``avg_rating`` and the smoothed ``bayesian_avg``."""
    return totals.withColumns(
        {
            "num_reviews": col("facts"),
            "avg_rating": mean_from_aggregates(),
            "bayesian_avg": bayesian_average(
                col("facts"), mean_from_aggregates(), prior
            ),
        }
    )


def order_by_score_desc(score_col: str) -> list[Column]:
    """Return sort expressions for descending ``score_col``, with nulls last and ties broken by movie id."""
    return [score_sort_key(col(score_col)).desc_nulls_last(), col("movie_id")]


def best_movies(
    scores: DataFrame, k: int | None = 10, by: str = "bayesian_avg"
) -> DataFrame:
    """Rank movies by descending score and return the first ``k``, or all if ``k`` is ``None``."""
    return top_k(scores, order_by_score_desc(by), k).select("position", *SCORE_COLUMNS)


def worst_movies(
    scores: DataFrame, k: int | None = 10, by: str = "bayesian_avg"
) -> DataFrame:
    """Rank movies by ascending score and return the first ``k``, or all if ``k`` is ``None``."""
    return top_k(
        scores, [score_sort_key(col(by)).asc_nulls_last(), "movie_id"], k
    ).select("position", *SCORE_COLUMNS)


def top_and_bottom_k(
    scores: DataFrame, k: int = 10, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's top and bottom ``k`` movies by Bayesian average in one pass, labelled by ``side``."""
    exploded = scores.select(
        *group_cols, *SCORE_COLUMNS, explode(lit(["best", "worst"])).alias("side")
    )
    sort_key = when(col("side") == "best", -1).otherwise(1) * score_sort_key(
        col("bayesian_avg")
    )
    order = [sort_key.asc_nulls_last(), "movie_id", asc_nulls_last("title")]
    return top_k_per_group(exploded, [*group_cols, "side"], order, k).select(
        *group_cols, "side", "position", *SCORE_COLUMNS
    )


def explode_by_genre(scores: DataFrame) -> DataFrame:
    """Explode each movie into one row per distinct ``genre``."""
    return scores.withColumn("genre", explode(array_distinct(genre_list())))


def best_genres(totals: DataFrame, k: int | None = 10) -> DataFrame:
    """Rank genres by unsmoothed mean rating. A rating counts once for each time its movie lists the genre."""
    genres = (
        totals.withColumn("genre", explode(genre_list()))
        .groupBy("genre")
        .agg(*rollup_rating_aggregates())
    )
    means = genres.select(
        "genre",
        col("facts").alias("num_ratings"),
        mean_from_aggregates().alias("avg_rating"),
    )
    ranked = top_k(
        means, [score_sort_key(col("avg_rating")).desc_nulls_last(), "genre"], k
    )
    return ranked.select("genre", "position", "num_ratings", "avg_rating")


def compute_rank_shift(scores: DataFrame) -> DataFrame:
    """Rank movies by mean and by Bayesian average; ``shift`` is the number of positions gained from smoothing."""
    movies = materialize(
        scores.select("movie_id", "num_reviews", "avg_rating", "bayesian_avg")
    )
    with_mean_rank = with_position(
        movies, order_by_score_desc("avg_rating"), name="mean_position"
    )
    with_both_ranks = with_position(
        with_mean_rank, order_by_score_desc("bayesian_avg"), name="bayesian_position"
    )
    return with_both_ranks.withColumn(
        "shift", col("mean_position") - col("bayesian_position")
    )
