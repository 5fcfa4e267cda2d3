"""Genre audience statistics: demographics, monthly trends and audience size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    substring,
    trunc,
)

from scorepath.functions.times import date_from_epoch_seconds
from scorepath.operators.joins import lookup_join
from scorepath.ratings.model import (
    RatingTables,
    genre_list,
    rollup_rating_aggregates,
    rating_aggregates,
    mean_from_aggregates,
)

DEMOGRAPHICS = ("gender", "age", "occupation")


def summarize_genres_by_demographic(tables: RatingTables) -> DataFrame:
    """Return each genre's rating count, distinct users and mean rating by gender, age band, occupation and ``all``.

    Ratings are pre-aggregated to one row per user and genre. Each user belongs to exactly one segment per dimension,
    so distinct user counts are additive after that step.
    """
    genres = tables.movies.select("movie_id", genre_list().alias("genre_list"))
    genre_ratings = lookup_join(
        tables.ratings, genres, "movie_id", keys_like=tables.profile
    )
    genre_ratings = genre_ratings.withColumn("genre", explode("genre_list"))
    per_user = genre_ratings.groupBy("user_id", "genre").agg(*rating_aggregates())
    per_demographic = (
        per_user.join(tables.users, "user_id")
        .groupBy("genre", *DEMOGRAPHICS)
        .agg(*rollup_rating_aggregates(), count("*").alias("users"))
    )
    dimensions = {**{name: col(name) for name in DEMOGRAPHICS}, "all": lit(None)}
    segments = [
        struct(lit(name).alias("dimension"), value.cast("string").alias("segment"))
        for name, value in dimensions.items()
    ]
    return (
        per_demographic.select("*", inline(array(*segments)))
        .groupBy("genre", "dimension", "segment")
        .agg(*rollup_rating_aggregates(), F.sum("users").alias("users"))
        .withColumns(
            {"num_ratings": col("facts"), "avg_rating": mean_from_aggregates()}
        )
        .select("genre", "dimension", "segment", "num_ratings", "users", "avg_rating")
    )


def compute_monthly_trend(tables: RatingTables) -> DataFrame:
    """Return each genre's rating count and mean per calendar month, with the cumulative mean through that month."""
    month = trunc(date_from_epoch_seconds(col("rated_at")), "month")
    non_null_ratings = tables.ratings_of_known_users().filter(col("rating").isNotNull())
    per_movie = non_null_ratings.groupBy("movie_id", month.alias("month")).agg(
        *rating_aggregates()
    )
    per_genre = (
        per_movie.join(tables.movies, "movie_id")
        .withColumn("genre", explode(genre_list()))
        .groupBy("genre", "month")
        .agg(*rollup_rating_aggregates())
        .filter(col("month").isNotNull())
    )
    running_window = Window.partitionBy("genre").orderBy("month")
    return per_genre.withColumn(
        "running_avg",
        F.sum("rating_sum").over(running_window) / F.sum("rated").over(running_window),
    ).select(
        "genre",
        substring(col("month").cast("string"), 1, len("yyyy-MM")).alias("month"),
        col("rated").alias("num_ratings"),
        mean_from_aggregates().alias("avg_rating"),
        "running_avg",
    )


def estimate_genre_audience(
    tables: RatingTables, precision_bits: int = 14
) -> DataFrame:
    """Return each genre's exact rating count and a HyperLogLog estimate of its distinct users.

    Only one sketch per genre and task is shuffled. The default precision has a standard error of 0.8%.
    """
    user_genres = tables.facts_with_genres().select(
        "user_id", explode(array_distinct("genre_list")).alias("genre")
    )
    return user_genres.groupBy("genre").agg(
        count("*").alias("num_ratings"),
        hll_sketch_estimate(hll_sketch_agg("user_id", precision_bits)).alias(
            "audience"
        ),
    )
