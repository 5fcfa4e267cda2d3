"""Audit of the ratings that are silently dropped when joining to movies and users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from scorepath.operators.joins import lookup_join
from scorepath.plans.lineage import materialize
from scorepath.plans.tasks import limit_task_size
from scorepath.ratings.model import RatingTables

LOWEST_RATING, HIGHEST_RATING = 1, 5


def classify_join_outcomes(tables: RatingTables) -> DataFrame:
    """Label each rating with its join ``outcome``: null_id, unknown_both, unknown_movie, unknown_user or joined."""
    flagged = tables.ratings
    for table, key in ((tables.movies, "movie_id"), (tables.users, "user_id")):
        ids = table.select(key) if tables.unique_ids else table.select(key).distinct()
        flagged = lookup_join(
            flagged,
            ids.withColumn(f"known_{key}", lit(True)),
            key,
            "left",
            keys_like=tables.profile,
        )
    movie_missing = col("known_movie_id").isNull()
    user_missing = col("known_user_id").isNull()
    outcome = (
        when(col("user_id").isNull() | col("movie_id").isNull(), "null_id")
        .when(movie_missing & user_missing, "unknown_both")
        .when(movie_missing, "unknown_movie")
        .when(user_missing, "unknown_user")
        .otherwise("joined")
    )
    return flagged.select(*tables.ratings.columns, outcome.alias("outcome"))


def audit_join(tables: RatingTables, dropped_path: str) -> DataFrame:
    """Write the dropped ratings with their outcome, and return row, distinct and invalid rating counts per outcome."""
    with limit_task_size(tables.ratings):
        outcomes = materialize(classify_join_outcomes(tables))
        outcomes.filter(col("outcome") != "joined").write.parquet(dropped_path)
        return materialize(_count_outcomes(outcomes))


def _count_outcomes(outcomes: DataFrame) -> DataFrame:
    rating = col("rating")
    row_count = col("count")
    per_row = outcomes.groupBy(
        "outcome", "user_id", "movie_id", "rating", "rated_at"
    ).count()
    per_pair = per_row.groupBy("outcome", "user_id", "movie_id").agg(
        F.sum(row_count).alias("num_rows"),
        count("*").alias("distinct_rows"),
        lit(1).alias("distinct_pairs"),
        F.sum(when(rating.isNull(), row_count).otherwise(0)).alias("null_ratings"),
        F.sum(
            when(~rating.between(LOWEST_RATING, HIGHEST_RATING), row_count).otherwise(0)
        ).alias("out_of_range"),
    )
    count_cols = (
        "num_rows",
        "distinct_rows",
        "distinct_pairs",
        "null_ratings",
        "out_of_range",
    )
    return per_pair.groupBy("outcome").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
