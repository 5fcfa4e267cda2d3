"""Rule-based movie recommendations.

The *threshold* rule recommends every movie anyone rated at or above the user's mean, even if the user already rated it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    avg,
    ceil,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    sort_array,
)

from scorepath.functions.scores import Prior, score_sort_key, smoothed_mean
from scorepath.operators.cooccurrence import top_cooccurring_items
from scorepath.operators.inequality import threshold_keys, value_keys
from scorepath.operators.joins import lookup_join
from scorepath.operators.ranking import top_k, top_k_per_group, with_position
from scorepath.operators.unseen import top_k_unseen
from scorepath.plans.lineage import materialize
from scorepath.plans.tasks import limit_task_size
from scorepath.ratings.model import (
    RatingTables,
    rollup_rating_aggregates,
    rating_aggregates,
    mean_from_aggregates,
)
from scorepath.ratings.rankings import (
    order_by_score_desc,
    explode_by_genre,
    with_scores,
)


def compute_user_mean(tables: RatingTables, user_id: int) -> DataFrame:
    """Return a single row with the ``mean_rating`` of a user's facts, which is null if they have none."""
    return (
        tables.of_users(user_id)
        .movie_totals()
        .agg(*rollup_rating_aggregates())
        .select(mean_from_aggregates().alias("mean_rating"))
    )


def compute_user_means(tables: RatingTables) -> DataFrame:
    """Return every known ``user_id`` with the ``mean_rating`` of their facts, which is null if they have none."""
    ratings = lookup_join(
        tables.ratings,
        tables.movies.select("movie_id"),
        "movie_id",
        "left_semi",
        tables.profile,
    )
    means = ratings.groupBy("user_id").agg(avg("rating").alias("mean_rating"))
    return tables.users.select("user_id").join(means, "user_id", "left")


def facts_above_user_mean(tables: RatingTables, user_id: int) -> DataFrame:
    """Return one movie row per fact rated at or above the user's mean, without deduplicating."""
    return (
        tables.facts()
        .filter(col("rating") >= compute_user_mean(tables, user_id).scalar())
        .select("movie_id", "title")
    )


def get_first_movies_above_threshold(
    totals: DataFrame, threshold: Column | float, k: int | None = 10
) -> DataFrame:
    """Return the first ``k`` distinct movies, ordered by id, with any rating at or above ``threshold``."""
    movies = (
        totals.filter(col("best_rating") >= threshold)
        .select("movie_id", "title")
        .distinct()
    )
    return top_k(movies, ["movie_id", asc_nulls_last("title")], k).select(
        "position", "movie_id", "title"
    )


def summarize_threshold_recommendations(tables: RatingTables, k: int = 10) -> DataFrame:
    """Return each user's qualifying fact and movie counts and first ``k`` movie ids under the threshold rule.

    Ratings are integers, so users whose means have the same ceiling get the same result. Computing it once per
    ceiling avoids joining users to movies.
    """
    users = materialize(
        compute_user_means(tables).withColumn("threshold", ceil("mean_rating"))
    )
    thresholds = users.select("threshold").dropna().distinct()
    thresholds = thresholds.withColumn("key", explode(threshold_keys(col("threshold"))))
    counts = (
        tables.ratings_of_known_users()
        .dropna(subset=["rating"])
        .groupBy("movie_id", "rating")
        .count()
    )
    counts = materialize(counts.join(tables.movies, "movie_id", "left_semi"))
    max_ratings = counts.groupBy("movie_id").agg(F.max("rating").alias("rating"))

    # A summary row holds either counts or one movie id. Aggregate by rating, then join key, then threshold.
    summary = counts.select("rating", col("count").alias("facts")).unionByName(
        max_ratings.withColumn("movies", lit(1)), allowMissingColumns=True
    )
    per_rating = _merge_summaries(summary, "rating", k)
    per_key = _merge_summaries(
        per_rating.withColumn("key", explode(value_keys(col("rating")))), "key", k
    )
    per_threshold = (
        lookup_join(thresholds, per_key, "key")
        .groupBy("threshold")
        .agg(
            F.sum("facts").alias("candidate_facts"),
            F.sum("movies").alias("candidate_movies"),
            concat_ws(
                ",",
                F.slice(sort_array(collect_list("movie_id")), 1, k).cast(
                    "array<string>"
                ),
            ).alias("first"),
        )
    )
    per_user = lookup_join(users, materialize(per_threshold), "threshold", "left")
    return per_user.select(
        "user_id",
        "mean_rating",
        "candidate_facts",
        "candidate_movies",
        col("first").alias("first_movies"),
    ).fillna(0, ["candidate_facts", "candidate_movies"])


def _merge_summaries(df: DataFrame, group_col: str, k: int) -> DataFrame:
    """Reduce each group to one row of summed counts and up to ``k`` rows with its smallest movie ids."""
    sums = df.groupBy(group_col).agg(
        F.sum("facts").alias("facts"), F.sum("movies").alias("movies")
    )
    first_ids = top_k_per_group(
        df.select(group_col, "movie_id").dropna(), [group_col], ["movie_id"], k
    ).drop("position")
    return materialize(sums.unionByName(first_ids, allowMissingColumns=True))


def find_favourite_genres(tables: RatingTables, prior: Prior = Prior()) -> DataFrame:
    """Return each user's top non-empty ``genre`` by smoothed mean rating, with their ``facts`` count for it."""
    exploded = tables.facts_with_genres().withColumn(
        "genre", explode(array_distinct("genre_list"))
    )
    genre_totals = (
        exploded.filter(col("genre") != "")
        .groupBy("user_id", "genre")
        .agg(*rating_aggregates())
        .filter(col("rated") > 0)
    )
    affinity = score_sort_key(smoothed_mean(col("rating_sum"), col("rated"), prior))
    return top_k_per_group(
        genre_totals, ["user_id"], [affinity.desc(), "genre"], 1
    ).select("user_id", "genre", "facts")


def recommend_from_favourite_genre(
    tables: RatingTables, k: int = 10, prior: Prior = Prior()
) -> DataFrame:
    """Recommend the top ``k`` movies each user has not rated in their favourite genre.

    Movies are ranked once per genre, so each user only needs the first ranks absent from their rating history.
    """
    with limit_task_size(tables.ratings):
        scores = with_scores(tables.movie_totals(), prior).dropna(
            subset=["bayesian_avg"]
        )
        candidates = materialize(
            explode_by_genre(scores).select("genre", "movie_id", "bayesian_avg")
        )
        ranked_movies = materialize(
            with_position(
                candidates, order_by_score_desc("bayesian_avg"), ["genre"], "rank"
            )
        )

        user_genres = materialize(
            find_favourite_genres(tables, prior).withColumnRenamed(
                "facts", "seen_at_most"
            )
        )
        history = tables.ratings.select("user_id", "movie_id")
        recommendations = top_k_unseen(
            user_genres, history, ranked_movies, "user_id", "genre", k, tables.profile
        )
        return recommendations.select(
            "user_id", "position", "genre", "movie_id", "bayesian_avg"
        )


def find_similar_by_audience(
    tables: RatingTables, k: int = 10, min_shared_users: int = 2
) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours by cosine similarity of audiences, ignoring rating values."""
    interactions = tables.narrow_facts().select(
        col("user_id").alias("user"), col("movie_id").alias("item")
    )
    neighbours = top_cooccurring_items(
        interactions, k, min_shared=min_shared_users, cosine=True
    )
    return neighbours.toDF(
        "movie_id", "position", "other_movie_id", "shared_users", "similarity"
    )
