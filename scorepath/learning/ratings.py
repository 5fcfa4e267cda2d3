"""Rating prediction and movie recommendations based on users' rating history.

Both models are DataFrames built by aggregation, so they scale with the cluster and can handle users and movies with
any number of ratings.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from scorepath.functions.scores import Prior, smoothed_mean
from scorepath.operators.joins import lookup_join
from scorepath.operators.ranking import top_k_per_group, with_position
from scorepath.operators.unseen import ChartHeads, top_k_unseen
from scorepath.plans.lineage import materialize
from scorepath.plans.tasks import limit_task_size
from scorepath.ratings.audit import HIGHEST_RATING, LOWEST_RATING
from scorepath.ratings.model import RatingTables, genre_list

MIN_LIKED_RATING = 4
# Shrink each bias toward zero by adding this many pseudo-ratings with a zero residual.
BIAS_PRIOR = Prior(mean=0.0, weight=4)
# Smooth each user's genre affinities with this many pseudo-ratings that follow the global genre distribution.
GLOBAL_INTEREST_WEIGHT = 2
# Prior for the fraction of a movie's viewers who like it.
LIKE_RATE_PRIOR = Prior(mean=0.5, weight=5)

_ALL_GENRES = "all"


def split_by_time(
    tables: RatingTables, train_before: int
) -> tuple[DataFrame, DataFrame]:
    """Split valid ratings into a training set before ``train_before`` (epoch seconds) and a test set from then on."""
    with limit_task_size(tables.ratings):
        valid_df = tables.narrow_facts().filter(
            col("rating").between(LOWEST_RATING, HIGHEST_RATING)
        )
        is_train = col("rated_at") < train_before
        return materialize(valid_df.filter(is_train).drop("rated_at")), valid_df.filter(
            ~is_train
        ).drop("rated_at")


@dataclass(frozen=True)
class TasteModel:
    """Additive rating model: global mean + movie bias + user bias + user-genre bias.

    The biases are stored in the ``quality``, ``generosity`` and ``taste`` columns, respectively.
    """

    mean: float
    movies: DataFrame
    generosity: DataFrame
    tastes: DataFrame

    @classmethod
    def fit(cls, ratings_df: DataFrame, movies_df: DataFrame) -> "TasteModel":
        """Fit the biases sequentially, each on the residuals of the previous ones."""
        mean = ratings_df.agg(avg("rating")).first()[0] or Prior().mean
        movie_bias_df = ratings_df.groupBy("movie_id").agg(
            _regularized_bias(col("rating") - mean).alias("quality")
        )
        movie_features_df = materialize(
            _with_genres(movies_df)
            .join(movie_bias_df, "movie_id", "left")
            .fillna(0.0, ["quality"])
        )

        residuals_df = lookup_join(
            ratings_df, movie_features_df, "movie_id"
        ).withColumn("rest", col("rating") - mean - col("quality"))
        user_bias_df = materialize(
            residuals_df.groupBy("user_id").agg(
                _regularized_bias(col("rest")).alias("generosity")
            )
        )

        # Split each rating's weight equally across the movie's genres.
        genre_weight = 1 / array_size("genres")
        genre_totals = residuals_df.withColumn("genre", explode("genres")).groupBy(
            "user_id", "genre"
        )
        genre_totals = genre_totals.agg(
            F.sum(genre_weight * col("rest")).alias("rest"),
            F.sum(genre_weight).alias("parts"),
        )
        genre_totals = genre_totals.join(user_bias_df, "user_id")
        genre_bias = smoothed_mean(
            col("rest") - col("parts") * col("generosity"), col("parts"), BIAS_PRIOR
        )
        return cls(
            mean,
            movie_features_df,
            user_bias_df,
            materialize(
                genre_totals.select("user_id", "genre", genre_bias.alias("taste"))
            ),
        )

    def predict(self, pairs_df: DataFrame) -> DataFrame:
        """Add ``predicted`` to distinct rows with a ``user_id`` and a ``movie_id``. Unknown IDs get zero bias."""
        exploded_df = lookup_join(pairs_df, self.movies, "movie_id", "left").withColumn(
            "genre", explode_outer("genres")
        )
        genre_bias_df = lookup_join(
            exploded_df, self.tastes, ["user_id", "genre"], "left"
        ).fillna(0.0, ["quality", "taste"])
        pair_bias_df = genre_bias_df.groupBy(*pairs_df.columns).agg(
            avg(col("quality") + col("taste")).alias("appeal")
        )
        biases_df = lookup_join(
            pair_bias_df, self.generosity, "user_id", "left", keys_like=pairs_df
        ).fillna(0.0, ["generosity"])
        rating = self.mean + col("appeal") + col("generosity")
        clamped_rating = least(
            greatest(rating, lit(LOWEST_RATING)), lit(HIGHEST_RATING)
        )
        return biases_df.select(*pairs_df.columns, clamped_rating.alias("predicted"))


def recommend_movies(
    ratings_df: DataFrame, movies_df: DataFrame, k: int = 10
) -> DataFrame:
    """Recommend the ``k`` unseen movies that each user in ``ratings_df`` is most likely to watch and like.

    Rated movies are ranked by smoothed like count within each genre and overall; the ``shelf`` column identifies the
    ranking. A user's genre affinity (``interest``) measures how often they watch that genre relative to all users. A
    movie's score is its maximum ``interest * appeal``, so only the first ``k`` unseen movies in each of the user's
    rankings can be in the top ``k``.
    """
    is_liked = (avg("rating") >= MIN_LIKED_RATING).alias("liked")
    with limit_task_size(ratings_df):
        interactions_df = materialize(
            ratings_df.groupBy("user_id", "movie_id").agg(is_liked)
        )
        history_df = interactions_df.drop("liked")
        genre_scores_df = materialize(
            _score_movies_by_genre(movies_df, interactions_df)
        )
        entries_df = genre_scores_df.select("shelf", "movie_id", "appeal")
        rankings_df = materialize(
            with_position(entries_df, [desc("appeal"), "movie_id"], ["shelf"], "rank")
        )

        max_history_size = (
            history_df.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
        )
        affinities_df = materialize(
            _prune_candidate_genres(
                _compute_genre_affinities(history_df, genre_scores_df),
                ChartHeads.of(rankings_df, max_history_size + k),
                k,
            )
        )
        candidates_df = top_k_unseen(
            affinities_df, history_df, rankings_df, "user_id", "shelf", k
        ).filter(_recommendation_score() >= col("bar"))
        scores_df = candidates_df.groupBy("user_id", "movie_id").agg(
            F.max(_recommendation_score()).alias("score")
        )
        recommendations_df = top_k_per_group(
            scores_df, ["user_id"], [desc("score"), "movie_id"], k
        )
        return materialize(recommendations_df.select("user_id", "position", "movie_id"))


def _score_movies_by_genre(
    movies_df: DataFrame, interactions_df: DataFrame
) -> DataFrame:
    """Return one row per rated movie and ranking (``shelf``), with its weight (``part``) and score (``appeal``)."""
    viewer_count = count("*")
    smoothed_likes = viewer_count * smoothed_mean(
        count_if("liked"), viewer_count, LIKE_RATE_PRIOR
    )
    popularity_df = interactions_df.groupBy("movie_id").agg(
        viewer_count.alias("audience"), smoothed_likes.alias("fans")
    )
    genre_keys = transform("genres", lambda genre: concat(lit("genre:"), genre))
    return (
        _with_genres(movies_df)
        .join(popularity_df, "movie_id")
        .withColumn("shelf", explode(array_prepend(genre_keys, _ALL_GENRES)))
        .withColumn(
            "part",
            when(col("shelf") == _ALL_GENRES, 1.0).otherwise(1 / array_size("genres")),
        )
        .select(
            "movie_id",
            "shelf",
            "part",
            "audience",
            (col("fans") * sqrt("part")).alias("appeal"),
        )
    )


def _compute_genre_affinities(
    history_df: DataFrame, genre_scores_df: DataFrame
) -> DataFrame:
    """Compute each user's affinity (``interest``) for the genres they watched, relative to the overall ranking."""
    genre_shares_df = genre_scores_df.groupBy("shelf").agg(
        (F.sum(col("audience") * col("part")) / history_df.count()).alias("usual")
    )
    lift = when(col("shelf") == _ALL_GENRES, 0.0).otherwise(col("part") / col("usual"))
    genre_lifts = sort_array(
        collect_list(struct("shelf", lift.alias("evidence")))
    ).alias("shelves")
    movie_lifts_df = materialize(
        lookup_join(genre_scores_df, genre_shares_df, "shelf")
        .groupBy("movie_id")
        .agg(genre_lifts)
    )
    affinity = 1 + F.sum("evidence") / GLOBAL_INTEREST_WEIGHT
    # Repartition before exploding to shuffle each user-movie pair once, not per genre, and co-locate a user's rows.
    partitioned_df = (
        lookup_join(history_df, movie_lifts_df, "movie_id")
        .select("user_id", "shelves")
        .repartition("user_id")
    )
    by_user_genre = partitioned_df.select("user_id", inline("shelves")).groupBy(
        "user_id", "shelf"
    )
    return by_user_genre.agg(
        affinity.alias("interest"), count("*").alias("seen_at_most")
    )


def _prune_candidate_genres(
    affinities_df: DataFrame, top_ranked: ChartHeads, k: int
) -> DataFrame:
    """Keep genres whose top movie scores at least ``bar``, a lower bound on the user's ``k``-th best unseen score."""
    cutoff_movies_df = top_ranked.describe(
        affinities_df.withColumn("rank", col("seen_at_most") + k),
        ["shelf", "rank"],
        "left",
    )
    threshold = coalesce(
        F.max(_recommendation_score()).over(Window.partitionBy("user_id")), lit(0.0)
    )
    top_movies_df = ChartHeads.of(top_ranked.entries, 1).describe(
        cutoff_movies_df.select(*affinities_df.columns, threshold.alias("bar")), "shelf"
    )
    return top_movies_df.filter(_recommendation_score() >= col("bar")).select(
        *affinities_df.columns, "bar"
    )


def _recommendation_score() -> Column:
    return col("interest") * col("appeal")


def _regularized_bias(residual: Column) -> Column:
    return smoothed_mean(F.sum(residual), count("*"), BIAS_PRIOR)


def _with_genres(movies_df: DataFrame) -> DataFrame:
    genres = coalesce(array_distinct(genre_list()), array().cast("array<string>"))
    return movies_df.select("movie_id", genres.alias("genres"))
