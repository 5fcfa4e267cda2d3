"""Game rankings, recommendations and statistics computed from flattened reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    regexp_extract,
    replace,
)

from scorepath.functions.scores import Prior, score_sort_key, smoothed_mean
from scorepath.operators.cooccurrence import top_cooccurring_items
from scorepath.operators.overlap import compute_degree_histogram
from scorepath.operators.ranking import top_k_per_group, with_position
from scorepath.operators.suggestions import recommend_items
from scorepath.plans.evaluation import with_columns_once
from scorepath.plans.lineage import materialize, materialize_with_metrics
from scorepath.reviews.records import parse_recommend_flag

# Vote format of the ``helpful`` field. Counts may use commas as thousands separators.
_COUNT_PATTERN = "([0-9]+|[0-9]{1,3}(?:,[0-9]{3})++)"
_VOTES_PATTERN = rf"\A{_COUNT_PATTERN} of {_COUNT_PATTERN} readers call this useful\z"


def rank_items(reviews: DataFrame, prior_weight: float = 10) -> DataFrame:
    """Rank games by recommendation rate, with Bayesian smoothing towards the global rate."""
    valid_reviews = reviews.filter(
        col("item_id").isNotNull() & parse_recommend_flag().isNotNull()
    )
    counts = valid_reviews.groupBy("item_id").agg(
        count("*").alias("reviews"),
        count_if(parse_recommend_flag()).alias("recommended"),
    )
    counts, metrics = materialize_with_metrics(
        counts, share=F.sum("recommended") / F.sum("reviews")
    )
    smoothed_rate = smoothed_mean(
        col("recommended"), col("reviews"), Prior(metrics["share"] or 0.0, prior_weight)
    )
    order_by = [score_sort_key(col("bayesian_share")).desc(), "item_id"]
    ranked = with_position(counts.withColumn("bayesian_share", smoothed_rate), order_by)
    return ranked.select(
        "item_id", "position", "reviews", "recommended", "bayesian_share"
    )


def compute_overlap_profile(reviews: DataFrame) -> DataFrame:
    """Profile games per user and users per game to show whether the data is dense enough for recommendations."""
    return compute_degree_histogram(
        _select_user_item_pairs(reviews).distinct(), "user", "item"
    )


def find_co_recommended_games(reviews: DataFrame, k: int = 10) -> DataFrame:
    """For each game, return the ``k`` other games most often recommended by the same users."""
    cooccurrences = top_cooccurring_items(
        _select_user_item_pairs(reviews.filter(parse_recommend_flag())), k
    )
    return cooccurrences.drop("score").toDF(
        "item_id", "position", "other_item_id", "shared_users"
    )


def recommend_games(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` games each user has not reviewed, ranked by co-occurrence with those they recommend."""
    interactions = materialize(reviews.select("user_id", "item_id", "recommend"))
    recommendations = recommend_items(
        _select_user_item_pairs(interactions.filter(parse_recommend_flag())),
        _select_user_item_pairs(interactions),
        k,
    )
    return recommendations.toDF("user_id", "position", "item_id", "score")


def get_most_helpful_reviews(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Return each game's top ``k`` reviews by useful votes, with at most one per user.

    Only reviews with ``1 <= useful_votes <= total_votes`` qualify. Ties are broken by fewest total votes, then by
    input order.
    """
    vote_columns = {
        name: replace(
            regexp_extract("helpful", _VOTES_PATTERN, group), lit(",")
        ).try_cast("long")
        for group, name in enumerate(["useful_votes", "total_votes"], start=1)
    }
    reviews_with_ids = reviews.dropna(subset=["user_id", "item_id"]).withColumnRenamed(
        "position", "place"
    )
    eligible_reviews = with_columns_once(reviews_with_ids, vote_columns).filter(
        col("useful_votes").between(1, col("total_votes"))
    )
    order_by = [desc("useful_votes"), "total_votes", "line_id", "place"]
    top_reviews = top_k_per_group(
        top_k_per_group(eligible_reviews, ["item_id", "user_id"], order_by, 1),
        ["item_id"],
        order_by,
        k,
    )
    return top_reviews.select(
        "item_id",
        "position",
        "line_id",
        "user_id",
        *vote_columns,
        "recommend",
        "review",
    )


def _select_user_item_pairs(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        col("user_id").alias("user"), col("item_id").alias("item")
    ).dropna()
