"""Placement prediction and playing-style clustering from kills, assists, damage and distance walked. Expects typed rows."""

import logging
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    log1p,
    stddev_pop,
)

from scorepath.functions.times import parse_bound, time_literal
from scorepath.learning.regression import Regression
from scorepath.matches.model import has_player_name
from scorepath.matches.players import DEFAULT_MIN_GAMES
from scorepath.plans.evaluation import evaluate_once
from scorepath.plans.lineage import materialize, materialize_with_metrics

FEATURE_COLUMNS = ("player_kills", "player_assists", "player_dmg", "player_dist_walk")
# A standard deviation below this threshold is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12

log = logging.getLogger(__name__)


def predict_placements(df: DataFrame, train_before: str) -> DataFrame:
    """Return ``actual`` and ``predicted`` placement, as a fraction of team count, for valid rows from ``train_before`` on."""
    features_df = _select_valid_features(
        df, "match_id", "player_name", "match_date", "team_placement", "game_size"
    )
    labelled_df = features_df.filter(col("team_placement").between(1, col("game_size")))
    labelled_df = materialize(
        labelled_df.withColumn("actual", col("team_placement") / col("game_size"))
    )

    # Log-transform the long-tailed features; polynomial terms and zero indicators capture nonlinear effects.
    numeric_features = {
        f"{name}_{power}": log1p(name) ** power
        for name in FEATURE_COLUMNS
        for power in (1, 2, 3)
    }
    numeric_features |= {f"{name}_none": col(name) == 0 for name in FEATURE_COLUMNS}
    is_train = col("match_date") < time_literal(parse_bound(train_before))
    predictions = Regression(col("actual"), numeric_features).fit_and_predict(
        labelled_df.filter(is_train), labelled_df.filter(~is_train), 0.5
    )
    clipped_prediction = least(greatest("prediction", lit(0.0)), lit(1.0))
    return predictions.select(
        "match_id", "player_name", "actual", clipped_prediction.alias("predicted")
    )


def cluster_playing_styles(
    df: DataFrame,
    num_clusters: int = 4,
    min_games: int = DEFAULT_MIN_GAMES,
    attempts: int = 3,
    max_iterations: int = 200,
) -> DataFrame:
    """Assign a ``cluster`` to each named player with at least ``min_games`` games.

    Runs k-means on the standardised logarithms of each player's feature means. K-means can converge to a poor local
    optimum, so the best of ``attempts`` runs is kept. Logs a warning if that run reaches ``max_iterations``.
    """
    log_means = [log1p(avg(name)).alias(name) for name in FEATURE_COLUMNS]
    players = _select_valid_features(
        df.filter(has_player_name()), "player_name"
    ).groupBy("player_name")
    players, feature_stats = materialize_with_metrics(
        players.agg(count("*").alias("games"), *log_means).filter(
            col("games") >= min_games
        ),
        **{f"mean_{name}": avg(name) for name in FEATURE_COLUMNS},
        **{f"spread_{name}": stddev_pop(name) for name in FEATURE_COLUMNS},
    )
    non_constant_cols = [
        name
        for name in FEATURE_COLUMNS
        if (feature_stats[f"spread_{name}"] or 0) > _MIN_STDDEV
    ]
    if not non_constant_cols:
        return players.select("player_name", "games", lit(0).alias("cluster"))

    standardised = [
        (col(name) - feature_stats[f"mean_{name}"]) / feature_stats[f"spread_{name}"]
        for name in non_constant_cols
    ]
    features_df = players.withColumn("features", array_to_vector(array(*standardised)))
    kmeans = KMeans(
        k=num_clusters, maxIter=max_iterations, tol=0.01, predictionCol="cluster"
    )
    models = (kmeans.setSeed(seed).fit(features_df) for seed in range(attempts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= max_iterations:
        log.warning(
            "The playing styles did not converge in %d iterations.", max_iterations
        )
    return best_model.transform(features_df).select("player_name", "games", "cluster")


def _select_valid_features(df: DataFrame, *extra_cols: str) -> DataFrame:
    selected_df = evaluate_once(
        df.select(*extra_cols, *FEATURE_COLUMNS), *extra_cols, *FEATURE_COLUMNS
    )
    return selected_df.filter(
        reduce(
            lambda acc, condition: acc & condition,
            (col(name) >= 0 for name in FEATURE_COLUMNS),
        )
    )
