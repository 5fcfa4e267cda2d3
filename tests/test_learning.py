"""Test that the models outperform simple baselines on held-out rows and never train on those rows."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from scorepath.learning import queries
from scorepath.learning.matches import (
    FEATURE_COLUMNS,
    cluster_playing_styles,
    predict_placements,
)
from scorepath.learning.ratings import TasteModel, recommend_movies, split_by_time
from scorepath.learning.reviews import classify_verdicts
from scorepath.learning.trips import predict_durations
from scorepath.matches.model import typed
from scorepath.matches.sql import SCORED_ROWS_CTES
from scorepath.ratings.model import RatingTables
from scorepath.ratings.sql import FACT_CTES
from scorepath.reviews.records import parse_reviews
from scorepath.reviews.sql import REVIEW_CTES
from scorepath.sources import schemas
from scorepath.sources.tables import read_table
from scorepath.trips.sql import GRAPH_CTES
from tests.odd_rows import make_match_row, make_trip
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows

SPLIT_FACTS_CTES = f"""WITH {FACT_CTES},
earlier AS (FROM facts WHERE rating BETWEEN 1 AND 5 AND rated_at < 1625097600),
later AS (FROM facts WHERE rating BETWEEN 1 AND 5 AND rated_at >= 1625097600)"""
VALID_MEASURES_FILTER = " AND ".join(f"{name} >= 0" for name in FEATURE_COLUMNS)
REVIEWS_SCHEMA = "line_id long, position int, recommend string, review string"


def compute_error_vs_median_baseline(
    predictions: list[tuple], labeled_rows: list[tuple]
) -> float:
    """Return the ratio of the model's held-out MAE to that of always predicting the training median.

    The last two fields are (label, is_held_out) in ``labeled_rows`` and (label, prediction) in ``predictions``.
    """
    assert_same_rows(
        [row[:-1] for row in predictions], [row[:-1] for row in labeled_rows if row[-1]]
    )
    median = np.median([row[-2] for row in labeled_rows if not row[-1]])
    return sum(abs(row[-2] - row[-1]) for row in predictions) / sum(
        abs(row[-2] - median) for row in predictions
    )


def test_predicted_ratings_beat_movie_average_baseline(spark, small_data):
    expected = fetch_sql_rows(
        small_data,
        f"{SPLIT_FACTS_CTES} SELECT user_id, movie_id, avg(rating) FROM later GROUP BY ALL",
    )
    averages_sql = f"{SPLIT_FACTS_CTES} SELECT movie_id, (sum(rating) + 30) / (count(*) + 10) FROM earlier GROUP BY ALL"
    baseline = defaultdict(lambda: 3, fetch_sql_rows(small_data, averages_sql))

    predictions = collect_rows(queries.rating_prediction(spark, small_data))
    assert_same_rows([row[:3] for row in predictions], expected)
    assert all(1 <= row[3] <= 5 for row in predictions)
    errors = [
        (actual - predicted, actual - baseline[movie])
        for _, movie, actual, predicted in predictions
    ]
    model_error, baseline_error = np.linalg.norm(errors, axis=0)
    assert model_error < 0.95 * baseline_error


def test_recommendations_exclude_seen_movies_and_beat_popularity_baseline(
    spark, small_data
):
    seen = set(
        fetch_sql_rows(
            small_data, f"{SPLIT_FACTS_CTES} SELECT user_id, movie_id FROM earlier"
        )
    )
    liked = set(
        fetch_sql_rows(
            small_data,
            f"{SPLIT_FACTS_CTES} SELECT user_id, movie_id FROM later WHERE rating >= 4",
        )
    )
    users = {user for user, _ in seen}
    viewer_counts = Counter(movie for _, movie in seen)
    popular = sorted(viewer_counts, key=lambda movie: (-viewer_counts[movie], movie))
    baseline = {
        pair
        for user in users
        for pair in [(user, movie) for movie in popular if (user, movie) not in seen][
            :10
        ]
    }

    actual = collect_rows(queries.learned_recommendations(spark, small_data))
    recommended = {(user, movie) for user, _, movie in actual}
    assert sorted(row[:2] for row in actual) == [
        (user, position) for user in sorted(users) for position in range(1, 11)
    ]
    assert (
        len(recommended) == len(actual)
        and not recommended & seen
        and all(movie in viewer_counts for _, movie in recommended)
    )
    assert len(recommended & liked) > 1.2 * len(baseline & liked)


def test_rating_models_handle_small_catalog_and_cold_start(spark):
    movies = spark.createDataFrame(
        [(1, "a", None), (2, "b", "all|all"), (3, "c", "")], schemas.MOVIES_SCHEMA
    )
    ratings = [
        (1, 1, 5, 0),
        (1, 2, 5, 0),
        (2, 1, 5, 0),
        (2, 1, 5, 1),
        (2, 3, 1, 10),
        (3, 3, 9, 0),
        (3, 3, 1, None),
    ]
    tables = RatingTables(
        movies,
        spark.range(5).toDF("user_id"),
        spark.createDataFrame(ratings, schemas.RATINGS_SCHEMA),
    )
    train_df, test_df = split_by_time(tables, train_before=10)
    assert collect_rows(test_df.select("user_id", "movie_id")) == [(2, 3)]
    assert collect_rows(recommend_movies(train_df, movies)) == [(2, 1, 2)]
    pairs = spark.createDataFrame([(2, 3), (77, 88)], "user_id long, movie_id long")
    assert_same_rows(
        TasteModel.fit(train_df, movies).predict(pairs), [(2, 3, 5.0), (77, 88, 5.0)]
    )


def test_verdict_classifier_has_high_auc_on_held_out_reviews(spark, small_data):
    labels_sql = """
        SELECT line_id, position, line_id % 5 = 0, recommend = 'True'
        FROM reviews WHERE recommend IN ('True', 'False')"""
    predictions = collect_rows(queries.review_verdict_classifier(spark, small_data))
    assert_same_rows(
        [row[:4] for row in predictions],
        fetch_sql_rows(small_data, f"WITH {REVIEW_CTES} {labels_sql}"),
    )
    pos_scores, neg_scores = (
        np.array([row[4] for row in predictions if row[2] and row[3] == label])
        for label in (True, False)
    )
    assert (pos_scores[:, None] > neg_scores).mean() > 0.83


def test_verdict_classifier_ignores_held_out_labels_and_treats_null_text_as_empty(
    spark,
):
    rows = [
        (1, 1, "True", "good"),
        (2, 1, "False", "bad"),
        (3, 1, "True", None),
        (4, 1, "False", ""),
    ]
    rows += [(5, position, "False", "Good\\n") for position in range(1, 20)]
    predictions = classify_verdicts(
        spark.createDataFrame(rows, REVIEWS_SCHEMA), held_out=col("line_id") > 2
    )
    probabilities = {row.line_id: row.probability for row in predictions.collect()}
    assert (
        probabilities[1]
        == probabilities[5]
        > probabilities[3]
        == probabilities[4]
        > probabilities[2]
    )


def test_verdict_classifier_returns_probabilities_for_single_class_input(spark):
    predictions = classify_verdicts(
        spark.createDataFrame([(1, 1, "True", "good")] * 2, REVIEWS_SCHEMA), lit(False)
    )
    assert [row.probability for row in predictions.collect()] == [0.75, 0.75]


def test_predicted_durations_beat_median_baseline(spark, small_data):
    labels_sql = f"""WITH {GRAPH_CTES}
        SELECT DISTINCT ride_id, date_diff('second', started_at, ended_at) AS seconds, started_at >= '2021-12-25'
        FROM typed WHERE start_lat + start_lng + end_lat + end_lng IS NOT NULL AND seconds BETWEEN 1 AND 10800"""
    predictions = collect_rows(queries.trip_duration_model(spark, small_data))
    assert (
        compute_error_vs_median_baseline(
            predictions, fetch_sql_rows(small_data, labels_sql)
        )
        < 0.6
    )


def test_predicted_placements_beat_median_baseline(spark, small_data):
    labels_sql = f"""WITH {SCORED_ROWS_CTES}
        SELECT match_id, player_name, team_placement / game_size, match_date >= '2021-12-25'
        FROM scored WHERE match_date IS NOT NULL AND {VALID_MEASURES_FILTER} AND team_placement BETWEEN 1 AND game_size"""
    predictions = collect_rows(queries.placement_model(spark, small_data))
    assert all(0 <= row[-1] <= 1 for row in predictions)
    assert (
        compute_error_vs_median_baseline(
            predictions, fetch_sql_rows(small_data, labels_sql)
        )
        < 0.7
    )


def test_regressors_fit_single_training_row_without_leakage(spark):
    coords = dict.fromkeys(["start_lat", "start_lng", "end_lat", "end_lng"], "1")
    trips = [
        make_trip("earlier", "A", "A", **coords),
        make_trip("later", "A", "A", "25-12-2021", "2021-12-25 02:00:00", **coords),
    ]
    (prediction,) = predict_durations(
        spark.createDataFrame(trips, schemas.TRIPS_SCHEMA), "25-12-2021"
    ).collect()
    assert prediction == ("later", 7200, pytest.approx(600))

    rows = [
        make_match_row("earlier"),
        make_match_row("later", date="25-12-2021", team_placement="50"),
    ]
    placements = predict_placements(
        typed(spark.createDataFrame(rows, schemas.MATCH_STATS_SCHEMA)), "25-12-2021"
    )
    assert_same_rows(placements, [("m", "later", 1.0, 0.02)])


def test_player_style_clusters_are_compact(spark, small_data):
    log_features = ", ".join(f"ln(1 + avg({name}))" for name in FEATURE_COLUMNS)
    players_sql = f"SELECT player_name, count(*) AS n, {log_features} FROM scored WHERE player_name <> '' AND {VALID_MEASURES_FILTER}"
    players = sorted(
        fetch_sql_rows(
            small_data,
            f"WITH {SCORED_ROWS_CTES} {players_sql} GROUP BY ALL HAVING n >= 4",
        )
    )
    actual = sorted(collect_rows(queries.player_style_clusters(spark, small_data)))
    assert [row[:2] for row in actual] == [row[:2] for row in players]

    features, clusters = np.array([row[2:] for row in players]), np.array(
        [row[2] for row in actual]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [features[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == clusters
    ).mean() > 0.97
    assert ((features - centroids[clusters]) ** 2).sum() < 0.5 * (features**2).sum()


@pytest.mark.parametrize(("kills", "sizes"), [("111", [3]), ("119", [1, 2])])
def test_identical_players_share_cluster_even_if_other_clusters_are_empty(
    spark, kills, sizes
):
    rows = [make_match_row(name, count) for name, count in zip("abc", kills)] * 4
    styles = cluster_playing_styles(
        typed(spark.createDataFrame(rows, schemas.MATCH_STATS_SCHEMA))
    )
    assert sorted(Counter(row.cluster for row in styles.collect()).values()) == sizes


def test_fit_logs_non_convergence_at_max_iterations(spark, small_data, caplog):
    cluster_playing_styles(
        typed(read_table(spark, small_data, "match_stats")),
        attempts=1,
        max_iterations=1,
    )
    classify_verdicts(
        parse_reviews(read_table(spark, small_data, "review_lines")),
        lit(False),
        max_iterations=1,
    )
    assert caplog.text.count("did not converge in 1 iterations") == 2
