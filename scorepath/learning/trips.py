"""Trip duration prediction from distance, start time, rider type and bike type."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    exp,
    greatest,
    hour,
    least,
    lit,
    log,
    weekday,
    when,
)

from scorepath.functions.times import parse_bound, time_literal
from scorepath.learning.regression import Regression
from scorepath.plans.evaluation import evaluate_once
from scorepath.plans.lineage import materialize
from scorepath.trips.geography import with_trip_metrics

SHORTEST_S, TYPICAL_S, LONGEST_S = 1, 600, 10_800
# A ride that ends this close to its start is a round trip, so its distance does not predict its duration.
ROUND_TRIP_THRESHOLD_KM = 0.05
# Knots of the linear spline on log distance, where the slope may change.
DISTANCE_KNOTS_KM = (0.3, 1, 4, 15)


def predict_durations(trips_df: DataFrame, train_before: str) -> DataFrame:
    """Train on valid rides before ``train_before`` and return ``actual_s`` and ``predicted_s`` for those from then on.

    The model is linear in log duration, so bike type, rider type and hour have multiplicative effects on speed, and
    a few very long rides do not inflate typical predictions.
    """
    trip_metrics_df = with_trip_metrics(trips_df).select(
        "ride_id",
        "rideable_type",
        "member_casual",
        "started_at",
        "distance_km",
        (col("duration_ms") / 1000).cast("long").alias("actual_s"),
    )
    is_valid = col("distance_km").isNotNull() & col("actual_s").between(
        SHORTEST_S, LONGEST_S
    )
    rides_df = materialize(
        evaluate_once(trip_metrics_df, "distance_km", "actual_s")
        .filter(is_valid)
        .distinct()
    )

    is_round_trip = col("distance_km") < ROUND_TRIP_THRESHOLD_KM
    log_km = log(greatest("distance_km", lit(ROUND_TRIP_THRESHOLD_KM)))
    spline_features = {
        f"beyond_{index}": greatest(log_km - math.log(km), lit(0.0))
        for index, km in enumerate(DISTANCE_KNOTS_KM)
    }
    regression = Regression(
        target=log("actual_s"),
        numbers={"is_loop": is_round_trip, "log_km": log_km, **spline_features},
        categories={
            "bike": col("rideable_type"),
            "rider": col("member_casual"),
            "loop_by": when(
                is_round_trip, concat_ws("/", "rideable_type", "member_casual")
            ),
            "hour": hour("started_at"),
            "weekday": weekday(col("started_at").cast("date")),
        },
    )
    is_train = col("started_at") < time_literal(parse_bound(train_before))
    predictions_df = regression.fit_and_predict(
        rides_df.filter(is_train), rides_df.filter(~is_train), math.log(TYPICAL_S)
    )
    clamped_seconds = least(
        greatest(exp("prediction"), lit(SHORTEST_S)), lit(LONGEST_S)
    )
    return predictions_df.select(
        "ride_id", "actual_s", clamped_seconds.alias("predicted_s")
    )
