"""Tests that genre recommendation parallelism scales with the number of ratings."""

from scorepath.ratings.queries import genre_affinity_recommendations
from tests.scaling.conftest import NUM_RATINGS
from tests.scaling.usage import measured


def test_genre_affinity_aggregation_is_distributed_across_tasks(
    spark, many_ratings, outgrown_session
):
    with measured(spark) as usage:
        assert (
            genre_affinity_recommendations(spark, many_ratings, k=2).count() == 40_000
        )
    assert usage.most_rows_in_a_task < NUM_RATINGS / 2
