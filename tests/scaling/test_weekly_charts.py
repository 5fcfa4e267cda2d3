"""Tests that streaming parallelism scales with the size of the ratings batch."""

from scorepath.streaming.queries import stream_trending_movies
from tests.scaling.conftest import NUM_RATINGS
from tests.scaling.usage import measured


def test_batch_aggregation_is_distributed_across_tasks(
    spark, many_ratings, outgrown_session
):
    with measured(spark) as usage:
        assert stream_trending_movies(spark, many_ratings).count() == 410
    assert usage.most_rows_in_a_task < NUM_RATINGS / 2
