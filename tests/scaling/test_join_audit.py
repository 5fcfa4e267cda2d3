"""Tests that join audit parallelism scales with the number of ratings."""

from scorepath.ratings.queries import rating_join_audit
from tests.scaling.conftest import NUM_RATINGS
from tests.scaling.usage import measured


def test_join_audit_is_distributed_across_tasks(spark, many_ratings, outgrown_session):
    with measured(spark) as usage:
        assert rating_join_audit(spark, many_ratings).first()[:3] == (
            "joined",
            NUM_RATINGS,
            NUM_RATINGS,
        )
    assert usage.most_rows_in_a_task < NUM_RATINGS / 2
