"""Tests that users with large baskets do not multiply the recommendation cost for other users."""

from scorepath.operators.suggestions import recommend_items
from tests.scaling.usage import measured
from tests.support import assert_same_rows


def test_large_baskets_do_not_fan_out_to_every_user_of_a_popular_item(spark):
    num_light_users, num_heavy_users = 5000, 60
    large_baskets = spark.range(num_heavy_users).selectExpr(
        "-1 - id user", "explode(sequence(0, 9)) item"
    )
    likes = (
        spark.range(num_light_users)
        .selectExpr("id user", "0 item")
        .union(large_baskets)
    )
    with measured(spark) as usage:
        result = (
            recommend_items(likes, likes, 2, items_per_basket=8)
            .groupBy("position", "item", "score")
            .count()
        )
        assert_same_rows(
            result,
            [
                (1, 1, num_heavy_users, num_light_users),
                (2, 2, num_heavy_users, num_light_users),
            ],
        )
    assert usage.shuffled_rows < num_light_users * num_heavy_users
