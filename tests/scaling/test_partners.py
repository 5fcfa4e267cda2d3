"""Tests that co-occurrence search returns exact results while shuffling few baskets and item pairs."""

import math
import random
from collections import Counter
from itertools import permutations

import pytest

from scorepath.operators.cooccurrence import WorkLimits, top_cooccurring_items
from scorepath.ratings.model import RatingTables
from scorepath.ratings.recommendations import find_similar_by_audience
from scorepath.sources import schemas
from tests.scaling.usage import measured
from tests.support import assert_same_rows


def test_avoids_shuffling_all_pairs_for_popular_items(spark):
    num_users, basket_size = 3000, 60
    slots = spark.range(num_users).selectExpr(
        "id user", f"explode(sequence(1, {basket_size})) slot"
    )
    memberships = slots.selectExpr(
        "user", "IF(slot <= 25, -slot, pmod(xxhash64(user, slot), 50000)) item"
    )
    with measured(spark) as usage:
        result = top_cooccurring_items(
            memberships, 1, cosine=True, budget=WorkLimits(pairs_per_block=200_000)
        )
        assert (
            result.filter(f"item < 0 AND other < 0 AND shared = {num_users}").count()
            == 25
        )
    assert usage.shuffled_rows < num_users * 25 * (basket_size - 25)


def test_memberships_are_shuffled_only_a_few_times(spark, without_broadcasts):
    num_users, basket_size = 3000, 40
    slots = spark.range(num_users).selectExpr(
        "id user", f"explode(sequence(1, {basket_size})) slot"
    )
    memberships = slots.selectExpr("user", "pmod(xxhash64(user, slot), 1000) item")
    with measured(spark) as usage:
        result = top_cooccurring_items(
            memberships,
            1,
            min_shared=2,
            cosine=True,
            budget=WorkLimits(pairs_per_block=150_000),
        )
        assert result.count() == 1000
    assert usage.shuffled_rows < 3 * num_users * basket_size


@pytest.mark.parametrize(
    "loners", [20, 8000], ids=["a few rows without a partner", "mostly such rows"]
)
def test_rows_without_qualifying_pairs_affect_only_item_counts(spark, loners):
    rng = random.Random(7)
    baskets = [[0, *rng.sample(range(1, 400), 15)] for _ in range(150)]
    baskets += [[user % 200] for user in range(loners)] + [
        [-1 - 2 * user, -2 - 2 * user] for user in range(loners)
    ]
    item_counts = Counter(item for items in baskets for item in items)
    neighbours = {}
    for (item, other), shared in Counter(
        pair for items in baskets for pair in permutations(items, 2)
    ).items():
        if shared >= 2:
            neighbours.setdefault(item, []).append(
                (
                    other,
                    shared,
                    shared / math.sqrt(item_counts[item] * item_counts[other]),
                )
            )
    top_k = {
        item: sorted(candidates, key=lambda row: (-round(row[2], 9), row[0]))[:3]
        for item, candidates in neighbours.items()
    }
    expected = [
        (item, rank, *row)
        for item in top_k
        for rank, row in enumerate(top_k[item], start=1)
    ]
    memberships = spark.createDataFrame(
        [(user, item) for user, items in enumerate(baskets) for item in items],
        ["user", "item"],
    )
    assert_same_rows(
        top_cooccurring_items(
            memberships,
            3,
            min_shared=2,
            cosine=True,
            budget=WorkLimits(pairs_per_block=2000),
        ),
        expected,
    )


def test_similar_movies_ignore_null_ids_and_duplicates(spark):
    valid_pairs = [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 1), (4, 1)]
    rating_rows = [
        (*ids, None, None)
        for ids in [*valid_pairs, (None, 1), (None, 2), (1, None), (9, 1), (9, 2)] * 2
    ]
    ratings = spark.createDataFrame(rating_rows, schemas.RATINGS_SCHEMA)
    movies, users = (
        spark.createDataFrame([1, 1, 2, 3, 4, None], "long").toDF(key)
        for key in ("movie_id", "user_id")
    )
    result = find_similar_by_audience(RatingTables(movies, users, ratings))
    assert_same_rows(
        result, [(1, 1, 2, 2, 2 / math.sqrt(8)), (2, 1, 1, 2, 2 / math.sqrt(8))]
    )
    assert_same_rows(
        find_similar_by_audience(RatingTables(movies, users, ratings.limit(0))), []
    )
