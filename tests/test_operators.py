"""Test the table operators against brute-force results on the skewed inputs they are designed for."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from scorepath.functions.geo import EARTH_RADIUS_KM
from scorepath.operators import overlap, spatial
from scorepath.operators.cooccurrence import WorkLimits, top_cooccurring_items
from scorepath.operators.frequent import find_heavy_hitters
from scorepath.operators.inequality import threshold_keys, value_keys
from scorepath.operators.intervals import merge_intervals
from scorepath.operators.joins import HotKeys, lookup_join
from scorepath.operators.overlap import count_overlapping_members
from scorepath.operators.quantiles import median_summary
from scorepath.operators.ranking import top_k, top_k_per_group, with_position, with_rank
from scorepath.operators.suggestions import recommend_items
from scorepath.operators.unseen import top_k_unseen
from scorepath.plans.settings import scoped_settings
from tests.support import assert_same_rows, get_physical_plan, collect_rows

ROWS = 120_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and every seventh row has a null score."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    score = when(col("id") % 7 > 0, col("id") % 11)
    return spark.range(0, ROWS, numPartitions=8).select(
        "id", key.alias("key"), score.alias("score")
    )


@pytest.fixture
def uncoalesced(spark):
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield


def digest(df):
    return df.agg(F.count("*"), F.sum(F.hash(*sorted(df.columns)))).first()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, without_broadcasts, how):
    lookup_df = spark.range(1200).select(
        (col("id") % 900).alias("key"), col("id").alias("detail")
    )
    joined_df = lookup_join(skewed, lookup_df, "key", how)
    assert "_salt" in get_physical_plan(joined_df)
    assert digest(joined_df) == digest(skewed.join(lookup_df, "key", how))


def test_lookup_join_spreads_identical_rows_across_partitions(
    spark, skewed, without_broadcasts, uncoalesced
):
    joined_df = lookup_join(skewed.select("key"), spark.range(1000).toDF("key"), "key")
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count_if(col("key") == 0)
    )
    hot_key_counts = [count for _, count in partition_counts_df.collect()]
    assert max(hot_key_counts) <= 0.55 * sum(hot_key_counts)


@pytest.mark.parametrize("limit", [-1, 10 << 20])
@pytest.mark.parametrize(
    "left, right", [("int", "bigint"), ("bigint", "int"), ("string", "bigint")]
)
def test_salted_and_broadcast_joins_handle_mismatched_key_types(
    spark, skewed, limit, left, right
):
    left_df = skewed.withColumn("key", col("key").cast(left))
    lookup_df = spark.range(900).select(col("id").cast(right).alias("key"))
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = lookup_join(left_df, lookup_df, "key", keys_like=left_df)
        assert ("_salt" in get_physical_plan(joined_df)) == (limit < 0)
        assert digest(joined_df) == digest(skewed.filter(col("key") < 900))


def test_every_hot_key_is_salted_according_to_its_row_count(spark):
    key = when(col("id") < 3_000_000, -1).otherwise(col("id") % 600)
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": 2000}):
        hot_keys = HotKeys.find(spark.range(12_000_000).select(key.alias("key")), "key")
    replica_counts = dict(
        hot_keys.replicate(spark.range(-1, 601).toDF("key"))
        .groupBy("key")
        .count()
        .collect()
    )
    assert replica_counts.pop(600) == 1
    assert replica_counts.pop(-1) > 1000
    assert set(replica_counts.values()) == {8}


def test_small_table_is_broadcast_and_uniform_keys_are_not_hot(spark, skewed):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(skewed, spark.range(10).toDF("key"), "key")
    )
    assert not HotKeys.find(skewed, ["id"])
    with pytest.raises(ValueError, match="cannot be a full join"):
        lookup_join(skewed, skewed, "key", "full")


def test_top_k_applies_limit_before_shuffle(skewed):
    assert "TakeOrderedAndProject" in get_physical_plan(
        top_k(skewed, ["score", "id"], 10)
    )
    assert "10, Partial" in get_physical_plan(
        top_k_per_group(skewed, ["key"], ["score", "id"], 10)
    )


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_positions_and_ranks_match_window_functions(skewed, uncoalesced, groups):
    window = Window.partitionBy(*groups).orderBy(desc("score"))
    position = row_number().over(window.orderBy(desc("score"), "id")).cast("long")
    numbered_df = with_position(skewed, [desc("score"), "id"], groups)
    assert digest(numbered_df) == digest(skewed.withColumn("position", position))
    rank = when(col("score").isNotNull(), F.rank().over(window)).cast("long")
    assert digest(with_rank(skewed, "score", "id", "rank", groups)) == digest(
        skewed.withColumn("rank", rank)
    )


def test_inequality_join_keys_match_once_iff_value_reaches_threshold(spark):
    numbers = [-(2**31), -(2**31) + 1, -256, 255, 256, 2**31 - 1, *range(-3, 9)]
    df = spark.createDataFrame([(number,) for number in numbers], "n int")
    key_rows = df.select("n", value_keys(df.n), threshold_keys(df.n)).collect()
    for (value, index_keys, _), (threshold, _, probe_keys) in itertools.product(
        key_rows, key_rows
    ):
        assert len(set(index_keys) & set(probe_keys)) == (value >= threshold)


@pytest.mark.parametrize("k", [3, 70])
def test_top_k_unseen_handles_long_and_sparse_histories(spark, k):
    seen = {
        "new": [],
        "front": range(1, 130),
        "gaps": range(1, 200, 2),
        "nearly": range(1, 199),
        "late": [64, 65, 190],
    }
    seen["holes"] = [rank for rank in range(1, 201) if rank not in (64, 65, 129, 130)]
    user_rows = [(name, "c", len(ranks)) for name, ranks in seen.items()]
    users_df = spark.createDataFrame(
        user_rows, "who string, chart string, seen_at_most long"
    )
    history_rows = [(name, -rank) for name, ranks in seen.items() for rank in ranks]
    history_df = spark.createDataFrame(history_rows * 2, "who string, entry long")
    rankings_df = spark.range(1, 201).selectExpr(
        "'c' AS chart", "-id AS entry", "id AS rank"
    )
    expected = [
        (name, position, rank)
        for name, ranks in seen.items()
        for position, rank in enumerate(
            sorted(set(range(1, 201)) - set(ranks))[:k], start=1
        )
    ]
    result_df = top_k_unseen(users_df, history_df, rankings_df, "who", "chart", k)
    assert_same_rows(result_df.select("who", "position", "rank"), expected)


@pytest.mark.parametrize(
    ("cosine", "min_shared", "budget"),
    [
        (True, 2, WorkLimits()),
        (True, 2, WorkLimits(6, 3000)),
        (False, 1, WorkLimits(30, 3000)),
    ],
    ids=["light users", "more heavy users than mask bits", "a few heavy users"],
)
def test_top_cooccurring_items_are_exact_under_any_work_limits(
    spark, cosine, min_shared, budget
):
    rng = random.Random(5)
    users_by_item = defaultdict(set)
    for user, size in enumerate(
        [120, 110, 60, *[rng.randint(1, 12) for _ in range(200)]]
    ):
        for item in [*rng.sample(range(120), size), *[0] * (user % 2)]:
            users_by_item[item].add(user)
    expected = []
    for item, users in users_by_item.items():
        shared_counts = {
            other: len(users & other_users)
            for other, other_users in users_by_item.items()
            if other != item
        }
        scores = {
            other: count
            / math.sqrt(len(users) * len(users_by_item[other]) if cosine else 1)
            for other, count in shared_counts.items()
            if count >= min_shared
        }
        top_items = sorted(
            (-round(score, 9), other) for other, score in scores.items()
        )[:4]
        for position, (_, other) in enumerate(top_items, start=1):
            expected.append(
                (item, position, other, shared_counts[other], scores[other])
            )
    interactions = [
        (user, item) for item, users in users_by_item.items() for user in users
    ]
    df = spark.createDataFrame(interactions * 2, "user int, item long")
    assert_same_rows(
        top_cooccurring_items(
            df, 4, min_shared=min_shared, cosine=cosine, budget=budget
        ),
        expected,
    )


def test_cooccurrence_avoids_pair_explosion_for_users_with_every_item(spark):
    interactions_df = spark.range(100_000).select(
        explode(lit([1, 2])).alias("user"), col("id").alias("item")
    )
    result_df = top_cooccurring_items(interactions_df, 2, min_shared=2, cosine=True)
    counts_df = result_df.groupBy("position", "other", "shared", "score").count()
    assert_same_rows(
        counts_df,
        [
            (1, 0, 2, 1.0, 99_999),
            (1, 1, 2, 1.0, 1),
            (2, 1, 2, 1.0, 99_998),
            (2, 2, 2, 1.0, 2),
        ],
    )


def test_cooccurrence_avoids_pair_explosion_for_many_heavy_users(spark):
    interactions_df = spark.range(12_000).select(
        explode(sequence(lit(1), lit(200))).alias("user"), "id"
    )
    result_df = top_cooccurring_items(interactions_df.toDF("user", "item"), 1)
    assert_same_rows(
        result_df.groupBy("other", "shared").count(), [(0, 200, 11_999), (1, 200, 1)]
    )


def test_cooccurrence_is_exact_with_multiword_bitmasks_and_merged_baskets(spark):
    rng = random.Random(6)
    baskets = [rng.sample(range(40), 25) for _ in range(150)] + [
        rng.sample(range(45), 3) for _ in range(20)
    ] * 3
    pair_counts = Counter(
        pair for items in baskets for pair in itertools.permutations(items, 2)
    )
    top_items = {
        item: sorted((-n, b) for (a, b), n in pair_counts.items() if a == item)[:3]
        for item, _ in pair_counts
    }
    expected = [
        (item, rank, other, -n)
        for item in top_items
        for rank, (n, other) in enumerate(top_items[item], start=1)
    ]
    interactions = [
        (user, item) for user, items in enumerate(baskets) for item in items
    ]
    df = spark.createDataFrame(interactions, "user int, item int")
    assert_same_rows(
        top_cooccurring_items(df, 3, budget=WorkLimits(items_per_basket=8)).drop(
            "score"
        ),
        expected,
    )


@pytest.mark.parametrize("items_per_basket", [4, 256])
def test_recommendations_match_brute_force_scores(spark, items_per_basket):
    rng = random.Random(7)
    sizes = [90, 70, *(rng.randint(1, 4) for _ in range(300))]
    likes = [{int(120 * rng.random() ** 3) for _ in range(size)} for size in sizes]
    seen = [
        items | set(rng.sample(range(12), rng.choice([0, 1, 11]))) for items in likes
    ]
    pair_counts = Counter(
        pair for items in likes for pair in itertools.permutations(items, 2)
    )
    expected = []
    for user, items in enumerate(likes):
        scores = [
            (-sum(pair_counts[liked, item] for liked in items), item)
            for item in set(range(120)) - seen[user]
        ]
        expected += [
            (user, rank, item, -n)
            for rank, (n, item) in enumerate(sorted(scores)[:2], start=1)
            if n
        ]
    pairs = (
        [(user, item) for user, items in enumerate(item_sets) for item in items]
        for item_sets in (likes, seen)
    )
    input_dfs = (
        spark.createDataFrame(rows * 2, "user int, item int") for rows in pairs
    )
    assert_same_rows(recommend_items(*input_dfs, 2, items_per_basket), expected)


@pytest.fixture(scope="module")
def points():
    """Return a dense cluster, duplicate coordinates, evenly spaced points with distance ties, and sparse global points."""
    rng = random.Random(2)
    positions = [(rng.gauss(48, 0.02), rng.gauss(2, 0.02)) for _ in range(1000)] + [
        (48.0, 2.0)
    ] * 70
    positions += [(0.0, 179.99 + step / 1000 - 360 * (step > 10)) for step in range(20)]
    positions += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    rng.shuffle(positions)
    return [(index, *position) for index, position in enumerate(positions)]


def distance_km(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[1:], *b[1:]))
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(haversine))


def test_nearest_neighbours_match_brute_force(spark, points):
    expected = [(-1, None, None)]
    for point in points:
        _, nearest = min(
            (round(distance_km(point, other), 6), other)
            for other in points
            if other != point
        )
        expected.append((point[0], nearest[0], distance_km(point, nearest)))
    df = spark.createDataFrame(
        [*points, (-1, 48.0, None)], "id long, latitude double, longitude double"
    )
    assert_same_rows(spatial.find_nearest_neighbours(df), expected)


def test_nearest_neighbours_handle_single_point_and_duplicate_coordinates(spark):
    df = spark.range(3).withColumns({"latitude": lit(1.0), "longitude": lit(2.0)})
    assert_same_rows(
        spatial.find_nearest_neighbours(df.filter("id = 0")), [(0, None, None)]
    )
    assert_same_rows(
        spatial.find_nearest_neighbours(df), [(0, 1, 0.0), (1, 0, 0.0), (2, 0, 0.0)]
    )


def test_pairs_within_radius_match_brute_force_without_broadcasts(
    spark, points, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(spatial, "MAX_BROADCAST_ROWS", 0)
    pairs = (
        (a[0], b[0], distance_km(a, b)) for a, b in itertools.combinations(points, 2)
    )
    df = spark.createDataFrame(points, "id long, latitude double, longitude double")
    assert_same_rows(
        spatial.find_pairs_within_radius(df, 0.25),
        [pair for pair in pairs if round(pair[2], 6) <= 0.25],
    )


def test_overlap_avoids_pair_explosion_for_mixed_common_and_rare_labels(spark):
    labels = array(lit(-1), when(col("id") % 4 > 0, -2), floor(col("id") / 2))
    labels_df = (
        spark.range(100_000)
        .select("id", explode(labels))
        .dropna()
        .toDF("member", "label")
    )
    assert_same_rows(
        count_overlapping_members(labels_df).groupBy("sharers").count(),
        [(99_999, 100_000)],
    )


@pytest.mark.parametrize("common_from", [2, 10, 100])
def test_members_sharing_multiple_labels_are_counted_once(
    spark, monkeypatch, common_from
):
    monkeypatch.setattr(overlap, "COMMON_LABEL_CLASSES", common_from)
    rng = random.Random(9)
    labels = {
        member: set(rng.sample(range(60), rng.randint(1, 3))) | {member % 3}
        for member in range(80)
    }
    labels[80] = {999}
    expected = [
        (member, sum(bool(own & other) for other in labels.values()) - 1)
        for member, own in labels.items()
    ]
    rows = [(member, label) for member in labels for label in labels[member]]
    labels_df = spark.createDataFrame(rows, "member int, label int")
    assert_same_rows(
        count_overlapping_members(labels_df), [row for row in expected if row[1]]
    )


def test_overlap_avoids_pair_explosion_for_labels_shared_by_all_members(spark):
    labels_df = spark.range(ROWS).select(
        col("id").alias("member"), explode(lit(["a", "b"])).alias("label")
    )
    assert collect_rows(
        count_overlapping_members(labels_df).groupBy("sharers").count()
    ) == [(ROWS - 1, ROWS)]


def test_median_handles_odd_and_even_counts_duplicates_and_nulls(spark):
    groups = {
        "odd": [5, 1, 3],
        "even": [1, 2, 2, 9, 9, 9],
        "one": [-4, None],
        "none": [None],
    }
    groups["huge"] = [2**62, 2**62 + 2048]
    rows = [(name, value) for name in groups for value in groups[name]]
    df = spark.createDataFrame(rows, "name string, value long")
    expected = []
    for name, values in groups.items():
        non_null = [value for value in values if value is not None]
        summary = (
            (min(non_null), statistics.median(non_null)) if non_null else (None, None)
        )
        expected.append((name, len(values), len(non_null), *summary))
    assert_same_rows(median_summary(df, ["name"], "value"), expected)


def test_heavy_hitters_are_found_among_many_rare_keys(spark):
    key = (
        when(col("id") % 100 == 0, -1)
        .when(col("id") % 250 == 1, -2)
        .otherwise(col("id"))
    )
    result_df = find_heavy_hitters(
        spark.range(ROWS).select(key.alias("key")), ["key"], 0.01
    )
    assert collect_rows(result_df) == [(-1, ROWS // 100, ROWS)]


def test_intervals_merge_when_nested_or_within_max_gap(spark):
    intervals = [
        ("a", 0, 100, 1),
        ("a", 20, 21, 1),
        ("a", 110, 110, 1),
        ("a", 121, 121, 1),
    ]
    intervals += [("b", -5, -5, 1), ("b", 5, 5, 2)]
    df = spark.createDataFrame(intervals, "key string, first long, last long, n long")
    merged_df = merge_intervals(df, "key", "first", "last", 10, ["n"])
    assert_same_rows(merged_df, [("a", 0, 110, 3), ("a", 121, 121, 1), ("b", -5, 5, 3)])
