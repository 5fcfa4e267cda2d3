"""Tests that load, merge and query parallelism scales with store size, and that queries share a single scan."""

from scorepath.ratings.model import RatingTables
from scorepath.ratings.questions import QUERY_NAMES, answer
from scorepath.ratings.store import RatingStore
from scorepath.sources import schemas
from tests.scaling.conftest import NUM_RATINGS
from tests.scaling.usage import measured
from tests.support import assert_same_rows, collect_rows


def test_store_operations_are_distributed_across_tasks(
    spark, many_ratings, outgrown_session, tmp_path
):
    with measured(spark) as usage:
        store = RatingStore(spark, f"{tmp_path}/store")
        store.initialize(RatingTables.read(spark, many_ratings))
        (tmp_path / "delivery").mkdir()
        (tmp_path / "delivery/ratings.dat").write_text(
            "".join(f"{user}::7::5::1700000000\n" for user in range(500))
        )
        store.merge(f"{tmp_path}/delivery")
        assert answer(store.tables(), "best_movies").first().movie_id == 7
    assert usage.most_rows_in_a_task < NUM_RATINGS / 2


def test_queries_share_single_ratings_scan(
    spark, many_ratings, without_broadcasts, tmp_path
):
    store = RatingStore(spark, str(tmp_path))
    store.initialize(RatingTables.read(spark, many_ratings))
    with measured(spark) as usage:
        tables = store.tables(share_totals=True)
        for query_name in ("best_movies", "worst_movies", "best_genres"):
            assert len(answer(tables, query_name).collect()) == 10
    assert usage.scanned_rows < 1.5 * NUM_RATINGS


def test_store_profile_flags_hot_user_and_movie_keys(
    spark, salting_small_tables, tmp_path
):
    ratings = spark.range(10_000).selectExpr(
        "IF(id % 5 = 0, -1, id) user_id",
        "IF(id % 5 = 1, -1, id) movie_id",
        "3 rating",
        "id rated_at",
    )
    movies, users = (
        spark.createDataFrame([], schema)
        for schema in (schemas.MOVIES_SCHEMA, schemas.USERS_SCHEMA)
    )
    store = RatingStore(spark, str(tmp_path))
    store.initialize(RatingTables(movies, users, ratings))
    profile = store.tables().profile
    for key in ("user_id", "movie_id"):
        assert collect_rows(
            ratings.filter(profile.hot(key).is_hot).select(key).distinct()
        ) == [(-1,)]


def test_shared_totals_preserve_results_with_nulls_and_duplicate_ids(spark, tmp_path):
    # All rows and incoming batch lines, including the malformed line, are synthetic test data.
    movies = [
        (1, "One", "A|A|"),
        (2, None, "B"),
        (2, None, "B"),
        (3, "Three", None),
        (None, "No id", "A"),
    ]
    users = [(user, None, None, None, None) for user in (1, 2, 2, None)]
    ratings = [
        (1, 1, 5, 1),
        (1, 1, 5, 1),
        (2, 1, None, 1),
        (1, 2, 2, None),
        (2, 3, None, 1),
        (None, 1, 1, 1),
    ]
    dfs = map(
        spark.createDataFrame,
        (movies, users, ratings),
        (schemas.MOVIES_SCHEMA, schemas.USERS_SCHEMA, schemas.RATINGS_SCHEMA),
    )
    store = RatingStore(spark, f"{tmp_path}/store")
    store.initialize(RatingTables(*dfs))
    (tmp_path / "delivery").mkdir()
    (tmp_path / "delivery/ratings.dat").write_text(
        "1::2::4::9\n7::1::1::9\n::1::1::9\n"
    )
    store.merge(f"{tmp_path}/delivery")
    shared = store.tables(share_totals=True)
    baseline = RatingTables(shared.movies, shared.users, shared.ratings)
    assert_same_rows(
        answer(shared, "best_genres"),
        [("", 1, 2, 5.0), ("A", 2, 4, 5.0), ("B", 3, 2, 4.0)],
    )
    for query_name in QUERY_NAMES:
        expected = collect_rows(answer(baseline, query_name, genre="B", user_id=1))
        assert expected
        assert_same_rows(answer(shared, query_name, genre="B", user_id=1), expected)
