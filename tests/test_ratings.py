"""Test the rating jobs on a dataset small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from scorepath.operators import joins
from scorepath.ratings import queries, rankings
from scorepath.ratings.audit import audit_join
from scorepath.ratings.files import load_rating_files
from scorepath.ratings.merging import MovieDimension, CurrentRatings
from scorepath.ratings.model import RatingTables
from scorepath.ratings.questions import answer
from scorepath.ratings.recommendations import facts_above_user_mean
from scorepath.ratings.report import build_report_from_files
from scorepath.ratings.requests import (
    handle_genre_requests,
    handle_recommendation_requests,
)
from scorepath.ratings.sql import EXACT_GENRE_AUDIENCE
from scorepath.ratings.store import RatingStore
from scorepath.sources import schemas
from tests.support import (
    assert_estimates_close,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    fetch_sql_rows,
)

MOVIES = [
    (1, "One", "Comedy"),
    (2, "Twö", "Comedy|Drama"),
    (3, "Three", "Drama"),
    (4, "Four", "Western"),
]
USERS = [(user_id, "F", 25, 1, "00501") for user_id in range(1, 6)]
RATINGS = [
    (1, 1, 5, 0),
    (1, 2, 4, 0),
    (2, 2, 4, 0),
    (3, 2, 5, 0),
    (4, 2, 5, 0),
    (2, 3, 1, 0),
    (99, 3, 5, 86400),
]


@pytest.fixture(scope="module")
def tables(spark):
    table_specs = (
        (MOVIES, schemas.MOVIES_SCHEMA),
        (USERS, schemas.USERS_SCHEMA),
        (RATINGS, schemas.RATINGS_SCHEMA),
    )
    return RatingTables(*(spark.createDataFrame(*spec) for spec in table_specs))


@pytest.fixture
def delivery(tmp_path):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    # Synthetic test data: a duplicate user and one malformed line per file.
    extras = {
        "movies.dat": ["::No id::Drama"],
        "users.dat": ["4::M::::::", "x::F::1::1::1"],
        "ratings.dat": ["1::2"],
    }
    for (file_name, extra_lines), rows in zip(extras.items(), (MOVIES, USERS, RATINGS)):
        lines = ["::".join(map(str, row)) for row in rows] + extra_lines
        (input_dir / file_name).write_text("\n".join(lines), encoding="latin-1")
    return input_dir


def make_lines_df(spark, *lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")


def test_bayesian_average_ranks_many_good_ratings_above_one_perfect_rating(tables):
    scores_df = rankings.with_scores(tables.movie_totals())
    smoothed_df = rankings.best_movies(scores_df, k=None).select(
        "position", "movie_id", "bayesian_avg"
    )
    assert_same_rows(smoothed_df, [(1, 2, 48 / 14), (2, 1, 35 / 11), (3, 3, 31 / 11)])
    assert_same_rows(
        rankings.best_movies(scores_df, 2, by="avg_rating").select(
            "position", "movie_id"
        ),
        [(1, 1), (2, 2)],
    )


def test_genre_means_are_weighted_by_rating_count(tables):
    assert_same_rows(
        rankings.best_genres(tables.movie_totals()),
        [("Comedy", 1, 5, 4.6), ("Drama", 2, 5, 3.8)],
    )


def test_facts_above_user_mean_keeps_duplicates_and_requires_user_ratings(tables):
    assert_same_rows(
        facts_above_user_mean(tables, 1), [(1, "One"), (2, "Twö"), (2, "Twö")]
    )
    assert collect_rows(facts_above_user_mean(tables, 5)) == []


def test_user_requests_are_validated(tables):
    responses_df = handle_recommendation_requests(
        tables, [" +1\n", "5", "99", "1.0", "9" * 30]
    )
    unknown = [
        (request, 0, "unknown_user", None, None, None)
        for request in ("99", "1.0", "9" * 30)
    ]
    known = [
        ("+1", 1, "ok", 4.5, 1, "One"),
        ("+1", 2, "ok", 4.5, 2, "Twö"),
        ("5", 0, "no_ratings", None, None, None),
    ]
    assert_same_rows(responses_df, known + unknown)


def test_unrated_genre_returns_no_rows_and_unknown_genre_lists_available_genres(tables):
    responses_df = handle_genre_requests(tables, ["Western", "comedy"]).select(
        "request", "answer", "position", "genre"
    )
    available = enumerate(["Comedy", "Drama", "Western"], start=1)
    assert_same_rows(
        responses_df, [("comedy", "available", *entry) for entry in available]
    )


def test_report_reads_files_and_counts_duplicate_user_twice(spark, delivery):
    report_df = build_report_from_files(
        spark, str(delivery), "Drama", 1, k=1, encoding="ISO-8859-1"
    )
    best = (1, 2, "Twö", None, 5, 53 / 15)
    worst = (1, 3, "Three", None, 1, 31 / 11)
    expected = [
        ("best_movies", *best),
        ("best_in_genre", *best),
        ("worst_movies", *worst),
        ("worst_in_genre", *worst),
    ]
    expected += [
        ("best_genres", 1, None, None, "Comedy", 6, 28 / 6),
        ("recommended", 1, 1, "One", None, None, None),
    ]
    assert_same_rows(report_df, expected)


def test_report_warns_on_unknown_genre_and_user(spark, delivery, caplog):
    report_df = build_report_from_files(spark, str(delivery), "Opera", 99)
    assert {row.question for row in report_df.collect()} == {
        "best_movies",
        "worst_movies",
        "best_genres",
    }
    assert "'Opera'" in caplog.text and "id 99" in caplog.text


def test_load_casts_columns_and_rejects_malformed_lines(spark, delivery, tmp_path):
    (delivery / "notes.txt").write_text("hello")
    loaded = load_rating_files(
        spark, str(delivery), f"{tmp_path}/tables", encoding="ISO-8859-1"
    )
    assert collect_rows(loaded.movies.filter("movie_id = 2")) == [
        (2, 2, "Twö", ["Comedy", "Drama"])
    ]
    assert (
        str(loaded.ratings.agg(F.max("rated_at")).first()[0]) == "1970-01-02 00:00:00"
    )
    expected = [
        (5, "movies.dat", "missing_id"),
        (7, "users.dat", "bad_integer"),
        (8, "ratings.dat", "field_count"),
    ]
    assert_same_rows(
        loaded.rejected.drop("line"), [*expected, (1, "notes.txt", "unknown_file")]
    )
    assert loaded.outcomes().count() == 21


def test_audit_writes_rows_dropped_by_join(spark, tables, tmp_path):
    audit_join(tables, f"{tmp_path}/dropped")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/dropped")) == [
        (99, 3, 5, 86400, "unknown_user")
    ]


def test_ratings_merge_is_idempotent(spark, tmp_path):
    initial_df = spark.createDataFrame(
        [(1, 1, 2, 10), (1, 2, 2, 10), (1, 3, 2, 10), (1, 4, 2, None)],
        schemas.RATINGS_SCHEMA,
    )
    lines_df = make_lines_df(
        spark,
        "1::1::5::9",
        "1::2::5::10",
        "1::3::1::11",
        "1::3::4::11",
        "1::4::::-5",
        "2::1::3::",
        "bad",
    )
    expected_rows = [
        (1, 1, 2, 10),
        (1, 2, 2, 10),
        (1, 3, 4, 11),
        (1, 4, None, -5),
        (2, 1, 3, None),
    ]
    for actions in (["kept", "kept", "updated", "updated", "inserted"], ["kept"] * 5):
        table = CurrentRatings(spark, str(tmp_path))
        table.initialize(initial_df)
        assert_same_rows(
            table.merge(lines_df),
            [(*row, action) for row, action in zip(expected_rows, actions)],
        )
    assert collect_rows(table.quarantine.read().drop("delivery")) == [
        (6, "ratings.dat", "field_count", "bad")
    ]


def test_movie_dimension_initializes_on_merge_and_keeps_last_line_per_key(
    spark, tmp_path
):
    dimension = MovieDimension(spark, str(tmp_path))
    dimension.merge(make_lines_df(spark, "1::A::X", "2::B::", "3::C::Z"))
    merged_df = dimension.merge(make_lines_df(spark, "1::A::X", "1::::Y", "2::B::"))
    assert_same_rows(
        merged_df,
        [
            (1, None, "Y", "updated"),
            (2, "B", None, "unchanged"),
            (3, "C", "Z", "untouched"),
        ],
    )


def test_store_supports_initial_load_idempotent_merge_and_queries(
    spark, delivery, tmp_path
):
    store_dir = tmp_path / "store"
    updates_dir = tmp_path / "later"
    load_rating_files(spark, str(delivery), str(store_dir), encoding="ISO-8859-1")
    store = RatingStore(spark, str(store_dir))
    assert_same_rows(
        answer(store.tables(), "best_movies", k=1), [(1, 2, "Twö", 5, 4.6, 53 / 15)]
    )

    updates_dir.mkdir()
    (updates_dir / "movies.dat").write_text(
        "5::Misérables::Drama\n1::One::Comedy\nbroken", encoding="latin-1"
    )
    (updates_dir / "users.dat").write_text("99::F::1::1::1")
    (updates_dir / "ratings.dat").write_text("1::5::1::7\n2::5::1::7\n2::3::2::9")
    (updates_dir / "notes.txt").write_text("hello")
    store.merge(str(updates_dir), encoding="ISO-8859-1")
    files = sorted(store_dir.rglob("*"))
    store.merge(str(updates_dir), encoding="ISO-8859-1")
    assert sorted(store_dir.rglob("*")) == files

    drama_rows = [
        (1, 5, "Misérables", 2, 1.0, 32 / 12),
        (2, 3, "Three", 2, 3.5, 37 / 12),
        (3, 2, "Twö", 4, 4.5, 48 / 14),
    ]
    assert_same_rows(
        answer(store.tables(), "worst_in_genre", genre="Drama"), drama_rows
    )
    assert_same_rows(
        answer(store.tables(), "recommended", user_id=99),
        [(1, 1, "One"), (2, 2, "Twö"), (3, 3, "Three")],
    )
    rejected_rows = [
        ("movies.dat", "field_count", "broken"),
        ("notes.txt", "unknown_file", "hello"),
    ]
    assert_same_rows(
        store.quarantine.read().select("file_name", "status", "line"), rejected_rows
    )


def test_undecodable_line_is_quarantined_without_corrupting_title(
    spark, tables, delivery, tmp_path
):
    store = RatingStore(spark, f"{tmp_path}/store")
    with pytest.raises(ValueError, match="Nothing has been loaded"):
        store.tables()
    store.initialize(tables)
    merged_df = store.merge_file(f"{delivery}/movies.dat", "movies.dat")
    assert collect_rows(merged_df.filter("movie_id = 2")) == [
        (2, "Twö", "Comedy|Drama", "untouched")
    ]
    assert_same_rows(
        store.quarantine.read().select("line_id", "status"),
        [(2, "undecodable"), (5, "missing_id")],
    )


def test_rating_facts_samples_ratings_once(
    spark, small_data, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(joins, "NEGLIGIBLE_BYTES", 0)
    calls = []
    original_sample = type(spark.range(0)).sample
    monkeypatch.setattr(
        type(spark.range(0)),
        "sample",
        lambda *args, seed: calls.append(args) or original_sample(*args, seed),
    )
    assert "SortMergeJoin" in get_physical_plan(queries.rating_facts(spark, small_data))
    assert len(calls) == 1


def test_genre_filter_is_applied_before_shuffle(spark, odd_data):
    pre_shuffle_plan = get_physical_plan(
        queries.top_movies_by_genre(spark, odd_data)
    ).rpartition("Exchange hash")[2]
    assert pre_shuffle_plan.index(
        "BroadcastHashJoin [user_id"
    ) < pre_shuffle_plan.index("BroadcastHashJoin [movie_id")


def test_audience_estimates_are_within_five_percent(spark, small_data):
    assert_estimates_close(
        queries.approx_genre_audience(spark, small_data),
        fetch_sql_rows(small_data, EXACT_GENRE_AUDIENCE),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_data):
    assert "struct<user_id:bigint,movie_id:bigint,rating:int>" in get_physical_plan(
        queries.top_movies(spark, odd_data)
    )
    assert "EqualTo(user_id,1)" in get_physical_plan(
        queries.ratings_of_user(spark, odd_data)
    )
