"""Check the full output of the more complex queries against hand-computed results on a small synthetic dataset."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from scorepath.cli import discover_queries
from tests.odd_rows import to_arrow_table, make_match_row, make_trip
from tests.support import assert_same_rows

FEBRUARY_START_SECONDS = 31 * 86_400
TENTH = date(2021, 12, 10)
ELEVENTH = date(2021, 12, 11)
KM_PER_MILLIDEGREE = 0.11119492664455873


def make_review_line(user_id: str, *reviews: tuple) -> str:
    entries = [
        {
            "item_id": item,
            "helpful": f"{votes} readers call this useful",
            "recommend": recommend,
            "review": user_id + item,
        }
        for item, recommend, votes in reviews
    ]
    return repr({"user_id": user_id, "reviews": entries})


TABLES = {
    "movies": [(1, "A", "X"), (2, "B", "X|Y"), (3, "C", "Y"), (4, "D", "X")],
    "movie_users": [
        (1, "F", 25, 7, None),
        (2, None, 25, 7, None),
        (3, "M", 1, 1, None),
    ],
    "ratings": [
        (1, 1, 5, 0),
        (1, 3, 1, FEBRUARY_START_SECONDS),
        *[(2, 2, 4, FEBRUARY_START_SECONDS)] * 3,
        (2, 4, None, 0),
        (9, 1, 1, 0),
        (3, 9, 1, 0),
    ],
    "trips": [
        make_trip(
            "1",
            "A",
            "B",
            "2021-12-10 08:00:00",
            "2021-12-10 09:00:00",
            start_lat="0",
            start_lng="0",
        ),
        make_trip(
            "2",
            "A",
            "B",
            "2021-12-10 08:30:00",
            "2021-12-11 00:00:00",
            end_lat="0.004",
            end_lng="0",
        ),
        make_trip("3", "B", "A", "2021-12-10 09:00:00", "2021-12-11 00:00:01"),
        make_trip("4", "C", "C", "2021-12-10 10:00:00", "2021-12-10 10:05:00"),
        *[make_trip("5", None, "Z", start_lat="0.002", start_lng="0")] * 2,
        make_trip(
            "6",
            None,
            None,
            start_lat="0.007",
            start_lng="0",
            end_lat="0.009",
            end_lng="0",
        ),
    ],
    "match_stats": [
        *(
            make_match_row("p", kills, f"{day}-12-2021")
            for kills, day in [("1", 3), ("2", 4), ("3", 10), ("x", 10)]
        ),
        *(
            make_match_row("q", "5", team_size=size, team_id="2", team_placement="41")
            for size in "1112"
        ),
        make_match_row("r", None, team_id="3"),
        make_match_row("s", "0", team_id="4", team_placement="2"),
        make_match_row("s", "0", team_id="5", team_placement="2"),
    ],
    "review_lines": [
        (
            1,
            make_review_line(
                "u", ("a", True, "2 of 9"), ("b", True, "0 of 3"), ("a", True, "2 of 3")
            ),
        ),
        (
            2,
            make_review_line(
                "v", ("a", True, "1,000 of 1,200"), ("c", False, "5 of 4")
            ),
        ),
        (3, make_review_line("w", ("d", False, "1,0 of 20"))),
    ],
}
EXPECTED = {
    "genre_taste_by_demographic": [
        *(
            ("X", *segment, 5, 2, 17 / 4)
            for segment in [("all", None), ("age", "25"), ("occupation", "7")]
        ),
        *(
            ("Y", *segment, 4, 2, 13 / 4)
            for segment in [("all", None), ("age", "25"), ("occupation", "7")]
        ),
        *[("X", "gender", "F", 1, 1, 5.0), ("X", "gender", None, 4, 1, 4.0)],
        *[("Y", "gender", "F", 1, 1, 1.0), ("Y", "gender", None, 3, 1, 4.0)],
    ],
    "monthly_genre_trend": [
        ("X", "1970-01", 1, 5, 5),
        ("X", "1970-02", 3, 4, 17 / 4),
        ("Y", "1970-02", 4, 3.25, 3.25),
    ],
    "movie_rank_shift": [
        (1, 1, 5.0, 35 / 11, 1, 2, -1),
        (2, 3, 4.0, 42 / 13, 2, 1, 1),
        (3, 1, 1.0, 31 / 11, 3, 3, 0),
        (4, 1, None, None, 4, 4, 0),
    ],
    "threshold_recommendations_all_users": [
        (1, 3.0, 4, 2, "1,2"),
        (2, 4.0, 4, 2, "1,2"),
        (3, None, 0, 0, None),
    ],
    "genre_affinity_recommendations": [
        (1, 1, "X", 2, 42 / 13),
        (2, 1, "X", 1, 35 / 11),
    ],
    "daily_top_stations": [
        *[(TENTH, "incoming", 1, "B", 2), (TENTH, "incoming", 2, "C", 1)],
        *[(TENTH, "outgoing", 1, "A", 2), (TENTH, "outgoing", 2, "C", 1)],
    ],
    "station_degrees": [("A", 1, 2, -1, 1), ("B", 2, 1, 1, 1), ("C", 1, 1, 0, 0)],
    "station_rebalancing": [
        *[
            ("A", TENTH, 2, 0, -2, 2),
            ("B", TENTH, 1, 1, 0, 0),
            ("C", TENTH, 1, 1, -1, 1),
        ],
        *[("A", ELEVENTH, 0, 1, 0, 0), ("B", ELEVENTH, 0, 1, 0, 0)],
    ],
    "dropped_trip_recovery": [
        ("5", "A", "Z", 2 * KM_PER_MILLIDEGREE, None, True),
        ("6", "B", None, 3 * KM_PER_MILLIDEGREE, None, False),
    ],
    "qualified_leaderboards": [
        ("all", 1, "q", 4, 5.0),
        ("all", 2, "p", 4, 2.0),
        ("solo", 1, "p", 4, 2.0),
    ],
    "team_match_results": [
        *[
            ("m", "1", 4, 1, 6, 3600, 2),
            ("m", "2", 4, 41, 20, 4400, 1),
            ("m", "3", 1, 1, None, None, None),
        ],
        *[("m", "4", 1, 2, 0, 990, 3), ("m", "5", 1, 2, 0, 990, 3)],
    ],
    "player_recent_form": [
        *[
            ("p", date(2021, 12, 3), 1, 1, 1.0),
            ("p", date(2021, 12, 4), 1, 2, 1.5),
            ("p", TENTH, 2, 3, 2.5),
        ],
        *[("q", TENTH, 4, 4, 5.0), ("r", TENTH, 1, 1, None), ("s", TENTH, 2, 2, 0.0)],
    ],
    "reviewed_item_ranking": [
        *[("a", 1, 3, 3, 29 / 39), ("b", 2, 1, 1, 23 / 33)],
        *[("c", 3, 1, 0, 20 / 33), ("d", 4, 1, 0, 20 / 33)],
    ],
    "review_overlap_profile": [
        ("user", 1, 1, 0),
        ("user", 2, 2, 2),
        ("item", 1, 3, 2),
        ("item", 2, 1, 1),
    ],
    "user_game_suggestions": [("v", 1, "b", 1)],
    "most_helpful_reviews": [
        ("a", 1, 2, "v", 1000, 1200, "True", "va"),
        ("a", 2, 1, "u", 2, 3, "True", "ua"),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for table_name, rows in TABLES.items():
        pq.write_table(
            to_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, folder, name):
    assert_same_rows(discover_queries()[name](spark, folder), EXPECTED[name])
