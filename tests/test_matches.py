"""Test the match jobs on inputs small enough to verify by hand."""

import pytest

from scorepath.matches import queries
from scorepath.matches.jobs import build_kill_report, player_stats_from_csv
from scorepath.matches.sql import EXACT_ACTIVE_PLAYERS
from scorepath.sources.delimited import read_csv
from tests.support import (
    assert_estimates_close,
    assert_same_rows,
    get_physical_plan,
    fetch_sql_rows,
)

MATCH_CSV = """\
player_name,player_kills,player_assists,player_dmg,player_dist_walk,team_placement
p1,3,1,250,900.5,1
p1,1,0,80,10,11
p1,0,0,0,0,51
p1,4,2,400,1200,2
"p2, the ""Bold\"\"",5.9,0,500,300,3
,2,0,100,0.5,101
"",0,0,0,0,102
,n/a,0,0,0,1
"""
QUOTED_PLAYER_NAME = 'p2, the "Bold"'


@pytest.fixture
def match_file(tmp_path):
    (tmp_path / "matches.csv").write_text(MATCH_CSV)
    return f"{tmp_path}/matches.csv"


def test_player_stats_accept_partial_schema_and_group_unnamed_players(
    spark, match_file, tmp_path
):
    player_stats_from_csv(spark, match_file, f"{tmp_path}/out")
    expected = [
        ("p1", 4, 2.0, True, 4, 5070),
        (QUOTED_PLAYER_NAME, 1, 5.0, False, 1, 1980),
        (None, 3, 1.0, False, 1, 290),
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/players"), expected)


def test_kill_report_ranks_all_players_and_writes_kill_pairs(
    spark, match_file, tmp_path
):
    leaderboard = build_kill_report(read_csv(spark, match_file), f"{tmp_path}/out")
    assert_same_rows(
        leaderboard,
        [
            (1, QUOTED_PLAYER_NAME, 5.0, 1, 1),
            (2, "p1", 2.0, 4, 4),
            (3, None, 1.0, 3, 3),
        ],
    )
    assert spark.read.parquet(f"{tmp_path}/out/kill_pairs").count() == 8


def test_active_player_estimates_are_within_five_percent(spark, small_data):
    assert_estimates_close(
        queries.approx_active_players(spark, small_data),
        fetch_sql_rows(small_data, EXACT_ACTIVE_PLAYERS),
    )


def test_mean_kills_query_prunes_unused_columns(spark, odd_data):
    plan = get_physical_plan(queries.mean_kills_per_player(spark, odd_data))
    assert "struct<player_kills:string,player_name:string>" in plan


def test_kill_overview_releases_cache(spark, odd_data):
    queries.kill_overview(spark, odd_data)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
