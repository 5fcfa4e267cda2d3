"""Predefined match queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from scorepath.matches import jobs, leaderboards, players
from scorepath.matches.model import PARSERS, is_active, with_match_scores
from scorepath.plans.lineage import cached, materialize, new_scratch_path
from scorepath.sources.tables import read_table

_ROW_KEY_COLUMNS = ["match_id", "player_name"]


def match_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's numeric columns, parsed from strings."""
    return _rows(spark, data_dir).select(
        *_ROW_KEY_COLUMNS, *(name for name in PARSERS if name != "match_date")
    )


def placement_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's score for its team placement."""
    return _rows(spark, data_dir).select(
        *_ROW_KEY_COLUMNS, "team_placement", "placement_score"
    )


def match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's total match score."""
    return _rows(spark, data_dir).select(*_ROW_KEY_COLUMNS, "match_score")


def match_row_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's scores and the metrics they are computed from."""
    metric_columns = ["player_kills", "player_assists", "player_dmg", "team_placement"]
    return _rows(spark, data_dir).select(
        *_ROW_KEY_COLUMNS, *metric_columns, "placement_score", "match_score"
    )


def active_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that have a player name or a positive walking distance."""
    return (
        _rows(spark, data_dir)
        .filter(is_active())
        .select("match_id", "team_id", "player_name", "player_dist_walk")
    )


def active_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kills and scores of :func:`active_match_rows`."""
    return (
        _rows(spark, data_dir)
        .filter(is_active())
        .select(*_ROW_KEY_COLUMNS, "player_kills", "match_score")
    )


def distinct_player_kills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of player and per-match kill count."""
    return players.kill_pairs(_rows(spark, data_dir)).drop("games")


def mean_kills_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's mean kills and game count."""
    return players.summarize_players(_rows(spark, data_dir)).select(
        "player_name", "mean_kills", "games"
    )


def frequent_players(
    spark: SparkSession, data_dir: str, min_games: int = players.DEFAULT_MIN_GAMES
) -> DataFrame:
    """Return the players with at least ``min_games`` rows."""
    return (
        players.summarize_players(_rows(spark, data_dir), min_games)
        .filter("frequent")
        .select("player_name", "games")
    )


def player_total_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's total score."""
    return players.summarize_players(_rows(spark, data_dir)).select(
        "player_name", "total_score"
    )


def player_score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all players by total score."""
    return leaderboards.rank_players_by_score(_rows(spark, data_dir))


def top_players(
    spark: SparkSession, data_dir: str, k: int = 10, output_dir: str | None = None
) -> DataFrame:
    """Return the top ``k`` players by mean kills, writing the distinct (player, kills) pairs as a side effect."""
    return jobs.build_kill_report(
        read_table(spark, data_dir, "match_stats"),
        output_dir or new_scratch_path(spark, "kills"),
        k,
    )


def kill_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of kill metrics, temporarily caching the input so it is read only once."""
    with cached(_rows(spark, data_dir).select("player_name", "player_kills")) as df:
        pairs = players.kill_pairs(df)
        best_mean_kills = leaderboards.rank_players_by_mean_kills(pairs, 1).agg(
            F.max("mean_kills")
        )
        overview = df.agg(
            count("*").alias("games"), avg("player_kills").alias("mean_kills")
        )
        metrics = {
            "kill_pairs": pairs.agg(count("*")).scalar(),
            "best_mean_kills": best_mean_kills.scalar(),
        }
        return materialize(overview.withColumns(metrics))


def qualified_leaderboards(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` qualified players by mean kills, overall and per team size."""
    return leaderboards.rank_qualified_players(_rows(spark, data_dir), k)


def team_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the teams in each match by the sum of their players' scores."""
    return leaderboards.compute_team_results(_rows(spark, data_dir))


def player_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's mean kills over a rolling 7-day window."""
    return players.compute_rolling_player_stats(_rows(spark, data_dir))


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct player count per day and per rolling 7-day window."""
    return players.estimate_active_players(_rows(spark, data_dir))


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_match_scores(read_table(spark, data_dir, "match_stats"))
