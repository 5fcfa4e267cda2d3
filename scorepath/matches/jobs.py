"""End-to-end jobs for match statistics."""

from pyspark.sql import DataFrame, SparkSession

from scorepath.matches.leaderboards import rank_players_by_mean_kills
from scorepath.matches.model import with_match_scores, typed
from scorepath.matches.players import kill_pairs, summarize_players
from scorepath.sources.delimited import read_csv
from scorepath.sources.tables import store_table


def player_stats_from_csv(
    spark: SparkSession, input_dir: str, output_dir: str, *, multiline: bool = False
) -> DataFrame:
    """Write and return the ``players`` table from match CSV files with headers. Empty names are read as null."""
    players = summarize_players(
        with_match_scores(read_csv(spark, input_dir, multiline=multiline))
    )
    report = players.select(
        "player_name", "games", "mean_kills", "frequent", "active_games", "total_score"
    )
    return store_table(report, f"{output_dir}/players")


def build_kill_report(
    match_stats: DataFrame, output_dir: str, k: int = 10
) -> DataFrame:
    """Write the distinct (player, kills) pairs to ``kill_pairs`` and return the top ``k`` players by mean kills.

    The raw rows are read and parsed once. The stored pairs include their counts, so later kill queries can run on
    this much smaller table.
    """
    return rank_players_by_mean_kills(
        store_table(kill_pairs(typed(match_stats)), f"{output_dir}/kill_pairs"), k
    )
