"""Six match queries that can be run individually on raw CSV files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from scorepath.matches.leaderboards import rank_players_by_mean_kills
from scorepath.matches.model import is_active, with_match_scores
from scorepath.matches.players import kill_pairs, summarize_players
from scorepath.sources.delimited import read_csv

QUERIES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "kill_pairs": kill_pairs,
    "means": lambda df: summarize_players(df).select(
        "player_name", "games", "mean_kills"
    ),
    "best": lambda df: rank_players_by_mean_kills(kill_pairs(df)).drop("kill_pairs"),
    "frequent": lambda df: summarize_players(df)
    .filter("frequent")
    .select("player_name", "games"),
    "active": lambda df: df.filter(is_active())
    .groupBy("player_name")
    .agg(count("*").alias("games")),
    "scores": lambda df: summarize_players(df).select(
        "player_name", "games", "total_score"
    ),
}


def run_match_query(
    spark: SparkSession,
    input_dir: str,
    query_name: str,
    *,
    kept_rows: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Run the named query on match CSV files with headers, parsing only the columns it needs.

    * ``kill_pairs``: the distinct pairs of player name and kill count.
    * ``means``, ``best``: mean kills for all players and for the top ten, respectively.
    * ``frequent``: the players with at least four games.
    * ``active``: per-player count of rows with a name or a positive walking distance; with ``kept_rows``, those rows.
    * ``scores``: each player's total score.
    """
    if query_name not in QUERIES:
        raise ValueError(
            f"The question {query_name!r} is none of {', '.join(QUERIES)}."
        )
    if kept_rows and query_name != "active":
        raise ValueError("Only the question active can deliver the rows that it keeps.")
    scored_df = with_match_scores(read_csv(spark, input_dir, multiline=multiline))
    return (
        scored_df.filter(is_active()) if kept_rows else QUERIES[query_name](scored_df)
    )
