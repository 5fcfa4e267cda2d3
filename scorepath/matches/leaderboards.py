"""Player leaderboards and per-match team rankings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, explode, lit, when

from scorepath.functions.scores import score_sort_key
from scorepath.matches.model import is_active
from scorepath.matches.players import DEFAULT_MIN_GAMES, summarize_players
from scorepath.operators.ranking import top_k, top_k_per_group, with_rank

LEADERBOARD_BY_TEAM_SIZE = {1: "solo", 2: "duo", 4: "squad"}


def _order_by_mean_kills_desc() -> list[Column]:
    return [
        score_sort_key(col("mean_kills")).desc_nulls_last(),
        asc_nulls_last("player_name"),
    ]


def rank_players_by_mean_kills(kill_pairs: DataFrame, k: int | None = 10) -> DataFrame:
    """Return the top ``k`` players by mean kills, with no minimum game count.

    Expects the output of :func:`~scorepath.matches.players.kill_pairs`.
    """
    kills = col("player_kills")
    games = col("games")
    players = kill_pairs.groupBy("player_name").agg(
        (F.sum(kills * games) / F.sum(when(kills.isNotNull(), games))).alias(
            "mean_kills"
        ),
        F.sum(games).alias("games"),
        count("*").alias("kill_pairs"),
    )
    return top_k(players, _order_by_mean_kills_desc(), k).select(
        "position", *players.columns
    )


def rank_qualified_players(
    df: DataFrame, k: int = 10, min_games: int = DEFAULT_MIN_GAMES
) -> DataFrame:
    """Return the top ``k`` players by mean kills for each ``board``: ``all`` and one per team size.

    A player needs at least ``min_games`` active games on a board to qualify for it.
    """
    boards = lit(["all"])
    for team_size, board in LEADERBOARD_BY_TEAM_SIZE.items():
        boards = when(col("team_size") == team_size, lit(["all", board])).otherwise(
            boards
        )
    entries = df.filter(is_active()).withColumn("board", explode(boards))
    players = entries.groupBy("board", "player_name").agg(
        count("*").alias("games"), avg("player_kills").alias("mean_kills")
    )
    qualified = players.filter(
        (col("games") >= min_games) & col("mean_kills").isNotNull()
    )
    ranked = top_k_per_group(qualified, ["board"], _order_by_mean_kills_desc(), k)
    return ranked.select("board", "position", "player_name", "games", "mean_kills")


def rank_players_by_score(df: DataFrame) -> DataFrame:
    """Rank all players by total score. Ties share the same ``score_rank``."""
    totals = summarize_players(df).select(
        "player_name", "games", "scored_games", "total_score"
    )
    return with_rank(totals, "total_score", "player_name", "score_rank")


def compute_team_results(df: DataFrame) -> DataFrame:
    """Aggregate player count, placement, kills and score per team, and rank the teams by score within each match."""
    members = df.dropna(subset=["match_id", "team_id"])
    teams = members.groupBy("match_id", "team_id").agg(
        count("*").alias("players"),
        F.min("team_placement").alias("placement"),
        F.sum("player_kills").alias("kills"),
        F.sum("match_score").alias("team_score"),
    )
    ranked = with_rank(
        teams, "team_score", "team_id", "score_rank", ["match_id"], keys_like=members
    )
    return ranked.withColumn("score_rank", col("score_rank").cast("int"))
