"""Parsing and scoring of match data, with one row per player and match.

Players are identified by exact ``player_name``. Rows without a name are kept: null is treated as one separate player.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from scorepath.functions.numbers import parse_decimal, parse_truncated_int
from scorepath.functions.scores import MatchPoints, match_score, placement_score
from scorepath.functions.times import parse_time

PARSERS = {
    "match_date": parse_time,
    "game_size": parse_truncated_int,
    "team_size": parse_truncated_int,
    "player_assists": parse_truncated_int,
    "player_knockdowns": parse_truncated_int,
    "player_dist_ride": parse_decimal,
    "player_dist_walk": parse_decimal,
    "player_dmg": parse_truncated_int,
    "player_kills": parse_truncated_int,
    "player_survive_time": parse_decimal,
    "team_placement": parse_truncated_int,
}


def typed(match_stats: DataFrame) -> DataFrame:
    """Parse the timestamp and numeric string columns that are present. Invalid values become null."""
    columns_to_parse = [name for name in PARSERS if name in match_stats.columns]
    return match_stats.withColumns(
        {name: PARSERS[name](name) for name in columns_to_parse}
    )


def with_match_scores(
    match_stats: DataFrame, points: MatchPoints = MatchPoints()
) -> DataFrame:
    """Parse the rows with :func:`typed` and add ``placement_score`` and the total ``match_score``."""
    placement = col("team_placement")
    combat_stats = col("player_assists"), col("player_kills"), col("player_dmg")
    return typed(match_stats).withColumns(
        {
            "placement_score": placement_score(placement, points),
            "match_score": match_score(placement, *combat_stats, points),
        }
    )


def has_player_name() -> Column:
    """Return a filter condition for rows whose player name is neither null nor empty."""
    return col("player_name") != ""


def is_active() -> Column:
    """Return a filter condition for parsed rows that have a player name or a positive walking distance."""
    return has_player_name() | (col("player_dist_walk") > 0)
