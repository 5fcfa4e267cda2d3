"""Per-player statistics computed from parsed or scored match rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
    unix_date,
    when,
)

from scorepath.matches.model import is_active, has_player_name

DEFAULT_MIN_GAMES = 4  # Minimum games for a player to count as frequent
DAYS_PER_WEEK = 7


def player_aggregates() -> list[Column]:
    """Return aggregates for scored rows. ``games`` counts all rows; ``mean_kills`` and ``total_score`` ignore nulls."""
    return [
        count("*").alias("games"),
        avg("player_kills").alias("mean_kills"),
        F.sum("match_score").alias("total_score"),
    ]


def summarize_players(rows: DataFrame, min_games: int = DEFAULT_MIN_GAMES) -> DataFrame:
    """Compute :func:`player_aggregates`, ``active_games``, ``scored_games`` and the ``frequent`` flag per player.

    Select only the columns you need, so column pruning can skip reading and parsing unused inputs.
    """
    counts = [
        count_if(is_active()).alias("active_games"),
        count("match_score").alias("scored_games"),
    ]
    return (
        rows.groupBy("player_name")
        .agg(*player_aggregates(), *counts)
        .withColumn("frequent", col("games") >= min_games)
    )


def kill_pairs(rows: DataFrame) -> DataFrame:
    """Count the ``games`` for each distinct pair of ``player_name`` and ``player_kills``."""
    return rows.groupBy("player_name", "player_kills").agg(count("*").alias("games"))


def compute_rolling_player_stats(
    rows: DataFrame, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Compute games per player and ``day`` played, plus games and mean kills over a trailing window of ``days`` days.

    The window runs over daily totals, so even a name that many people share has only one row per day.
    """
    daily = rows.groupBy(
        "player_name", col("match_date").cast("date").alias("day")
    ).agg(
        count("match_date").alias("games"),
        F.sum("player_kills").alias("kills"),
        count("player_kills").alias("counted"),
    )
    window = (
        Window.partitionBy("player_name")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    return daily.filter(col("games") > 0).select(
        "player_name",
        "day",
        "games",
        F.sum("games").over(window).alias("week_games"),
        try_divide(F.sum("kills").over(window), F.sum("counted").over(window)).alias(
            "week_mean_kills"
        ),
    )


def estimate_active_players(
    rows: DataFrame, days: int = DAYS_PER_WEEK, precision_bits: int = 14
) -> DataFrame:
    """Count games per ``day``, and estimate distinct players for that day and a trailing window of ``days`` days.

    Only named players are counted. Each day is aggregated into one HyperLogLog sketch, and the rolling estimate comes
    from the union of the daily sketches.
    """
    daily = rows.filter(has_player_name()).groupBy(
        col("match_date").cast("date").alias("played")
    )
    name_sketch = hll_sketch_agg("player_name", precision_bits)
    daily = daily.agg(count("match_date").alias("games"), name_sketch.alias("names"))
    exploded = daily.filter(col("games") > 0).withColumn(
        "age", explode(lit(list(range(days))))
    )
    is_same_day = col("age") == 0
    weekly = exploded.groupBy(date_add("played", "age").alias("day")).agg(
        F.max(when(is_same_day, col("games"))).alias("games"),
        F.max(when(is_same_day, hll_sketch_estimate("names"))).alias("daily_players"),
        hll_sketch_estimate(hll_union_agg("names")).alias("weekly_players"),
    )
    return weekly.dropna(subset=["games"]).withColumn(
        "weekly_players", greatest("daily_players", "weekly_players")
    )
