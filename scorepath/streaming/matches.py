"""Streaming jobs that compute player totals and play sessions from raw match rows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit

from scorepath.functions.times import epoch_millis
from scorepath.matches.model import has_player_name, with_match_scores, typed
from scorepath.matches.players import player_aggregates
from scorepath.operators.intervals import merge_intervals
from scorepath.plans.lineage import materialize, materialize_with_metrics
from scorepath.sources.versioned import KeyedTable
from scorepath.streaming.job import StreamJob

_DAY_MS = timedelta(days=1) // timedelta(milliseconds=1)
_PLAYERS_SCHEMA = (
    "player_name string, games bigint, mean_kills double, total_score bigint"
)
_SESSIONS_SCHEMA = (
    "player_name string, first_ms bigint, last_ms bigint, games bigint, kills bigint"
)


def build_player_scores_job(match_stats: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that upserts each player's game count, mean kills and total score into the ``players`` table."""
    players_table = KeyedTable(
        match_stats.sparkSession,
        f"{output_dir}/players",
        _PLAYERS_SCHEMA,
        ["player_name"],
    )
    return StreamJob.of_aggregate(
        with_match_scores(match_stats).groupBy("player_name").agg(*player_aggregates()),
        output_dir,
        players_table,
    )


def build_play_sessions_job(
    match_stats: DataFrame,
    output_dir: str,
    session_gap: timedelta = timedelta(minutes=30),
) -> StreamJob:
    """Build a job that sessionizes each named player's matches into the ``sessions`` table, including open sessions.

    A late match can extend an existing session or merge two. Superseded sessions are deleted in the same commit.
    Sessions are partitioned by end date, so a batch skips those that ended too early to merge with its earliest match.
    """
    keys = ["player_name", "first_ms", "last_ms"]
    end_day = floor(col("last_ms") / _DAY_MS)
    sessions_table = KeyedTable(
        match_stats.sparkSession,
        f"{output_dir}/sessions",
        _SESSIONS_SCHEMA,
        keys,
        end_day,
    )
    gap_ms = session_gap // timedelta(milliseconds=1)

    def merge_sessions(sessions: DataFrame) -> DataFrame:
        return merge_intervals(
            sessions, "player_name", "first_ms", "last_ms", gap_ms, ["games", "kills"]
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_sessions = merge_sessions(
            batch.dropna(subset=["first_ms"]).withColumn("last_ms", col("first_ms"))
        )
        if not sessions_table.has_version(0):
            sessions_table.upsert(new_sessions, batch_id)
            return
        new_sessions, metrics = materialize_with_metrics(
            new_sessions,
            start=F.min("first_ms") - gap_ms,
            end=F.max("last_ms") + gap_ms,
        )
        recent_sessions = sessions_table.read(
            day
            for day in sessions_table.parts()
            if metrics["rows"] and int(day) >= metrics["start"] // _DAY_MS
        )
        sessions_in_range = recent_sessions.filter(
            (col("last_ms") >= lit(metrics["start"]))
            & (col("first_ms") <= lit(metrics["end"]))
        )
        candidate_sessions = materialize(
            sessions_in_range.join(
                new_sessions.select("player_name"), "player_name", "left_semi"
            )
        )
        merged_sessions = materialize(
            merge_sessions(candidate_sessions.unionByName(new_sessions))
        )
        superseded_keys = candidate_sessions.select(*sessions_table.keys).join(
            merged_sessions, sessions_table.keys, "left_anti"
        )
        sessions_table.upsert(merged_sessions, batch_id, remove=superseded_keys)

    matches = (
        typed(match_stats)
        .filter(has_player_name())
        .select(
            "player_name",
            epoch_millis(col("match_date")).alias("first_ms"),
            lit(1).alias("games"),
            coalesce("player_kills", lit(0)).alias("kills"),
        )
    )
    return StreamJob(matches, output_dir, write_batch, sessions_table.read)
