"""Test that streaming jobs produce the same tables regardless of arrival order, batching and failures."""

import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scorepath.reviews.sql import REVIEW_CTES
from scorepath.sources import filesystem
from scorepath.sources.tables import stream_table
from scorepath.sources.versioned import AppendTable, KeyedTable
from scorepath.streaming import matches, queries, sql
from scorepath.streaming.job import StreamJob
from tests.odd_rows import to_arrow_table, make_match_row, make_trip
from tests.support import assert_matches_sql, assert_same_rows, fetch_sql_rows

STREAMED_TABLE = {
    "stream_movie_scores": "ratings",
    "stream_trending_movies": "ratings",
    "stream_trip_edges": "trips",
    "stream_station_traffic": "trips",
    "stream_station_upsert": "trips",
    "stream_player_scores": "match_stats",
    "stream_player_sessions": "match_stats",
    "stream_review_repair": "review_lines",
}

SIDE_TABLES = {
    "stream_trip_edges": [
        (
            "rejected",
            "ride_id string",
            "SELECT ride_id FROM trips WHERE start_station_id || end_station_id IS NULL",
        ),
    ],
    "stream_review_repair": [
        ("records", "line_id long", f"WITH {REVIEW_CTES} SELECT line_id FROM records"),
        (
            "rejected",
            "line_id long",
            f"WITH {REVIEW_CTES} SELECT line_id FROM documents ANTI JOIN records USING (line_id)",
        ),
    ],
}


def append_input_file(data_dir: Path, table_name: str, rows) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def inject_failure_after_write(monkeypatch) -> None:
    """Make jobs fail after writing a micro-batch to their tables but before Spark commits it."""
    original_start = StreamJob.start

    def start_with_failure(job, **trigger):
        def write_and_fail(batch_df, batch_id):
            job.store(batch_df, batch_id)
            raise RuntimeError("simulated crash")

        return original_start(replace(job, store=write_and_fail), **trigger)

    monkeypatch.setattr(StreamJob, "start", start_with_failure)


@pytest.mark.parametrize("name", STREAMED_TABLE)
def test_stream_handles_out_of_order_batches_and_crash(
    spark, odd_data, tmp_path, monkeypatch, name
):
    table_name = STREAMED_TABLE[name]
    query = getattr(queries, name)
    output_dir = f"{tmp_path}/output"
    for static_table in ("movies", "movie_users"):
        shutil.copy(f"{odd_data}/{static_table}.parquet", tmp_path)
    rows = pq.read_table(f"{odd_data}/{table_name}.parquet")
    shuffled_indices = np.random.default_rng(1).permutation(len(rows))
    first_batch, second_batch, third_batch = (
        rows.take(indices) for indices in np.array_split(shuffled_indices, 3)
    )

    append_input_file(tmp_path, table_name, first_batch)
    query(spark, str(tmp_path), output_dir)
    append_input_file(tmp_path, table_name, second_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        inject_failure_after_write(patch)
        query(spark, str(tmp_path), output_dir)
    append_input_file(tmp_path, table_name, third_batch)

    assert_matches_sql(
        query(spark, str(tmp_path), output_dir), tmp_path, getattr(sql, name.upper())
    )
    for subdir, schema, statement in SIDE_TABLES.get(name, []):
        assert_same_rows(
            AppendTable(spark, f"{output_dir}/{subdir}", schema).read(),
            fetch_sql_rows(tmp_path, statement),
        )


def test_late_match_merges_two_sessions_and_empty_batch_is_noop(spark, tmp_path):
    for times in (["00:00:00", "01:00:00", "03:00:00"], [], ["00:30:00"]):
        rows = [make_match_row("p", date=f"1970-01-01 {time}") for time in times]
        append_input_file(tmp_path, "match_stats", to_arrow_table("match_stats", rows))
    stream_df = stream_table(spark, str(tmp_path), "match_stats", files_per_batch=1)
    sessions_df = matches.build_play_sessions_job(
        stream_df, f"{tmp_path}/output"
    ).catch_up()
    assert_same_rows(
        sessions_df, [("p", 0, 3_600_000, 3, 3), ("p", 10_800_000, 10_800_000, 1, 1)]
    )


def test_edges_are_partitioned_by_day_and_deduplicated_including_undated_trips(
    spark, tmp_path
):
    for _ in range(2):
        trips = [
            make_trip("dated", "A", "B"),
            make_trip("undated", "A", "A", started=None),
        ]
        append_input_file(tmp_path, "trips", to_arrow_table("trips", trips))
        edges_df = queries.stream_trip_edges(spark, str(tmp_path), f"{tmp_path}/output")
    assert_same_rows(edges_df.select("id"), [("dated",), ("undated",)])
    assert sorted(
        path.name for path in tmp_path.glob("output/edges/data/*/part=*")
    ) == ["part=2021-12-10", "part=none"]


def test_trips_are_stored_exactly_once_after_interrupted_write(
    spark, odd_data, tmp_path, monkeypatch
):
    rows = pq.read_table(f"{odd_data}/trips.parquet")
    original_publish = filesystem.publish
    for indices in np.array_split(np.random.default_rng(2).permutation(len(rows)), 6):
        append_input_file(tmp_path, "trips", rows.take(indices))

    def fail_before_commit(spark, path, content):
        if "/edges/" not in path:
            return original_publish(spark, path, content)
        (attempt_dir,) = tmp_path.glob("output/edges/data/*")
        for partition_dir in list(attempt_dir.glob("part=*")):
            shutil.copytree(
                partition_dir, attempt_dir / "_temporary/0/task_0" / partition_dir.name
            )
        raise RuntimeError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(filesystem, "publish", fail_before_commit)
        queries.stream_trip_edges(spark, str(tmp_path), f"{tmp_path}/output")
    edges_df = queries.stream_trip_edges(spark, str(tmp_path), f"{tmp_path}/output")
    assert_matches_sql(edges_df, tmp_path, sql.STREAM_TRIP_EDGES)
    assert len(edges_df.inputFiles()) == edges_df.select("start_day").distinct().count()


def test_match_batch_skips_session_partitions_from_earlier_days(
    spark, tmp_path, monkeypatch
):
    daily_matches = [make_match_row("p", date=f"{day}-1-1970") for day in range(1, 29)]
    append_input_file(
        tmp_path, "match_stats", to_arrow_table("match_stats", daily_matches)
    )
    queries.stream_player_sessions(spark, str(tmp_path), f"{tmp_path}/output")
    partition_counts = []
    original_merged = KeyedTable._merged
    monkeypatch.setattr(
        KeyedTable,
        "_merged",
        lambda table, parts: partition_counts.append(len(parts))
        or original_merged(table, parts),
    )
    append_input_file(
        tmp_path,
        "match_stats",
        to_arrow_table(
            "match_stats", [make_match_row("p", date="1970-01-28 00:30:00")]
        ),
    )
    assert (
        queries.stream_player_sessions(
            spark, str(tmp_path), f"{tmp_path}/output"
        ).count()
        == 28
    )
    assert partition_counts == [1, 28]
