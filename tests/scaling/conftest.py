"""Fixtures for scaling and resource usage tests."""

import pytest

from scorepath.plans.settings import scoped_settings

NUM_RATINGS = 400_000


@pytest.fixture(scope="session")
def many_ratings(spark, tmp_path_factory):
    """Return a directory of synthetic ratings whose (user, movie) and (week, movie) keys are mostly unique."""
    data_dir = tmp_path_factory.mktemp("many-ratings")
    tables = {
        "movies": spark.range(20_000).selectExpr(
            "id movie_id", "string(id) title", "'genre ' || id % 20 genres"
        ),
        "movie_users": spark.range(20_000).toDF("user_id"),
        "ratings": spark.range(NUM_RATINGS, numPartitions=16).selectExpr(
            "pmod(xxhash64(id, 1), 20000) user_id",
            "pmod(xxhash64(id, 2), 20000) movie_id",
            "int(id % 5 + 1) rating",
            "1600000000 + id * 60 rated_at",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture
def outgrown_session(spark, monkeypatch):
    """Configure the session with far too few partitions for its input, scaled down to the test table sizes."""
    monkeypatch.setattr("scorepath.plans.tasks.COMPRESSED_BYTES_PER_TASK", 400_000)
    settings = {
        "shuffle.partitions": 1,
        "leafNodeDefaultParallelism": 1,
        "files.openCostInBytes": 1,
    }
    with scoped_settings(
        spark, {f"spark.sql.{name}": value for name, value in settings.items()}
    ):
        yield
