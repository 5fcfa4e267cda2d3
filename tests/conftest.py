"""Fixtures shared by all tests."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from scorepath.operators import joins
from scorepath.plans.settings import scoped_settings
from scorepath.session import create_session
from tests.odd_rows import (
    write_empty_tables,
    write_with_hot_keys,
    write_with_edge_case_rows,
)
from tests.support import get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone with DST. Results must not depend on the time zone."""
    session = create_session(
        "scorepath-tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Thousands of tiny tasks run faster with the parallel GC and small memory pages.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_data(test_data, tmp_path_factory):
    """Write a copy of the smallest dataset with edge-case rows added to every table."""
    return write_with_edge_case_rows(
        f"{test_data}/sf0.001", tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def hot_data(odd_data, tmp_path_factory):
    return write_with_hot_keys(odd_data, tmp_path_factory.mktemp("hot"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def small_data(test_data):
    return f"{test_data}/sf0.01"


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def salting_small_tables(without_broadcasts, monkeypatch):
    """Lower the size thresholds so that hot keys are salted even in small test tables."""
    monkeypatch.setattr(joins, "NEGLIGIBLE_BYTES", 0)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_TASK", 1)


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during a test, including intermediate tables."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans
