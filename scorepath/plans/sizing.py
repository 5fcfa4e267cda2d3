"""Size estimates for broadcast and partitioning decisions."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from scorepath.plans.settings import scoped_settings

MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 2_000_000
PLAIN_ROW_BYTES = 32
SMALL_SCAN_BYTES_PER_CORE = 4 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``: file sizes for a scan, and an overestimate after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``, so that Spark will broadcast it unasked."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return a partition count that caps the rows per task and uses as many cores as ``num_rows`` justifies."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / MIN_ROWS_PER_TASK)
    )
    return max(2, parallelism, math.ceil(num_rows / MAX_ROWS_PER_TASK))


def shuffle_sized_for_rows(
    spark: SparkSession, num_rows: int
) -> AbstractContextManager[None]:
    """Return a context manager that sizes shuffles for ``num_rows`` output rows rather than for the smaller input."""
    shuffle_settings = {
        "spark.sql.shuffle.partitions": estimate_num_partitions(spark, num_rows)
    }
    return scoped_settings(
        spark,
        shuffle_settings | {"spark.sql.adaptive.coalescePartitions.enabled": False},
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that is too small to have one split per core, ahead of expensive per-row work.

    A larger scan is already parallel and is returned unchanged, so the shuffle size stays bounded.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or estimate_size_bytes(df) > num_cores * SMALL_SCAN_BYTES_PER_CORE
    ):
        return df
    return df.repartition(num_cores)
