"""Helpers that bound the amount of data per task regardless of input size."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from scorepath.plans.settings import scoped_settings
from scorepath.plans.sizing import get_shuffle_partitions

# Narrow rows take 10 to 20 times their compressed size in a sort or a hash table.
COMPRESSED_BYTES_PER_TASK = 8 << 20


def get_partition_size_limits(spark: SparkSession) -> dict[str, int]:
    """Return settings that cap the size of file splits and coalesced shuffle partitions, keeping any lower limits."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    config_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    return {
        key: min(parse_bytes(spark.conf.get(key)), COMPRESSED_BYTES_PER_TASK)
        for key in config_keys
    }


def limit_task_size(*tables: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that bounds task size by scaling the partition count with the size of ``tables``.

    Only actions that run inside the block are affected.
    """
    spark = tables[0].sparkSession
    min_partitions = math.ceil(
        sum(map(_estimate_source_bytes, tables)) / COMPRESSED_BYTES_PER_TASK
    )
    shuffle_settings = {
        "spark.sql.shuffle.partitions": max(
            get_shuffle_partitions(spark), min_partitions
        )
    }
    return scoped_settings(spark, get_partition_size_limits(spark) | shuffle_settings)


def fits_one_task(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to stay within the per-task size limit under any settings."""
    return _estimate_source_bytes(df) <= COMPRESSED_BYTES_PER_TASK


def _estimate_source_bytes(df: DataFrame) -> int:
    """Sum the known sizes of the sources of ``df``. Unlike the estimate for ``df``, this is not inflated by joins."""
    unknown_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    # A streaming micro-batch inherits its size from a plan that may have scaled the unknown-size sentinel.
    return sum(size for size in sizes if size < unknown_size >> 10)
