"""Lineage truncation that tolerates executor loss.

Intermediate results are written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from scorepath.plans.sizing import fits_broadcast
from scorepath.sources import filesystem
from scorepath.sources.tables import store_table


def _make_unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


_scratch_folder = ContextVar("scratch_folder", default=_make_unique_name("scorepath"))
# Spark chooses checkpoint paths, so each temporary_scratch block tracks its own for cleanup.
_owned_checkpoints: ContextVar[set[str] | None] = ContextVar(
    "own_checkpoints", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or _get_process_folder())
    return configured_dir or sc.getCheckpointDir()


def _get_process_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="scorepath-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in this run's scratch directory on shared storage."""
    return f"{get_shared_folder(spark)}/{_scratch_folder.get()}/{_make_unique_name(prefix)}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory for the block, and delete it and the block's checkpoints on exit.

    Results may read from scratch tables, so they must be written or collected inside the block. Scratch tables created
    outside such a block remain until the shared directory's retention policy removes them.
    """
    name = _make_unique_name("scorepath")
    scratch_dir = f"{get_shared_folder(spark)}/{name}"
    checkpoints: set[str] = set()
    folder_token = _scratch_folder.set(name)
    checkpoints_token = _owned_checkpoints.set(checkpoints)
    try:
        yield
    finally:
        _scratch_folder.reset(folder_token)
        _owned_checkpoints.reset(checkpoints_token)
        for path in (scratch_dir, *checkpoints):
            filesystem.delete_directory(spark, path)


@contextmanager
def cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads from it.

    Use it for results that several branches read: unlike a checkpoint, the table supports pruning and has accurate
    size statistics, which Spark uses to choose a join strategy.
    """
    return store_table(df, new_scratch_path(df.sparkSession, "table"))


def with_known_size(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to get accurate size statistics, unless it already fits the broadcast threshold.

    Spark's estimates ignore filter selectivity, so a small subset of a large table would not otherwise be broadcast.
    """
    return df if fits_broadcast(df) else materialize(df)


def materialize_with_metrics(
    df: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and collect the row count (``rows``) and the given aggregates in the same pass."""
    observed_df, observation = _observe(df, metric_exprs)
    return materialize(observed_df), observation.get


def checkpoint_with_metrics(
    df: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize_with_metrics`, but use a reliable checkpoint to preserve partitioning between steps."""
    get_shared_folder(df.sparkSession)
    observed_df, observation = _observe(df, metric_exprs)
    checkpointed_df = observed_df.checkpoint()
    if (checkpoints := _owned_checkpoints.get()) is not None:
        checkpoints.add(_get_checkpoint_path(checkpointed_df))
    return checkpointed_df, observation.get


class IterationCheckpointer:
    """Stores the state of each iteration and deletes the previous state once the new one is fully written."""

    def __init__(self):
        self._path: str | None = None

    def materialize(
        self, df: DataFrame, **metric_exprs: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Store ``df`` like :func:`materialize_with_metrics`. The previous state can no longer be read afterwards."""
        path = new_scratch_path(df.sparkSession, "state")
        observed_df, observation = _observe(df, metric_exprs)
        return self._succeed(store_table(observed_df, path), path), observation.get

    def checkpoint(
        self, df: DataFrame, **metric_exprs: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Store ``df`` with :func:`checkpoint_with_metrics`. The previous state can no longer be read afterwards."""
        checkpointed_df, metrics = checkpoint_with_metrics(df, **metric_exprs)
        return (
            self._succeed(checkpointed_df, _get_checkpoint_path(checkpointed_df)),
            metrics,
        )

    def _succeed(self, state_df: DataFrame, path: str) -> DataFrame:
        if self._path is not None:
            filesystem.delete_directory(state_df.sparkSession, self._path)
        self._path = path
        return state_df


def _get_checkpoint_path(checkpointed_df: DataFrame) -> str:
    return (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )


def _observe(
    df: DataFrame, metric_exprs: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    aliased_exprs = [expr.alias(name) for name, expr in metric_exprs.items()]
    return (
        df.observe(observation, count("*").alias("rows"), *aliased_exprs),
        observation,
    )
