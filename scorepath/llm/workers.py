"""Helpers for running this package's Arrow functions in the executors' Python workers."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from scorepath.llm.arrays import lengths_to_offsets
from scorepath.plans.lineage import get_shared_folder
from scorepath.sources import filesystem

CHUNK_SIZE = 1 << 20
BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "scorepath-modules.zip"

Batches = Iterator[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size unless it is already configured.

    A batch of texts has several off-heap copies between the JVM and a Python worker, so batches should stay small.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Ship the library as a zip archive so executors can import it without installing it.

    The archive stays in the shared folder so executors that join later can fetch it. This is a no-op if the library
    was already shipped or was itself submitted as an archive.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    path = f"{get_shared_folder(spark)}/{uuid.uuid4().hex}-{_ARCHIVE_NAME}"
    filesystem.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD, as the workers expect."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_values(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    result_type: str,
    chunk_size: int = CHUNK_SIZE,
) -> Column:
    """Apply ``func`` to non-null strings, binaries or lists in chunks of about ``chunk_size`` bytes or elements.

    Worker memory then scales with the largest single value rather than with Spark's batch size.
    """
    prepare_workers(SparkSession.active())

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch, chunk_size):
                yield func(batch[chunk_slice])

    return arrow_udf(apply_in_chunks, result_type)(values)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the workers and run ``func`` with ``mapInArrow``."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Prepare the workers and run ``func`` per group with ``applyInArrow``. The caller must bound the group size."""
    prepare_workers(df.sparkSession)

    def apply_to_group(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(*keys).applyInArrow(apply_to_group, schema)


def iter_chunk_slices(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield consecutive slices of about ``size`` bytes or list elements each, without splitting a value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    chunk_ids = lengths_to_offsets(lengths.to_numpy())[:-1] // size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))
