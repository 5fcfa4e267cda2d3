"""Hadoop FileSystem helpers for file operations that Spark has no API for."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match the glob ``pattern``."""
    fs, glob_path = _get_filesystem_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(glob_path) or []
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(content))


def publish(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically by renaming a temporary file."""
    parent_dir, separator, filename = path.rpartition("/")
    temp_path = f"{parent_dir}{separator}_{filename}-{uuid.uuid4().hex}"
    write_bytes(spark, temp_path, content)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by someone else in the meantime.")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def delete_directory(spark: SparkSession, path: str) -> None:
    """Delete a directory recursively. Use only on directories created by the current run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
