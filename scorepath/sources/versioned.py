"""Versioned tables with atomic, idempotent writes.

Each write attempt uses a new directory under ``data`` and becomes visible once a file under ``commits`` references it.
Data files are never renamed, overwritten or deleted. Versions are consecutive from 0, with one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from scorepath.sources import filesystem
from scorepath.sources.tables import empty_table

KEY_BUCKETS = 16


@dataclass(frozen=True)
class _VersionedTable:
    spark: SparkSession
    path: str
    schema: str

    def has_version(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return filesystem.exists(self.spark, self._commit_path(version))

    def next_version(self) -> int:
        """Return the next version to commit, using binary search to avoid a directory listing."""
        upper_bound = 1
        while self.has_version(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2,
            key=lambda version: not self.has_version(version),
        )

    def _is_due(self, version: int) -> bool:
        next_version = self.next_version()
        if version not in (next_version - 1, next_version):
            raise ValueError(
                f"{self.path} expects version {next_version}, not {version}. Has its writer lost its progress?"
            )
        return version == next_version

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:09d}.json"

    def _commit(self, version: int, **metadata) -> None:
        filesystem.publish(
            self.spark, self._commit_path(version), json.dumps(metadata).encode()
        )

    def _committed(self, version: int) -> dict:
        return json.loads(filesystem.read_bytes(self.spark, self._commit_path(version)))

    def _write(self, df: DataFrame, version: int, *partition_by: str) -> str:
        version_dir = f"data/{version:09d}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{version_dir}", partitionBy=partition_by or None)
        return version_dir

    def _scan(self, data_dirs: Iterable[str], schema: str) -> DataFrame:
        paths = [
            filesystem.escape_glob(f"{self.path}/{data_dir}") for data_dir in data_dirs
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )


class AppendTable(_VersionedTable):
    """An append-only table that commits each version exactly once. ``schema`` is a DDL string."""

    def append(self, df: DataFrame, version: int) -> None:
        """Append ``df``. This is a no-op if ``version`` is already the latest commit."""
        if self._is_due(version):
            self._commit(version, folder=self._write(df, version))

    def read(self) -> DataFrame:
        """Read the rows of all committed versions."""
        return self._scan(
            (
                self._committed(version)["folder"]
                for version in range(self.next_version())
            ),
            self.schema,
        )


@dataclass(frozen=True)
class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key. Key comparison is null-safe.

    Rows are partitioned by ``part``, a date or number derived from the key (a hash bucket by default). An upsert adds
    a directory to each affected partition and compacts those that then exceed ``max_folders`` directories. If keys
    are never written twice (``insert_only``), reads skip the merge. Directories that the latest commit does not
    reference are obsolete and may be expired.
    """

    keys: Sequence[str]
    part: Column | None = None
    insert_only: bool = False
    max_folders: int = 16

    def upsert(
        self, df: DataFrame, version: int, remove: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``remove``. This is a no-op if ``version`` is already the latest commit.

        Keys must be unique across ``df`` and ``remove`` combined.
        """
        if not self._is_due(version):
            return
        changes_df = self._typed(df).withColumn("_removed", lit(False))
        if remove is not None:
            changes_df = changes_df.unionByName(
                self._typed(remove).withColumn("_removed", lit(True))
            )
        written_partitions = self._write_parts(
            changes_df.withColumn("version", lit(version).cast("long")), version
        )
        manifest = self._folders()
        manifest |= {
            name: manifest.get(name, []) + new_dirs
            for name, new_dirs in written_partitions.items()
        }
        if to_compact := [
            manifest.pop(name)
            for name in written_partitions
            if len(manifest[name]) > self.max_folders
        ]:
            manifest |= self._write_parts(self._merged(to_compact), version)
        self._commit(version, folders=manifest, written=list(written_partitions))

    def read(
        self, partitions: Iterable[str] | None = None, *, with_version: bool = False
    ) -> DataFrame:
        """Read the current rows of ``partitions`` (default: all), optionally with the ``version`` that wrote each."""
        manifest = self._folders()
        df = self._merged(
            [
                manifest[name]
                for name in (manifest if partitions is None else partitions)
                if name in manifest
            ]
        )
        return df.drop("_removed") if with_version else df.drop("_removed", "version")

    def parts(self, written_by: int | None = None) -> list[str]:
        """List all partition names, or only those modified by version ``written_by``."""
        return (
            list(self._folders())
            if written_by is None
            else self._committed(written_by)["written"]
        )

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Look up the current rows for the keys in ``keys_df``, pruning partitions that cannot contain them."""
        partitions_df = (
            self._typed(keys_df)
            .select(self._part_name().alias("part"))
            .filter(col("part").isin(self.parts()))
        )
        return self._match_keys(
            self.read(name for (name,) in partitions_df.distinct().collect()),
            keys_df,
            "left_semi",
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema))

    def _part_name(self) -> Column:
        partition_expr = (
            pmod(xxhash64(*self.keys), lit(KEY_BUCKETS))
            if self.part is None
            else self.part
        )
        return coalesce(partition_expr.cast("string"), lit("none"))

    def _folders(self) -> dict[str, list[str]]:
        return (
            self._committed(next_version - 1)["folders"]
            if (next_version := self.next_version())
            else {}
        )

    def _write_parts(self, df: DataFrame, version: int) -> dict[str, list[str]]:
        version_dir = self._write(
            df.withColumn("part", self._part_name()).hint("rebalance", "part"),
            version,
            "part",
        )
        partitions = (
            path.rpartition("=")[2]
            for path in filesystem.find(
                self.spark, f"{self.path}/{version_dir}", "part=*"
            )
        )
        return {name: [f"{version_dir}/part={name}"] for name in partitions}

    def _merged(self, partition_dirs: Sequence[Sequence[str]]) -> DataFrame:
        schema = f"{self.schema}, _removed boolean, version bigint"
        base_df = self._scan((data_dirs[0] for data_dirs in partition_dirs), schema)
        changes_df = self._scan(
            (data_dir for data_dirs in partition_dirs for data_dir in data_dirs[1:]),
            schema,
        )
        if not self.insert_only:
            base_df = self._match_keys(base_df, changes_df, "left_anti")
            value_struct = struct(
                *(name for name in changes_df.columns if name not in self.keys)
            )
            latest_df = changes_df.groupBy(*self.keys).agg(
                max_by(value_struct, "version").alias("_latest")
            )
            changes_df = latest_df.select(*self.keys, "_latest.*")
        return base_df.unionByName(changes_df).filter(~col("_removed"))

    def _match_keys(
        self, left_df: DataFrame, right_df: DataFrame, how: str
    ) -> DataFrame:
        right_keys_df = right_df.select(
            *(col(key).alias(f"_other_{key}") for key in self.keys)
        )
        return left_df.join(
            right_keys_df,
            [col(key).eqNullSafe(col(f"_other_{key}")) for key in self.keys],
            how,
        )
