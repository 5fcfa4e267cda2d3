"""Skew-aware joins between a large table and a lookup table."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
)

from scorepath.functions.keys import key_hash, key_hash_in
from scorepath.plans.sizing import (
    MIN_ROWS_PER_TASK,
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)

NEGLIGIBLE_BYTES = 512 << 10
SAMPLE_BYTES = 4 << 20
MIN_SAMPLE_FRACTION = 0.001
# Salt buckets are hash-partitioned, so many small buckets balance better than a few large ones.
PARTS_PER_LIMIT = 4
SALT = "_salt"

Key = str | Sequence[str]


@dataclass(frozen=True)
class HotKeys:
    """Keys that would overload a shuffle partition, stored as hashes grouped by their number of salt buckets.

    ``columns`` maps the key's column names to the types used for hashing. The choice of hot keys affects only
    partitioning, never the join result.
    """

    columns: Mapping[str, str]
    hashes_by_parts: Mapping[int, Sequence[int]] = field(default_factory=dict)

    @classmethod
    def find(cls, df: DataFrame, key: Key) -> "HotKeys":
        """Detect the hot values of ``key`` in ``df``."""
        return HotKeyProfile(df, key).hot(key)

    def __bool__(self) -> bool:
        return bool(self.hashes_by_parts)

    @property
    def is_hot(self) -> Column:
        """Whether a row has one of the hot keys."""
        return key_hash_in(
            self.columns,
            [value for hashes in self.hashes_by_parts.values() for value in hashes],
        )

    @property
    def parts(self) -> Column:
        """The number of salt buckets for a row's key."""
        cases = [
            when(key_hash_in(self.columns, hashes), num_buckets)
            for num_buckets, hashes in self.hashes_by_parts.items()
        ]
        return coalesce(*cases, lit(1))

    @property
    def join_columns(self) -> list[str]:
        """The join key columns, including the salt if there are hot keys."""
        return [*self.columns, SALT] if self else list(self.columns)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add a salt column that spreads each hot key's rows across its buckets.

        The salt is derived from the first non-key column and the input partition id. This spreads even identical rows
        and, unlike a random salt, is deterministic across task retries.
        """
        if not self:
            return df
        non_key_cols = [name for name in df.columns if name not in self.columns]
        content_hash = F.hash(non_key_cols[0]).cast("long") if non_key_cols else lit(0)
        return df.withColumn(
            SALT, pmod(content_hash + spark_partition_id(), self.parts).cast("int")
        )

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row with a hot key once per salt bucket."""
        if not self:
            return table
        return table.withColumn(SALT, explode(sequence(lit(0), self.parts - 1)))


class HotKeyProfile:
    """Hot values for several join keys of one table, computed lazily in a single pass."""

    def __init__(self, df: DataFrame, *keys: Key):
        self._rows = df
        self._keys = [_names(key) for key in keys]

    def hot(self, key: Key) -> HotKeys:
        """Return the values of ``key`` that exceed half an average partition, with bucket counts scaled to size."""
        columns = _names(key)
        return HotKeys(
            dict(self._rows.select(*columns).dtypes),
            self._splits[self._keys.index(columns)],
        )

    @cached_property
    def _splits(self) -> list[dict[int, list[int]]]:
        splits = [defaultdict(list) for _ in self._keys]
        if estimate_size_bytes(self._rows) < NEGLIGIBLE_BYTES:
            return splits
        hashed = self._rows.select(
            *(
                key_hash(columns).alias(f"key_{n}")
                for n, columns in enumerate(self._keys)
            )
        )
        fraction = min(
            1.0,
            max(
                MIN_SAMPLE_FRACTION, SAMPLE_BYTES / max(1, estimate_size_bytes(hashed))
            ),
        )
        sample = hashed.sample(fraction, seed=0).select(
            posexplode(array(*hashed.columns)).alias("key", "hash")
        )
        counts = sample.groupingSets([("key", "hash"), ()], "key", "hash").count()
        # Fewer than this many values can exceed the threshold. The grand total has a null key and sorts first.
        max_hot_keys = 2 * get_shuffle_partitions(hashed.sparkSession) * len(self._keys)
        top_counts = counts.orderBy(desc("count"), "key").take(max_hot_keys + 1)
        for key_index, hash_value, count in top_counts[1:]:
            threshold = max(
                top_counts[0]["count"] / max_hot_keys, MIN_ROWS_PER_TASK * fraction
            )
            if count > threshold:
                splits[key_index][
                    PARTS_PER_LIMIT << math.ceil(math.log2(count / threshold))
                ].append(hash_value)
        return splits


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Key,
    how: str = "inner",
    keys_like: DataFrame | HotKeyProfile | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with one or a few rows per key, casting the join keys to a common type.

    If ``table`` is within the session's broadcast threshold, broadcasting is left to Spark. Otherwise this is a shuffle
    join that salts the hot keys of ``df``. Detecting them takes a pass over ``df``, unless ``keys_like`` provides a
    cheaper table with the same hot keys or a shared profile. ``how`` must be inner, left, left_semi or left_anti.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join.")
    columns = _names(on)
    df, table = _cast_keys_to_common_types(df, table, columns)
    if fits_broadcast(table):
        return df.join(table, columns, how)
    if not isinstance(keys_like, HotKeyProfile):
        keys_like = HotKeyProfile(df if keys_like is None else keys_like, columns)
    hot_keys = keys_like.hot(columns)
    return (
        hot_keys.scatter(df)
        .join(hot_keys.replicate(table), hot_keys.join_columns, how)
        .drop(SALT)
    )


def _names(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _cast_keys_to_common_types(
    df: DataFrame, table: DataFrame, columns: list[str]
) -> tuple[DataFrame, DataFrame]:
    left = df.select(*columns)
    right = table.select(*columns)
    if left.dtypes == right.dtypes:
        return df, table
    casts = {
        name: col(name).cast(common_type)
        for name, common_type in left.union(right).dtypes
    }
    return df.withColumns(casts), table.withColumns(casts)
