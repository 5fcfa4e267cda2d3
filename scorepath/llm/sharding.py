"""Shard assignment that balances bytes, tokens and row counts simultaneously, using vector bin packing.

Rows in the same group are co-located. Groups are assigned in descending order of weight. Among the shards with enough
byte capacity left, each goes to the one whose residual capacity has the highest dot product with the group's demand
(Panigrahy et al., 2011). For parallelism, groups of similar weight form a *tier*, which is hash-partitioned into
*pools* that each fill an equal share of the capacity left by heavier tiers. Only shard loads are collected to the driver.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    crc32,
    floor,
    least,
    lit,
    log,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from scorepath.llm.addresses import StoredRows
from scorepath.llm.workers import map_groups
from scorepath.operators.joins import lookup_join
from scorepath.operators.ranking import with_position
from scorepath.plans.lineage import materialize, materialize_with_metrics
from scorepath.sources.tables import empty_table

ROW_OVERHEAD_BYTES = 8
TIER_RATIO = 16
POOL_GROUPS_PER_SHARD = 512

_DEMANDS = ["size", "tokens", "rows"]
_UNIT = ["group", "part"]
_PLACED = "group binary, part long, size long, tokens long, rows long, shard int"


@dataclass(frozen=True)
class ShardPlan:
    """Shard assignments for a table of documents.

    ``places`` contains each row's address, ``doc_id``, ``size``, ``tokens``, ``text_crc32``, ``shard`` and ``slot``.
    """

    docs: StoredRows
    places: DataFrame

    def write(self, path: str) -> None:
        """Write a new Parquet dataset partitioned by ``shard`` and sorted by ``slot``, with all columns in ``record``."""
        assigned = self.docs.records().join(
            self.places.select("file", "row", "shard", "slot"), ["file", "row"]
        )
        assigned.select("shard", "slot", "record").orderBy(
            "shard", "slot"
        ).write.partitionBy("shard").parquet(path)


def plan_shards(
    docs: DataFrame, shards: int, tokens: Column, group_key: Column | None = None
) -> ShardPlan:
    """Assign each row a ``shard`` in ``[0, shards)`` and a consecutive ``slot`` within it, ordered by ``doc_id``.

    A row's ``size`` is the byte length of its ``text`` plus 8, and ``tokens`` is an expression for its token count.
    Rows with the same ``group_key`` (the text by default) share a shard, unless the group exceeds the average shard
    size in bytes, in which case it is split into the fewest equal parts that fit. Balancing bytes takes priority over
    tokens and rows.

    A null text or group key is treated as empty, and a null token count as 0. Duplicate rows each get a slot, and null
    ids sort last. Other columns are ignored, and empty input gives an empty plan. The plan does not depend on
    partitioning.
    """
    stored = StoredRows.of(docs)
    text = coalesce("text", lit(""))
    key = text if group_key is None else coalesce(group_key.cast("string"), lit(""))
    row_stats = struct(
        "doc_id",
        (octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        coalesce(tokens.cast("long"), lit(0)).alias("tokens"),
        crc32(text.cast("binary")).alias("text_crc32"),
        unhex(sha2(key, 256)).alias("group"),
    )
    rows = stored.compute(row_stats).select("row", "file", "value.*")
    rows, totals = materialize_with_metrics(
        rows, size=F.sum("size"), tokens=F.sum("tokens")
    )
    capacity = np.array([max(1, totals[name] or 0) / shards for name in _DEMANDS])

    rows = _split_oversized_groups(rows, capacity[0])
    units = (
        rows.withColumn("rows", lit(1))
        .groupBy(*_UNIT)
        .agg(*(F.sum(name).alias(name) for name in _DEMANDS))
    )
    assigned = materialize(
        lookup_join(
            rows, _assign_shards(units, shards, capacity).select(*_UNIT, "shard"), _UNIT
        ).drop(*_UNIT)
    )
    numbered = with_position(
        assigned,
        [asc_nulls_last("doc_id"), "text_crc32", "file", "row"],
        ["shard"],
        "slot",
    )
    return ShardPlan(stored, numbered.withColumn("slot", col("slot") - 1))


def _split_oversized_groups(df: DataFrame, shard_bytes: float) -> DataFrame:
    """Split each oversized group into parts round-robin. There are fewer such groups than shards, so broadcast them."""
    num_parts = least(ceil(F.sum("size") / shard_bytes), F.count("*")).alias("parts")
    oversized, metrics = materialize_with_metrics(
        df.groupBy("group").agg(num_parts).filter(col("parts") > 1)
    )
    unsplit_rows = df.join(broadcast(oversized), "group", "left_anti").withColumn(
        "part", lit(0).cast("long")
    )
    if not metrics["rows"]:
        return unsplit_rows
    numbered = with_position(
        df.join(broadcast(oversized), "group"),
        ["size", "doc_id", "file", "row"],
        ["group"],
    )
    split_rows = numbered.withColumn("part", col("position") % col("parts"))
    return materialize(
        unsplit_rows.unionByName(split_rows.select(*unsplit_rows.columns))
    )


def _assign_shards(units: DataFrame, shards: int, capacity: np.ndarray) -> DataFrame:
    weight = sum(
        col(name) / float(target_load) for name, target_load in zip(_DEMANDS, capacity)
    )
    units = materialize(
        units.withColumn("tier", floor(-log(float(TIER_RATIO), weight)))
    )
    residual = np.ones((shards, len(_DEMANDS)))
    assignments = [empty_table(units.sparkSession, _PLACED)]
    for tier, count in sorted(units.groupBy("tier").count().collect()):
        num_pools = math.ceil(count / (POOL_GROUPS_PER_SHARD * shards))
        pooled = units.filter(col("tier") == tier).withColumn(
            "pool", pmod(xxhash64(*_UNIT), lit(num_pools))
        )
        pack_fn = partial(_pack_pool, residual=residual / num_pools, capacity=capacity)
        assignments.append(materialize(map_groups(pooled, ["pool"], pack_fn, _PLACED)))
        for shard, *load in assignments[-1].groupBy("shard").sum(*_DEMANDS).collect():
            residual[shard] -= load / capacity
    return reduce(DataFrame.unionByName, assignments)


def _pack_pool(units: pa.Table, residual: np.ndarray, capacity: np.ndarray) -> pa.Table:
    units = units.sort_by([(name, "ascending") for name in _UNIT])
    demands = np.column_stack([units[name].to_numpy() for name in _DEMANDS]) / capacity
    # Start tie-breaking at a different shard in each pool so that the pools' remainders do not skew the first shard.
    rotation = units["pool"][0].as_py()
    residual = np.roll(residual, -rotation, axis=0)
    assignments = np.empty(len(units), np.int64)
    for unit in np.argsort(-demands.sum(axis=1), kind="stable"):
        demand = demands[unit]
        byte_residual = residual[:, 0]
        fits = byte_residual >= min(demand[0], byte_residual.max())
        shard = assignments[unit] = np.where(
            fits, np.maximum(residual, 0) @ demand, -1
        ).argmax()
        residual[shard] -= demand
    shard_ids = pa.array((assignments + rotation) % len(residual), pa.int32())
    return units.select([*_UNIT, *_DEMANDS]).append_column("shard", shard_ids)
