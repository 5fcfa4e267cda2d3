"""Ranking operators that avoid sorting an entire table or group in a single task.

``order`` must define a total order, so end it with the table's key as a tiebreaker.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    rank,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from scorepath.operators.joins import HotKeys, lookup_join
from scorepath.plans.lineage import materialize

Order = Sequence[Column | str]


def top_k(df: DataFrame, order: Order, k: int | None) -> DataFrame:
    """Return the first ``k`` rows, or all rows if ``k`` is ``None``, with a 1-based ``position``."""
    if k is None:
        return with_position(df, order).withColumn(
            "position", col("position").cast("int")
        )
    top_rows = df.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
    return top_rows.withColumn(
        "position", (monotonically_increasing_id() + 1).cast("int")
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``position``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit before the shuffle, so
    each task shuffles at most ``k`` rows per group, even for skewed groups.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= k)


def with_position(
    df: DataFrame, order: Order, group_cols: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Add 1-based row numbers using a range-partitioned sort, per group if ``group_cols`` (non-null) are given."""
    ordered = df.orderBy(*group_cols, *order).withColumn("_range", spark_partition_id())
    numbered = with_position_by_block(ordered, ["_range"], name).drop("_range")
    if not group_cols:
        return numbered
    group_offsets = numbered.groupBy(*group_cols).agg(
        (F.min(name) - 1).alias("_before")
    )
    with_offsets = lookup_join(numbered, materialize(group_offsets), group_cols)
    return with_offsets.withColumn(name, col(name) - col("_before")).drop("_before")


def with_position_by_block(
    df: DataFrame, block_cols: Sequence[str], name: str
) -> DataFrame:
    """Add 1-based row numbers without shuffling the rows. Each block must be a contiguous, sorted run in one partition.

    Only block sizes are collected and broadcast. That is a few numbers per partition or file split, less than the
    metadata Spark already keeps for each.
    """
    materialized = materialize(df.withColumn("_row", monotonically_increasing_id()))
    block_id = xxhash64(*block_cols)
    sizes = materialized.groupBy(*block_cols).agg(
        block_id.alias("id"), count("*").alias("rows"), F.max("_row").alias("last")
    )
    sizes = sizes.toArrow().sort_by([(column, "ascending") for column in block_cols])
    offsets = pa.table(
        {
            "_block": sizes["id"],
            "_shift": pc.subtract(pc.cumulative_sum(sizes["rows"]), sizes["last"]),
        }
    )
    with_offsets = materialized.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), block_id == col("_block")
    )
    return with_offsets.select(*df.columns, (col("_row") + col("_shift")).alias(name))


def with_rank(
    df: DataFrame,
    score_col: str,
    key: str,
    name: str,
    group_cols: Sequence[str] = (),
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Rank each group's rows by descending ``score_col``, like SQL ``RANK``. Null scores get a null rank.

    ``key`` must be unique within a group. Hot groups and ungrouped tables use a distributed sort; other groups use a
    window function. ``keys_like`` optionally provides a cheaper table than ``df`` for detecting hot groups.
    """
    if not group_cols:
        ranked = _rank_by_sorting(df, score_col, key, name, group_cols)
    elif hot_keys := HotKeys.find(df if keys_like is None else keys_like, group_cols):
        materialized = materialize(df)
        ranked = _rank_by_window(
            materialized.filter(~hot_keys.is_hot), score_col, name, group_cols
        ).unionByName(
            _rank_by_sorting(
                materialized.filter(hot_keys.is_hot), score_col, key, name, group_cols
            )
        )
    else:
        ranked = _rank_by_window(df, score_col, name, group_cols)
    return ranked.select(
        *df.columns, when(col(score_col).isNotNull(), col(name)).alias(name)
    )


def _rank_by_window(
    df: DataFrame, score_col: str, name: str, group_cols: Sequence[str]
) -> DataFrame:
    return df.withColumn(
        name,
        rank()
        .over(Window.partitionBy(*group_cols).orderBy(desc(score_col)))
        .cast("long"),
    )


def _rank_by_sorting(
    df: DataFrame, score_col: str, key: str, name: str, group_cols: Sequence[str]
) -> DataFrame:
    numbered = with_position(df, [desc(score_col), key], group_cols, "_position")
    ranks = numbered.groupBy(*group_cols, score_col).agg(F.min("_position").alias(name))
    return lookup_join(
        numbered, materialize(ranks), [*group_cols, score_col], "left"
    ).drop("_position")
