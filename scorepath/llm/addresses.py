"""Physical row addresses, used to apply per-row decisions without shuffling the document text.

An address consists of ``file`` (a hash of the file path) and ``row`` (the row index in that file). Unlike an ID, it is
never null or duplicated, and unlike a partition ID, it is stable when executors are added or removed.
"""

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    get,
    getbit,
    lit,
    pmod,
    shiftright,
    size,
    struct,
    xxhash64,
)

from scorepath.plans.lineage import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)
from scorepath.plans.sizing import repartition_small_scan

BYTES_PER_PASS = 32 << 20
_MESSAGE_BYTES = 48
_ROWS_PER_MESSAGE = 1024
_ROW_WISE_OPERATORS = ("Project", "Filter")


@dataclass(frozen=True)
class StoredRows:
    """A table backed by a direct Parquet scan."""

    table: DataFrame
    wave_bytes: int = BYTES_PER_PASS

    @classmethod
    def of(cls, df: DataFrame) -> "StoredRows":
        """Wrap ``df``, materializing it first unless it is already a Parquet scan."""
        return cls(df if _is_parquet_scan(df) else materialize(df))

    def select(self, *columns: Column | str) -> DataFrame:
        """Select ``file``, ``row`` and the given columns."""
        metadata = self.table.metadataColumn("_metadata")
        file_hash = xxhash64(metadata["file_path"])
        row_index = metadata["row_index"]
        return self.table.select(
            file_hash.alias("file"), row_index.alias("row"), *columns
        )

    def compute(self, value: Column) -> DataFrame:
        """Return ``file``, ``row`` and an expensive per-row ``value``, repartitioning small scans to use all cores."""
        address_col = f"address_{uuid.uuid4().hex}"
        repartitioned_df = repartition_small_scan(self.records()).select(
            struct("file", "row").alias(address_col), "record.*"
        )
        return repartitioned_df.select(f"{address_col}.*", value.alias("value"))

    def records(self) -> DataFrame:
        """Return ``file``, ``row`` and all source columns nested in a ``record`` struct to avoid name collisions."""
        return self.select(struct("*").alias("record"))

    def pick(self, addresses_df: DataFrame) -> DataFrame:
        """Filter :meth:`records` to the given addresses, which are joined as bitmaps with one bit per row."""
        block_index = expr(f"row DIV {_ROWS_PER_MESSAGE}")
        bit_offset_sql = f"int(row % {_ROWS_PER_MESSAGE})"
        word_exprs = (
            f"bit_or(IF({bit_offset_sql} DIV 64 = {n}, shiftleft(1L, {bit_offset_sql}), 0))"
            for n in range(_ROWS_PER_MESSAGE // 64)
        )
        bitmaps_df = addresses_df.groupBy("file", block_index.alias("slot")).agg(
            array(*map(expr, word_exprs)).alias("bits")
        )

        def filter_by_bitmap(
            records_df: DataFrame, pass_bitmaps_df: DataFrame
        ) -> DataFrame:
            joined_df = records_df.withColumn("slot", block_index).join(
                pass_bitmaps_df, ["file", "slot"]
            )
            return joined_df.filter(
                is_bit_set(col("bits"), expr(bit_offset_sql))
            ).select("file", "row", "record")

        return self.in_waves(bitmaps_df, filter_by_bitmap)

    def in_waves(
        self,
        bitmaps_df: DataFrame,
        join_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``join_fn`` to :meth:`records` and ``bitmaps_df``, which holds bitmaps (``bits``) keyed by ``file``.

        Files are hash-partitioned into enough passes to keep each pass's bitmaps near ``wave_bytes``. Each pass scans
        only its own files and broadcasts only its own bitmaps. A pass over twice that size uses a shuffle join instead.
        """
        total_bytes = F.sum(_MESSAGE_BYTES + 8 * size("bits"))
        bitmaps_df, metrics = materialize_with_metrics(bitmaps_df, size=total_bytes)
        num_passes = math.ceil((metrics["size"] or 0) / self.wave_bytes)
        if num_passes <= 1:
            return join_fn(self.records(), broadcast(bitmaps_df))
        pass_col = pmod("file", lit(num_passes))
        bytes_by_pass = dict(bitmaps_df.groupBy(pass_col).agg(total_bytes).collect())
        path = new_scratch_path(bitmaps_df.sparkSession, "mail")
        bitmaps_df.withColumn("wave", pass_col).repartition("wave").write.partitionBy(
            "wave"
        ).parquet(path)
        partitioned_df = bitmaps_df.sparkSession.read.parquet(path)
        results = []
        for pass_id in range(num_passes):
            pass_bitmaps_df = partitioned_df.filter(col("wave") == pass_id).drop("wave")
            if bytes_by_pass.get(pass_id, 0) <= 2 * self.wave_bytes:
                pass_bitmaps_df = broadcast(pass_bitmaps_df)
            results.append(
                materialize(
                    join_fn(self.records().filter(pass_col == pass_id), pass_bitmaps_df)
                )
            )
        return reduce(DataFrame.unionByName, results)


def is_bit_set(bitmap: Column, position: Column) -> Column:
    """Return whether the bit at ``position`` is set in a bitmap of 64-bit words, or null if the bitmap is null."""
    return (
        getbit(
            get(bitmap, shiftright(position, 6).cast("int")),
            (position % 64).cast("int"),
        )
        == 1
    )


def _is_parquet_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a Parquet scan. Plans with Python UDFs are excluded, as every pass would rerun them."""
    if "EvalPython" in df._jdf.queryExecution().optimizedPlan().toString():
        return False
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in _ROW_WISE_OPERATORS and plan.deterministic():
        plan = plan.child()
    if plan.nodeName() == "SubqueryAlias":
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation"
        and plan.relation().toString().lower() == "parquet"
    )
