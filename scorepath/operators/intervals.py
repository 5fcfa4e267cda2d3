"""Gap-based merging of events and time intervals (sessionization)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor


def merge_intervals(
    df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    max_gap: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart, summing ``sum_cols``.

    Intervals that start in the same bucket of width ``max_gap + 1`` always merge, so they are pre-aggregated.
    The window therefore processes at most one row per key and bucket, even for skewed keys.
    """
    aggs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    buckets = df.groupBy(key, floor(col(start_col) / (max_gap + 1)).alias("_slot")).agg(
        *aggs
    )
    window = Window.partitionBy(key).orderBy(start_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn("_opens", col(start_col) - previous_max_end > max_gap)
    numbered = flagged.withColumn(
        "_span",
        count_if("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return numbered.groupBy(key, "_span").agg(*aggs).drop("_span")
