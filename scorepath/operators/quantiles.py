"""Exact medians computed without collecting each group's rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def median_summary(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's row count (``rows``), non-null count (``values``), ``minimum`` and exact ``median``.

    Rows are pre-aggregated into a histogram, so the window processes one row per distinct value in each group.
    This suits low-cardinality measurements, such as durations in seconds.
    """
    histogram = df.groupBy(*group_cols, value_col).agg(
        count("*").alias("rows"), count(value_col).alias("values")
    )
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("values").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "total": F.sum("values").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )

    def min_value_where(condition: Column) -> Column:
        return F.min(when(condition, col(value_col))).cast("double")

    twice_running_count = 2 * col("reached")
    total = col("total")
    return cumulative.groupBy(*group_cols).agg(
        F.sum("rows").alias("rows"),
        F.sum("values").alias("values"),
        F.min(value_col).alias("minimum"),
        (
            (
                min_value_where(twice_running_count >= total)
                + min_value_where(twice_running_count > total)
            )
            / 2
        ).alias("median"),
    )
