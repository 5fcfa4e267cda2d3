"""Helpers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def evaluate_once(df: DataFrame, *col_names: str) -> DataFrame:
    """Return ``df`` with the named columns evaluated once, however often downstream filters reference them.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark cannot push a filter
    below the generator that produces the column, so a single-row generator serves as a pushdown barrier.
    """
    other_cols = [name for name in df.columns if name not in col_names]
    return df.select(*other_cols, inline(array(struct(*col_names)))).select(*df.columns)


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Apply ``withColumns``, evaluating each expression once. Use for parsed columns that are filtered downstream."""
    return evaluate_once(df.withColumns(columns), *columns)
