"""Helpers for lists stored as delimited strings."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import array_size, coalesce, lit, split


def split_exact(text: Column, separator: str) -> Column:
    """Split on a literal ``separator`` from left to right, preserving whitespace and empty elements."""
    return split(text, re.escape(separator), -1)


def list_length(values: Column) -> Column:
    """Return the array length, or 0 for a null array."""
    return coalesce(array_size(values), lit(0))
