"""64-bit hashing of arbitrary key columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, xxhash64


def key_hash(columns: Sequence[str]) -> Column:
    """Hash a row's key columns. The result depends on their types as well as their values."""
    return xxhash64(*columns)


def key_hash_in(column_types: Mapping[str, str], hashes: Sequence[int]) -> Column:
    """Check whether the :func:`key_hash` of the columns, cast according to ``column_types``, is in ``hashes``.

    The predicate is built as SQL so that thousands of hashes can be passed to Spark in a single call.
    """
    if not hashes:
        return lit(False)
    casts_sql = ", ".join(
        f"try_cast(`{name}` AS {data_type})" for name, data_type in column_types.items()
    )
    return expr(
        f"xxhash64({casts_sql}) IN ({', '.join(f'{value}L' for value in hashes)})"
    )
