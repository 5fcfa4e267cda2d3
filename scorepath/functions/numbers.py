"""Parse numbers from strings. Invalid input returns null instead of failing the job.

Parsers applied to many columns take a column name and use SQL so that Spark builds the expression in one call.
"""

import sys

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# Spark's own cast also accepts NaN, Infinity, hexadecimal floats and type suffixes such as 1d.
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_decimal(column: str, limit: float = sys.float_info.max) -> Column:
    """Parse a decimal string as a double with magnitude at most ``limit``, allowing surrounding whitespace."""
    cast_sql = f"try_cast(`{column}` AS DOUBLE)"
    return expr(
        f"CASE WHEN {_is_safe_to_cast(column)} AND abs({cast_sql}) <= {limit!r}D THEN {cast_sql} END"
    )


def parse_truncated_int(column: str) -> Column:
    """Truncate an optionally padded decimal string to a 32-bit integer, or null on overflow: ``' 12.5'`` gives 12."""
    return expr(
        f"CASE WHEN {_is_safe_to_cast(column)} THEN try_cast(try_cast(`{column}` AS DOUBLE) AS INT) END"
    )


def parse_exact_integer(text: Column, data_type: str) -> Column:
    """Parse optionally signed ASCII digits as ``data_type``. Return null for whitespace, fractions or overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text).try_cast(data_type)


def _is_safe_to_cast(column: str) -> str:
    """Build a SQL predicate that checks whether a cast to double yields a decimal number or null.

    The regex is several times slower than the cast, so non-hexadecimal strings that end in a digit skip it.
    Strings with decimal commas still go through the regex, because they are common and failed casts are slow.
    """
    quoted_col = f"`{column}`"
    return f"""(
        substr({quoted_col}, -1) >= '0' AND substr({quoted_col}, -1) <= '9'
            AND NOT (contains({quoted_col}, 'x') OR contains({quoted_col}, 'X') OR contains({quoted_col}, ','))
        OR {quoted_col} RLIKE r'{_DECIMAL_PATTERN}')"""
