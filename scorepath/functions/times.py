"""Helpers for UTC timestamps stored as ``timestamp_ntz`` with second precision.

Timezone-naive values keep results independent of the session time zone and daylight saving time.
"""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, lit, pmod, trunc, when

LAST_EPOCH_SECOND = 253_402_300_799  # 9999-12-31 23:59:59
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_YEAR_FIRST_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
)
_DAY_FIRST_DATE_PATTERN = r"\A([0-9]{1,2})-([0-9]{1,2})-(?!0000)([0-9]{4})\z"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def parse_time(column: str) -> Column:
    """Parse ``yyyy-M-d H:m:s``, or ``d-M-yyyy`` as midnight. Return null for other formats and invalid dates."""
    quoted_col = f"`{column}`"
    # Fast path: zero-padded timestamps skip the regex. With separators at these positions the cast only accepts digits.
    separators = {
        pos: char
        for pos, char in enumerate(_TIMESTAMP_FORMAT, start=1)
        if not char.isalpha()
    }
    separator_checks = [
        f"substr({quoted_col}, {pos}, 1) = '{char}'" for pos, char in separators.items()
    ]
    boundary_check = f"{quoted_col} >= '1' AND substr({quoted_col}, -1) >= '0' AND substr({quoted_col}, -1) <= '9'"
    is_padded = " AND ".join(
        [
            f"octet_length({quoted_col}) = {len(_TIMESTAMP_FORMAT)}",
            *separator_checks,
            boundary_check,
        ]
    )
    return expr(f"""try_cast(CASE
        WHEN {is_padded} OR {quoted_col} RLIKE r'{_YEAR_FIRST_TIME_PATTERN}' THEN {quoted_col}
        WHEN {quoted_col} RLIKE r'{_DAY_FIRST_DATE_PATTERN}' THEN regexp_replace({quoted_col}, r'{_DAY_FIRST_DATE_PATTERN}', '$3-$2-$1')
        END AS TIMESTAMP_NTZ)""")


def parse_bound(text: str) -> datetime:
    """Parse a query's time bound in either :func:`parse_time` format. Invalid input raises instead of yielding null."""
    for time_format in ("%Y-%m-%d %H:%M:%S", "%d-%m-%Y"):
        with suppress(ValueError):
            return datetime.strptime(text, time_format)
    raise ValueError(
        f"{text!r} is neither a date like 25-12-2021 nor a time like 2021-12-25 18:30:00."
    )


def time_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Passing a datetime directly to ``lit`` would use the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp, or null outside the years 1970 to 9999."""
    return _epoch() + when(seconds.between(0, LAST_EPOCH_SECOND), seconds).cast(
        "interval second"
    )


def date_from_epoch_seconds(seconds: Column) -> Column:
    """Return the date part of :func:`from_epoch_seconds` without building an intermediate timestamp."""
    return date_from_unix_date(
        when(seconds.between(0, LAST_EPOCH_SECOND), seconds / SECONDS_PER_DAY).cast(
            "int"
        )
    )


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to seconds since the Unix epoch."""
    return (timestamp - _epoch()).cast("long")


def epoch_millis(timestamp: Column) -> Column:
    """Convert a timestamp to milliseconds since the Unix epoch."""
    return epoch_seconds(timestamp) * 1000


def duration_millis(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in milliseconds. The result may be zero or negative."""
    return (end - start).cast("long") * 1000


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return timestamp.cast("string")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp - pmod(epoch_seconds(timestamp), lit(SECONDS_PER_HOUR)).cast(
        "interval second"
    )


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before ``timestamp``."""
    return trunc(timestamp.cast("date"), "week")
