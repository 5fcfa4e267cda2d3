"""Join keys that rewrite ``value >= threshold`` on 32-bit integers as an equi-join.

One number exceeds another if and only if it has a 1 at the most significant bit where they differ. Each key encodes
such a bit position and the prefix above it. A value and a threshold share exactly one key if the condition holds and
none otherwise, so per-key totals sum to per-threshold totals without a nested loop join or a single-partition sort.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, sequence, shiftright, transform

_BITS = 33
# Makes every 32-bit integer, as well as INT_MIN - 1, non-negative and prepends a sentinel 1 bit.
_OFFSET = (1 << _BITS) + (1 << 31) + 1


def value_keys(value: Column) -> Column:
    """Return the array of join keys for ``value``."""
    return _prefixes_followed_by_bit(value.cast("long"), bit=1)


def threshold_keys(threshold: Column) -> Column:
    """Return the array of join keys that matches each value at or above ``threshold`` exactly once."""
    return _prefixes_followed_by_bit(threshold.cast("long") - 1, bit=0)


def _prefixes_followed_by_bit(number: Column, bit: int) -> Column:
    shifts = sequence(lit(0), lit(_BITS - 1))
    prefixes = transform(
        shifts, lambda shift: call_function("shiftright", number + _OFFSET, shift)
    )
    return transform(
        F.filter(prefixes, lambda prefix: prefix % 2 == bit),
        lambda prefix: shiftright(prefix, 1),
    )
