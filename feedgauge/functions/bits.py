"""Bitmasks stored in a long. Unlike arrays, they can be merged with ``bit_or`` in a hash aggregate."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64


def bit(position: Column) -> Column:
    """Return a bitmask with only the bit at `position` (0 to 63) set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def day_bit(day: Column | str) -> Column:
    """Return a bitmask with only the date's day-of-month bit set. Day 1 maps to bit 0."""
    return bit(F.dayofmonth(day) - 1)


def has_bit(bitmask: Column | str, position: Column | str) -> Column:
    """Check whether the bit at `position` is set."""
    return F.getbit(bitmask, position) == 1
