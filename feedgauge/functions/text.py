"""Number formatting for reports and alerts. Values are rounded half to even, and nulls are rendered as ``n/a``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgauge.functions.measures import round_half_even

NOT_AVAILABLE = "n/a"


def whole_number(value: Column) -> Column:
    """Format a count stored as a double, e.g. ``170``."""
    return _format_or_na(value, "%.0f")


def two_decimals(value: Column) -> Column:
    """Format a ratio to two decimal places, e.g. ``3.69``."""
    return _format_or_na(round_half_even(value, 2), "%.2f")


def two_significant_digits(value: Column) -> Column:
    """Format a potentially small ratio to two significant digits, e.g. ``0.21`` or ``0.0034``."""
    decimals = 1 - F.coalesce(F.floor(F.log10(F.abs(value))), F.lit(0))
    return _format_or_na(round_half_even(value, decimals), "%.2g")


def signed_percent(percent: Column) -> Column:
    """Format a percentage change with its sign, e.g. ``+4.20%``."""
    return _format_or_na(round_half_even(percent, 2), "%+.2f%%")


def _format_or_na(value: Column, pattern: str) -> Column:
    return F.when(value.isNull(), NOT_AVAILABLE).otherwise(
        F.format_string(pattern, value)
    )
