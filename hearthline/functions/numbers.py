"""Rounding and percentage formatting for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, regexp_replace, rint, try_divide, when


def round2(value: Column) -> Column:
    """Round to two decimals: multiply by 100, round half to even, then divide by 100.

    This matches NumPy and pandas. Spark's ``round`` and ``bround`` use the decimal string
    representation of a double and give different results for values such as 0.575.
    """
    return rint(value * 100) / 100


def percent_change(before: Column, after: Column) -> Column:
    """Return the percent change rounded to two decimals, or null if ``before`` is zero."""
    # Adding zero normalizes -0.0 to 0.0.
    return round2(try_divide(after - before, before) * 100) + 0.0


def format_percent(percent: Column) -> Column:
    """Format a percentage with one decimal, or two if needed: ``-5.0%``, ``-14.29%``."""
    two_decimals = format_string("%.2f%%", percent)
    return when(percent.isNotNull(), regexp_replace(two_decimals, "0%$", "%"))


def double_literal(value: float | None) -> str:
    """Return SQL for the exact double value; a bare literal would be parsed as a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"
