"""Calendar month helpers: string keys and integer indexes for month arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import add_months, date_format, expr, last_day, month, year


def month_key(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, which sorts chronologically."""
    return date_format(date, "yyyy-MM")


def month_number(date: Column | str) -> Column:
    """Return the months since January of year 0, so that differences count calendar months."""
    return year(date) * 12 + month(date) - 1


def month_end_date(month_index: Column) -> Column:
    """Return the last day of the month with the given ``month_number``."""
    return last_day(add_months(expr("DATE '0000-01-01'"), month_index))
