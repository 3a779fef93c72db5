"""Row filters. All use simple comparisons that support predicate pushdown."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit, monotonically_increasing_id

from hearthline.schemas import LISTING, SOLD, RecordKind

RESIDENTIAL = "Residential"


def filter_by_property_type(
    df: DataFrame, property_type: str = RESIDENTIAL
) -> DataFrame:
    """Keep rows with the given property type. Matching is case- and whitespace-sensitive."""
    return df.filter(col("propertytype") == property_type)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with no nulls in ``columns``. Unlike ``dropna``, this filter is pushed down."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns) or "true")


def filter_has_coordinates(df: DataFrame) -> DataFrame:
    """Keep rows that have both a latitude and a longitude."""
    return filter_not_null(df, "latitude", "longitude")


def filter_by_status(df: DataFrame, status: str | None) -> DataFrame:
    """Keep rows that match ``status`` exactly, or all rows if it is None."""
    return df.filter(has_status(status))


def has_status(status: str | None) -> Column:
    """Return a predicate for an exact status match; always true if ``status`` is None."""
    return lit(True) if status is None else col("mlsstatus") == status


def is_of_kind(kind: RecordKind) -> Column:
    """Return a predicate for records that belong in any monthly extract of this kind."""
    return has_status(kind.status) & col(kind.date_column).isNotNull()


def is_dated_between(kind: RecordKind, start: date, end: date) -> Column:
    """Return a predicate for records of this kind dated in ``[start, end)``."""
    record_date = col(kind.date_column)
    return has_status(kind.status) & (record_date >= start) & (record_date < end)


def filter_listed_between(df: DataFrame, start: date, end: date) -> DataFrame:
    """Keep listings of any status that came on the market in ``[start, end)``."""
    return df.filter(is_dated_between(LISTING, start, end))


def filter_closed_between(df: DataFrame, start: date, end: date) -> DataFrame:
    """Keep sales that closed in ``[start, end)``."""
    return df.filter(is_dated_between(SOLD, start, end))


def split_by_extraction_date(
    history_df: DataFrame, cutoff_date: str
) -> tuple[DataFrame, DataFrame]:
    """Split into rows extracted before a UTC date (``yyyy-MM-dd``) and rows on or after it."""
    is_before_cutoff = col("extracted_at") < lit(cutoff_date).cast("timestamp_ntz")
    return history_df.filter(is_before_cutoff), history_df.filter(~is_before_cutoff)


def preview_rows(df: DataFrame, columns: Sequence[str], size: int = 5) -> DataFrame:
    """Return the first rows sorted by ``columns`` ascending, nulls last, numbered by ``row_no``."""
    sort_exprs = [asc_nulls_last(name) for name in columns]
    top_rows_df = df.select(*columns).orderBy(*sort_exprs).limit(size)
    # A top-k result is a single sorted partition, so the generated IDs are consecutive from zero.
    row_no = (monotonically_increasing_id() + 1).cast("int")
    return (
        top_rows_df.coalesce(1)
        .sortWithinPartitions(*sort_exprs)
        .select(row_no.alias("row_no"), "*")
    )
