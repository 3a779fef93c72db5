"""Data quality checks that determine whether a sale is valid for analysis.

A comparison with a null never sets a flag, so a sale with no price or date is kept. Coordinates
are the only values that are flagged for being null.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, expr

from hearthline.operators.coercion import NUMBER_COLUMNS, coerce_string_columns
from hearthline.operators.selection import filter_by_property_type, filter_not_null
from hearthline.schemas import require_columns

CHECKED_COLUMNS = (
    *NUMBER_COLUMNS,
    "listingcontractdate",
    "purchasecontractdate",
    "closedate",
    "latitude",
    "longitude",
)

NUMERIC_FLAGS = ("invalid_numeric_flag",)
DATE_FLAGS = (
    "listing_after_close_flag",
    "purchase_after_close_flag",
    "negative_timeline_flag",
)
COORDINATE_FLAGS = (
    "missing_coord_flag",
    "zero_coord_flag",
    "positive_lon_flag",
    "out_of_state_flag",
)
QUALITY_FLAGS = NUMERIC_FLAGS + DATE_FLAGS + COORDINATE_FLAGS


@dataclass(frozen=True)
class Region:
    """The market's bounding box, in degrees. All bounds are inclusive."""

    south: float
    north: float
    west: float
    east: float

    @property
    def condition(self) -> str:
        """SQL predicate that is true if ``latitude`` and ``longitude`` are in the bounding box."""
        return self.holds("latitude", "longitude")

    def holds(self, latitude: str, longitude: str) -> str:
        """Return the bounding box predicate for the given latitude and longitude SQL expressions."""
        return (
            f"{latitude} >= {self.south} AND {latitude} <= {self.north}"
            f" AND {longitude} >= {self.west} AND {longitude} <= {self.east}"
        )


CALIFORNIA = Region(south=32, north=43, west=-125, east=-114)


def build_quality_checks(region: Region = CALIFORNIA) -> dict[str, str]:
    """Map each flag to the SQL predicate that sets it. The predicates never evaluate to null."""
    conditions = {
        "invalid_numeric_flag": (
            "closeprice <= 0 OR livingarea <= 0 OR daysonmarket < 0"
            " OR bedroomstotal < 0 OR bathroomstotalinteger < 0"
        ),
        "listing_after_close_flag": "listingcontractdate > closedate",
        "purchase_after_close_flag": "purchasecontractdate > closedate",
        "negative_timeline_flag": "listingcontractdate > purchasecontractdate",
        "missing_coord_flag": "latitude IS NULL OR longitude IS NULL",
        "zero_coord_flag": "latitude = 0 OR longitude = 0",
        "positive_lon_flag": "longitude > 0",
        "out_of_state_flag": f"NOT ({region.condition})",
    }
    return {flag: f"(({condition}) IS TRUE)" for flag, condition in conditions.items()}


def add_quality_flags(df: DataFrame, region: Region = CALIFORNIA) -> DataFrame:
    """Add the eight ``QUALITY_FLAGS`` columns. A row can have more than one flag set."""
    require_columns(df, CHECKED_COLUMNS)
    return df.withColumns(
        {flag: expr(check) for flag, check in build_quality_checks(region).items()}
    )


def has_any_flag(flags: tuple[str, ...] = QUALITY_FLAGS) -> Column:
    """Return whether a row from ``add_quality_flags`` has any of the given flags set."""
    return expr(" OR ".join(flags))


def drop_quality_flags(df: DataFrame) -> DataFrame:
    """Drop the quality flag columns."""
    return df.drop(*QUALITY_FLAGS)


def filter_valid_rows(df: DataFrame, region: Region = CALIFORNIA) -> DataFrame:
    """Return the rows that pass every quality check, regardless of property type."""
    require_columns(df, CHECKED_COLUMNS)
    # The checks already imply the bounding box, but predicate pushdown needs plain range filters.
    return df.filter(
        f"{region.condition} AND NOT ({' OR '.join(build_quality_checks(region).values())})"
    )


def clean_residential_sales(df: DataFrame, region: Region = CALIFORNIA) -> DataFrame:
    """Return the *clean sales*: residential rows that pass every check. Duplicates are kept.

    Date and numeric columns that are still strings are parsed first; invalid values become null.
    """
    require_columns(df, ["propertytype", *CHECKED_COLUMNS])
    return filter_valid_rows(coerce_string_columns(filter_by_property_type(df)), region)


def flag_count_aggs() -> dict[str, Column]:
    """Return one aggregate per flag that counts the rows with that flag set."""
    return {flag: expr(f"count_if({flag}) AS {flag}") for flag in QUALITY_FLAGS}


def count_quality_flags(flagged_df: DataFrame) -> DataFrame:
    """Count rows per flag. A row with several flags set is counted under each of them."""
    counts_df = flagged_df.agg(*flag_count_aggs().values())
    return counts_df.unpivot([], list(QUALITY_FLAGS), "flag_name", "flagged_count")


def summarize_cleaning(flagged_df: DataFrame) -> DataFrame:
    """Return a single row with the row counts before and after cleaning, and the number removed."""
    return flagged_df.agg(
        count("*").alias("rows_before"),
        count_if(~has_any_flag()).alias("rows_after"),
        count_if(has_any_flag()).alias("rows_removed"),
    )


def count_defects_by(flagged_df: DataFrame, *keys: str) -> DataFrame:
    """Count rows with invalid numbers, dates and coordinates per group, and the share removed."""
    return (
        filter_not_null(flagged_df, *keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            count_if(has_any_flag(NUMERIC_FLAGS)).alias("bad_numbers"),
            count_if(has_any_flag(DATE_FLAGS)).alias("bad_dates"),
            count_if(has_any_flag(COORDINATE_FLAGS)).alias("bad_coordinates"),
            count_if(has_any_flag()).alias("removed_count"),
        )
        .withColumn("removed_share", expr("removed_count / row_count"))
    )
