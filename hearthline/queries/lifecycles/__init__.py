"""Queries that track listing and property lifecycles over time."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.operators import homes, listings, spells
from hearthline.operators.coercion import union_history
from hearthline.operators.selection import filter_by_property_type, filter_by_status
from hearthline.operators.versions import reconcile_closings
from hearthline.queries.inputs import Tables
from hearthline.schemas import SOLD


def listing_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse listing snapshots into periods of unchanged status and list price (SCD Type 2)."""
    return listings.build_status_periods(Tables(spark, data_dir).listings())


def listing_cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sale conversion and time to close for each monthly cohort of residential listings."""
    tables = Tables(spark, data_dir)
    return listings.compute_cohort_conversion(
        tables.residential_listings(), tables.sales()
    )


def month_end_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the homes on the market in each county at each month end."""
    snapshots = Tables(spark, data_dir).listings()
    return listings.compute_month_end_inventory(
        filter_by_property_type(snapshots), observed=snapshots
    )


def time_to_contract_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time-to-contract survival curve, treating listings without one as censored."""
    return listings.compute_time_to_contract_curve(
        Tables(spark, data_dir).residential_listings()
    )


def reconcile_listings_and_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closings that do not match between the listing extracts and the sale extracts."""
    tables = Tables(spark, data_dir)
    return reconcile_closings(tables.listings(), tables.sales())


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair consecutive sales of the same home to measure holding period and price change."""
    return homes.repeat_sale_pairs(Tables(spark, data_dir).clean_sales())


def resale_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare typical gain and share of losses between short and long holding periods."""
    return homes.resale_gains(repeat_sale_pairs(spark, data_dir))


def link_property_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve listings of the same home to one ID across relistings and address variants."""
    return homes.link_listings(Tables(spark, data_dir).listings())


def cumulative_days_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each home's cumulative days on market across relistings, until it sells."""
    tables = Tables(spark, data_dir)
    closed_keys = union_history(
        filter_by_status(history, SOLD.status).select("listingkey")
        for history in tables.histories().values()
    )
    [as_of_date] = tables.listings().selectExpr("date(max(extracted_at))").first()
    return spells.compute_cumulative_days_on_market(
        tables.residential_listings(),
        link_property_listings(spark, data_dir),
        closed_keys,
        as_of_date,
    )
