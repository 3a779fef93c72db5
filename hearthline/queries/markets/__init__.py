"""Dashboard tables for counties, offices and mortgage rates."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.operators import market, offices, revisions, segments
from hearthline.operators.features import engineer
from hearthline.operators.quality import filter_valid_rows
from hearthline.operators.rates import join_rate_as_of, add_monthly_payment
from hearthline.operators.selection import filter_by_property_type
from hearthline.queries.inputs import Tables
from hearthline.queries.lifecycles import month_end_inventory


def county_month_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, median prices, days on market and bidding pressure per county and month."""
    return market.compute_county_month_metrics(
        Tables(spark, data_dir).engineered_sales()
    )


def county_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year change in price per square foot by county."""
    return market.county_price_trend(Tables(spark, data_dir).engineered_sales())


def approx_county_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of price per square foot by county and year."""
    return market.compute_approx_price_quantiles(
        Tables(spark, data_dir).engineered_sales()
    )


def segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means over a cube of county, property subtype and year, including subtotals."""
    dimensions = ["countyorparish", "propertysubtype", "year"]
    return segments.build_segment_cube(
        Tables(spark, data_dir).engineered_sales(), dimensions
    )


def market_activity_and_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new listings, closings, median price and mortgage rate per month."""
    tables = Tables(spark, data_dir)
    return market.compute_market_activity(
        tables.engineered_sales(), tables.residential_listings(), tables.rates()
    )


def months_of_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute months of supply per county to distinguish buyers' from sellers' markets."""
    inventory = month_end_inventory(spark, data_dir)
    tables = Tables(spark, data_dir)
    return market.compute_months_of_supply(
        inventory, tables.clean_sales(), tables.sales()
    )


def county_rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross rental yield per county and year from closed leases and home sales."""
    tables = Tables(spark, data_dir)
    leases = filter_valid_rows(
        filter_by_property_type(tables.sales(), "ResidentialLease")
    )
    return market.compute_rental_yield(tables.engineered_sales(), engineer(leases))


def county_month_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report point-in-time metrics per county and month, and how later extracts revised them."""
    return revisions.compute_county_month_revisions(
        Tables(spark, data_dir).clean_sales()
    )


def price_cut_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what overpricing costs: days on market and price achieved by depth of the price cut."""
    return market.compute_price_cut_outcomes(Tables(spark, data_dir).engineered_sales())


def county_rate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sensitivity of price per square foot to the mortgage rate for each county."""
    tables = Tables(spark, data_dir)
    return market.compute_county_rate_sensitivity(
        tables.engineered_sales(), tables.rates()
    )


def payment_at_contract_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the mortgage rate as of each purchase contract date and compute the monthly payment."""
    tables = Tables(spark, data_dir)
    sales_with_rates = join_rate_as_of(
        tables.clean_sales(), tables.rates(), "purchasecontractdate"
    )
    return add_monthly_payment(sales_with_rates).selectExpr(
        "listingkey",
        "purchasecontractdate",
        "closeprice",
        "rate_date",
        "rate_30yr_fixed",
        "monthly_payment",
    )


def top_offices_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten listing offices per county by closed dollar volume, with market share."""
    return offices.rank_top_offices_by_county(Tables(spark, data_dir).clean_sales())


def office_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each office's residential listings, agents, closings, price cuts and prices."""
    return offices.build_office_scorecard(
        Tables(spark, data_dir).residential_listings()
    )
