"""Queries that run the market analysis stages, individually or end to end, and their reports."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.operators import quality, rates, sampling, segments
from hearthline.operators.features import engineer
from hearthline.operators.selection import filter_by_property_type, preview_rows
from hearthline.plans import market_analysis, stages
from hearthline.queries.inputs import Tables, resolve_output_folder
from hearthline.schemas import LISTING, SOLD
from hearthline.sources.literals import create_literal_df
from hearthline.sources.rates import write_rates
from hearthline.sources.stages import read_stage
from hearthline.workspace import checkpoint

# Covers the three West Coast states with four coastline points. The globs also match backup files.
WEST_COAST_SETTINGS = market_analysis.AnalysisSettings(
    sold_pattern="sold_*",
    listing_pattern="listing_*",
    region=quality.Region(south=32, north=49, west=-125, east=-114),
    coast=((32.72, -117.25), (34.45, -120.47), (40.44, -124.41), (46.25, -124.05)),
)


def run_market_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the archived CSV extracts and summarize its seven stage tables."""
    folder = resolve_output_folder(spark, output_dir, "analysis")
    return _analyze_archive(
        Tables(spark, data_dir), folder, market_analysis.AnalysisSettings()
    )


def run_regional_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: market_analysis.AnalysisSettings = WEST_COAST_SETTINGS,
) -> DataFrame:
    """Run the full pipeline with custom globs, region and coastline and return the final sales."""
    folder = resolve_output_folder(spark, output_dir, "analysis")
    _analyze_archive(Tables(spark, data_dir), folder, settings)
    return read_stage(spark, f"{folder}/spatial").selectExpr(
        "listingkey",
        "latitude",
        "longitude",
        "closeprice",
        "rate_30yr_fixed",
        "yrmo",
        "price_per_sqft",
        "micro_neighborhood_id",
        "price_momentum_lag1",
        "distance_to_coast_miles",
    )


def feed_to_county_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute county means from raw feed pages via extraction, cleaning and feature engineering."""
    folder = resolve_output_folder(spark, output_dir, "feed_summary")
    return market_analysis.summarize_feed(Tables(spark, data_dir).pages(), folder)


def monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average weekly mortgage rates by calendar month."""
    return rates.compute_monthly_rates(Tables(spark, data_dir).rates())


def enrich_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write residential sales enriched with the mean mortgage rate of their closing month."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "enriched_sales")
    return stages.store_enriched(
        tables.sales(), tables.rates(), SOLD, folder
    ).table.selectExpr(
        "listingkey",
        "countyorparish",
        "closedate",
        "closeprice",
        "year_month",
        "rate_30yr_fixed",
    )


def enrich_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write residential listings enriched with the mean mortgage rate of their listing month."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "enriched_listings")
    enriched = stages.store_enriched(
        tables.listings(), tables.rates(), LISTING, folder
    ).table
    return enriched.selectExpr(
        "listingkey",
        "mlsstatus",
        "listingcontractdate",
        "listprice",
        "year_month",
        "rate_30yr_fixed",
    )


def quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every residential sale with the eight data quality flags used for cleaning."""
    return _load_flagged_sales(spark, data_dir).selectExpr(
        "listingkey", "closedate", "closeprice", *quality.QUALITY_FLAGS
    )


def quality_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the residential sales that fail each quality check."""
    return quality.count_quality_flags(_load_flagged_sales(spark, data_dir))


def quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid sales by source system and extract month."""
    return quality.count_defects_by(
        _load_flagged_sales(spark, data_dir), "originatingsystemname", "extract_month"
    )


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count residential sales before and after cleaning, and the number removed."""
    return quality.summarize_cleaning(_load_flagged_sales(spark, data_dir))


def clean_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the enriched sales that pass all numeric, date and location checks."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "cleaned")
    return stages.store_cleaned(
        tables.sales(), tables.rates(), folder
    ).table.selectExpr(
        "listingkey",
        "countyorparish",
        "listingcontractdate",
        "purchasecontractdate",
        "closedate",
        "contractstatuschangedate",
        "closeprice",
        "originallistprice",
        "livingarea",
        "daysonmarket",
        "bedroomstotal",
        "bathroomstotalinteger",
        "latitude",
        "longitude",
        "year_month",
        "rate_30yr_fixed",
    )


def engineer_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write cleaned sales with price, calendar and duration features."""
    folder = resolve_output_folder(spark, output_dir, "engineered")
    return stages.store_engineered(
        Tables(spark, data_dir).clean_sales(), folder
    ).table.selectExpr(
        "listingkey",
        "closedate",
        "closeprice",
        "originallistprice",
        "livingarea",
        "price_ratio",
        "price_per_sqft",
        "days_on_market",
        "year",
        "month",
        "yrmo",
        "listing_to_contract_days",
        "contract_to_close_days",
    )


def means_by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean price, price ratio and days to contract of valid sales by property type."""
    return segments.means_by_property_type(
        engineer(quality.filter_valid_rows(Tables(spark, data_dir).sales()))
    )


def means_by_county(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute mean price, price per square foot, price ratio and days to contract by county."""
    folder = resolve_output_folder(spark, output_dir, "means_by_county")
    return stages.store_county_means(
        Tables(spark, data_dir).engineered_sales(), folder
    ).table


def preview_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five residential sales in key order."""
    residential = filter_by_property_type(Tables(spark, data_dir).sales())
    return preview_rows(
        residential, ["listingkey", "closedate", "closeprice", "latitude", "longitude"]
    )


def sample_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of five engineered sales for a spot check."""
    return sampling.sample_sales(Tables(spark, data_dir).engineered_sales())


def sample_county_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of five rows of the county summary for a spot check."""
    means = checkpoint(
        segments.means_by_county(Tables(spark, data_dir).engineered_sales())
    )
    numbered_rows = enumerate(sampling.sample_counties(means.frame).collect(), 1)
    schema = f"draw_no int, county_count bigint, {means.frame.schema.toDDL()}"
    return create_literal_df(
        spark, ((draw_no, means.rows, *row) for draw_no, row in numbered_rows), schema
    )


def county_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of five cleaned sales per county, including small counties."""
    sales = (
        Tables(spark, data_dir)
        .clean_sales()
        .select("countyorparish", "listingkey", "closedate", "closeprice")
    )
    return sampling.sample_rows(
        sales, by=["countyorparish"], population_column="county_sales"
    )


def _analyze_archive(
    tables: Tables, folder: str, settings: market_analysis.AnalysisSettings
) -> DataFrame:
    input_dir = tables.unpacked_files(settings.sold_pattern, settings.listing_pattern)
    write_rates(tables.rates(), f"{input_dir}/{market_analysis.RATE_FILE}")
    return market_analysis.run_market_analysis(
        tables.spark, input_dir, folder, settings
    )


def _load_flagged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.add_quality_flags(
        filter_by_property_type(Tables(spark, data_dir).sales())
    )
