"""Geospatial queries: neighborhoods, distance to the coast and comparable sales."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.models import neighborhoods
from hearthline.operators import comparables, coordinates, spatial
from hearthline.operators.coercion import union_history
from hearthline.operators.selection import filter_by_property_type
from hearthline.plans import stages
from hearthline.queries.inputs import Tables, resolve_output_folder
from hearthline.schemas import SOLD

SWEEP_CLUSTER_COUNTS = (50, 100, 250, 500, 1000)

_LOCATION_COLUMNS = ("listingkey", "latitude", "longitude")
_SPATIAL_COLUMNS = (
    *_LOCATION_COLUMNS,
    "yrmo",
    "price_per_sqft",
    "micro_neighborhood_id",
    "price_momentum_lag1",
    "distance_to_coast_miles",
)


def fit_neighborhoods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write 500 micro-neighborhood cluster centers from the coordinates of clean sales."""
    folder = resolve_output_folder(spark, output_dir, "centers")
    return stages.store_centers(Tables(spark, data_dir).clean_sales(), folder).table


def neighborhood_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep the cluster count from 50 to 1,000 to check the choice of 500 micro-neighborhoods."""
    return neighborhoods.sweep_neighborhoods(
        Tables(spark, data_dir).clean_sales(), SWEEP_CLUSTER_COUNTS
    )


def refine_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the stored centers with ten k-means iterations on current sales, keeping their IDs."""
    tables = Tables(spark, data_dir)
    return neighborhoods.refine_centers(tables.clean_sales(), tables.centers())


def assign_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing to the nearest stored neighborhood center."""
    tables = Tables(spark, data_dir)
    labeled_listings = spatial.assign_neighborhoods(tables.listings(), tables.centers())
    return labeled_listings.selectExpr(*_LOCATION_COLUMNS, "micro_neighborhood_id")


def spatial_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit neighborhoods and write the engineered sales with their three spatial features."""
    centers = fit_neighborhoods(spark, data_dir, output_dir)
    folder = resolve_output_folder(spark, output_dir, "spatial")
    sales = Tables(spark, data_dir).engineered_sales()
    return stages.store_spatial(sales, centers, folder).table.selectExpr(
        *_SPATIAL_COLUMNS
    )


def spatial_features_given_centers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write spatial features using the stored centers, so labels are stable across runs."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "spatial")
    features_df = stages.store_spatial(
        tables.engineered_sales(), tables.centers(), folder
    ).table
    return features_df.selectExpr(*_SPATIAL_COLUMNS)


def neighborhood_price_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sorted panel of monthly neighborhood price levels and their lagged values."""
    return spatial.sort_panel(
        spatial.add_price_momentum(_build_price_panel(spark, data_dir))
    )


def neighborhood_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten neighborhoods per month by increase in price per square foot."""
    return spatial.rank_top_movers(_build_price_panel(spark, data_dir))


def neighborhoods_versus_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how well micro-neighborhoods, postal codes and counties explain prices."""
    tables = Tables(spark, data_dir)
    return spatial.compare_segmentations(tables.engineered_sales(), tables.centers())


def distance_to_coast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's distance in miles to the nearest of five coastal reference points."""
    distances_df = spatial.distance_to_coast(Tables(spark, data_dir).listings())
    return distances_df.selectExpr(*_LOCATION_COLUMNS, "distance_to_coast_miles")


def nearest_shore_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest point on the full shoreline, and its distance, for each clean sale."""
    tables = Tables(spark, data_dir)
    distances_df = spatial.nearest_shore_point(
        tables.clean_sales(), tables.shore_points()
    )
    return distances_df.selectExpr(*_LOCATION_COLUMNS, "point_id", "shore_miles")


def price_by_coast_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median prices by distance from the coast, in ten-mile buckets."""
    return spatial.compute_price_by_coast_distance(
        Tables(spark, data_dir).engineered_sales()
    )


def repair_sale_coordinates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write residential sales, repairing invalid coordinates from their raw values or address."""
    tables = Tables(spark, data_dir)
    known_locations = union_history(
        history.select(*coordinates.LOCATION_COLUMNS)
        for history in tables.histories().values()
    )
    sales = filter_by_property_type(tables.sales()).selectExpr(*SOLD.fields)
    result = stages.write_repaired_sales(
        sales,
        known_locations,
        resolve_output_folder(spark, output_dir, "repaired_sales"),
    )
    return result.table.select(
        "listingkey", "closedate", "coordinate_source", "latitude", "longitude"
    )


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each sale against the five nearest sales within a mile in the prior 180 days."""
    return comparables.find_comparable_sales(Tables(spark, data_dir).engineered_sales())


def _build_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    labeled_sales = spatial.assign_neighborhoods(
        tables.engineered_sales(), tables.centers()
    )
    return spatial.build_neighborhood_price_panel(labeled_sales)
