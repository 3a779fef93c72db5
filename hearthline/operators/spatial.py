"""Location features: micro-neighborhoods, their price history, and distance to the coast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, expr, lag, row_number

from hearthline.functions.geo import COAST_ANCHORS, chord_to_miles, haversine_miles
from hearthline.functions.numbers import round2
from hearthline.operators.joins import join_lookup
from hearthline.operators.nearest import add_nearest_site
from hearthline.operators.quantiles import summarize_with_medians
from hearthline.operators.segments import compute_explained_variance
from hearthline.operators.selection import filter_not_null
from hearthline.workspace import materialize_to_parquet

PANEL_KEYS = ("micro_neighborhood_id", "yrmo")


def assign_neighborhoods(df: DataFrame, centers_df: DataFrame) -> DataFrame:
    """Add ``micro_neighborhood_id``: the nearest ``center_id``, cast to a string.

    Distance is measured in unprojected degrees. Rows without coordinates get a null label.
    """
    return (
        add_nearest_site(df, centers_df, "center_id")
        .withColumn("micro_neighborhood_id", expr("string(site_id)"))
        .drop("site_id", "squared_distance")
    )


def build_neighborhood_price_panel(labelled_df: DataFrame) -> DataFrame:
    """Build a panel of sale count and mean price per square foot by neighborhood and month."""
    return (
        filter_not_null(labelled_df, *PANEL_KEYS)
        .groupBy(*PANEL_KEYS)
        .agg(
            expr("count(*) AS sale_count"),
            expr("avg(price_per_sqft) AS mean_price_per_sqft"),
        )
    )


def add_price_momentum(panel_df: DataFrame) -> DataFrame:
    """Add ``price_momentum_lag1``: the neighborhood's mean in its previous month with sales.

    The value is a lagged price level, not a change. Months without sales are skipped.
    """
    neighborhood_window = Window.partitionBy("micro_neighborhood_id").orderBy("yrmo")
    return panel_df.withColumn(
        "price_momentum_lag1", lag("mean_price_per_sqft").over(neighborhood_window)
    )


def sort_panel(panel_df: DataFrame) -> DataFrame:
    """Sort the panel by neighborhood ID (lexicographically), then by month."""
    return panel_df.orderBy(*PANEL_KEYS)


def join_price_momentum(labelled_df: DataFrame, panel_df: DataFrame) -> DataFrame:
    """Join ``price_momentum_lag1`` to each sale on neighborhood and month."""
    momentum_df = add_price_momentum(panel_df).select(
        *PANEL_KEYS, "price_momentum_lag1"
    )
    joined_df = join_lookup(labelled_df, momentum_df, PANEL_KEYS)
    return joined_df.selectExpr(
        *(f"`{name}`" for name in labelled_df.columns), "price_momentum_lag1"
    )


def distance_to_coast(
    df: DataFrame, anchors: Sequence[tuple[float, float]] = COAST_ANCHORS
) -> DataFrame:
    """Add ``distance_to_coast_miles`` to the nearest anchor point, rounded to two decimals."""
    distances = [
        haversine_miles(("latitude", "longitude"), anchor) for anchor in anchors
    ]
    return df.withColumn(
        "distance_to_coast_miles", round2(array_min(array(*distances)))
    )


def nearest_shore_point(df: DataFrame, shore_points_df: DataFrame) -> DataFrame:
    """Add the nearest shoreline point's ``point_id`` and the distance to it, ``shore_miles``."""
    return (
        add_nearest_site(df, shore_points_df, "point_id", on_sphere=True)
        .withColumnRenamed("site_id", "point_id")
        .withColumn("shore_miles", round2(chord_to_miles(col("squared_distance"))))
        .drop("squared_distance")
    )


def add_spatial_features(
    features_df: DataFrame,
    centers_df: DataFrame,
    coast: Sequence[tuple[float, float]] = COAST_ANCHORS,
) -> DataFrame:
    """Add each sale's neighborhood, lagged neighborhood price level, and distance to the coast.

    The labelled sales are materialized so that the nearest-center search runs only once.
    """
    labelled_df = materialize_to_parquet(
        assign_neighborhoods(features_df, centers_df), "labelled-sales"
    ).frame
    return distance_to_coast(
        join_price_momentum(labelled_df, build_neighborhood_price_panel(labelled_df)),
        coast,
    )


def rank_top_movers(panel_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top neighborhoods by the ratio of current to previous price level."""
    # Round to nine decimals so that floating-point summation order cannot break ties.
    rank_window = Window.partitionBy("yrmo").orderBy(
        F.round("level_ratio", 9).desc(), "center_id"
    )
    return (
        add_price_momentum(panel_df)
        .selectExpr(
            "yrmo",
            "bigint(micro_neighborhood_id) AS center_id",
            "sale_count",
            "try_divide(mean_price_per_sqft, price_momentum_lag1) AS level_ratio",
        )
        .filter("level_ratio IS NOT NULL")
        .withColumn("mover_rank", row_number().over(rank_window))
        .filter(f"mover_rank <= {top_n}")
        .select("yrmo", "mover_rank", "center_id", "sale_count", "level_ratio")
    )


def compute_price_by_coast_distance(
    features_df: DataFrame, band_miles: int = 10
) -> DataFrame:
    """Compute the sale count and exact median prices per band of distance from the coast."""
    band_start = expr(
        f"int(floor(distance_to_coast_miles / {band_miles}) * {band_miles})"
    )
    return summarize_with_medians(
        distance_to_coast(features_df).withColumn("band_start_miles", band_start),
        by=["band_start_miles"],
        aggregates=[expr("count(*) AS sale_count")],
        median_of=["closeprice", "price_per_sqft"],
    )


def compare_segmentations(features_df: DataFrame, centers_df: DataFrame) -> DataFrame:
    """Compare the variance in log price per square foot explained by each location segmentation.

    Neighborhood, postal code and county are evaluated on the same sales: those with a non-null
    price, living area, postal code and county.
    """
    valid_df = filter_not_null(
        features_df, "closeprice", "livingarea", "postalcode", "countyorparish"
    )
    return compute_explained_variance(
        assign_neighborhoods(valid_df, centers_df),
        target="ln(price_per_sqft)",
        segmentations={
            "neighborhood": "micro_neighborhood_id",
            "postalcode": "substring(postalcode, 1, 5)",
            "county": "countyorparish",
        },
    )
