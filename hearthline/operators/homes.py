"""Entity resolution for homes, which get a new listing key each time they are listed or sold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag, struct

from hearthline.functions.evaluation import expand_struct_once
from hearthline.functions.text import normalize_address, normalize_postal_code
from hearthline.operators.components import connected_components
from hearthline.operators.joins import join_lookup
from hearthline.operators.quantiles import summarize_with_medians
from hearthline.operators.selection import filter_not_null
from hearthline.workspace import checkpoint, materialize_to_parquet

_ADDRESS_KEY = ["address", "postal_code"]
_FOOTPRINT_KEY = ["latitude", "longitude", "livingarea"]


def with_address_key(df: DataFrame) -> DataFrame:
    """Add the normalized ``address`` and ``postal_code``, which together identify a home."""
    key = struct(
        normalize_address("unparsedaddress").alias("address"),
        normalize_postal_code("postalcode").alias("postal_code"),
    )
    return df.select("*", expand_struct_once(key))


def repeat_sale_pairs(sales: DataFrame) -> DataFrame:
    """Pair each sale with the home's previous sale, adding the days held and the price ratio.

    Sales with the same address and date are deduplicated, keeping the highest price. This also
    limits each window partition to one row per day, however many rows share an address.
    """
    address_window = Window.partitionBy(*_ADDRESS_KEY).orderBy("closedate")
    return (
        filter_not_null(
            with_address_key(sales), *_ADDRESS_KEY, "closedate", "closeprice"
        )
        .groupBy(*_ADDRESS_KEY, "closedate")
        .agg(expr("max(closeprice) AS closeprice"))
        .withColumns(
            {
                "previous_date": lag("closedate").over(address_window),
                "previous_price": lag("closeprice").over(address_window),
            }
        )
        .filter("previous_date IS NOT NULL")
        .selectExpr(
            "*",
            "datediff(closedate, previous_date) AS held_days",
            "try_divide(closeprice, previous_price) AS resale_ratio",
        )
    )


def resale_gains(pairs: DataFrame) -> DataFrame:
    """Compute the median resale ratio and share of losses by resale year and whole years held."""
    resales = pairs.selectExpr(
        "year(closedate) AS year",
        "int(timestampdiff(YEAR, to_timestamp_ntz(previous_date), to_timestamp_ntz(closedate)))"
        " AS held_years",
        "resale_ratio",
    )
    return summarize_with_medians(
        checkpoint(resales).frame,
        by=["year", "held_years"],
        aggregates=[
            expr("count(*) AS resale_count"),
            expr("avg(int(resale_ratio < 1)) AS loss_share"),
        ],
        median_of=["resale_ratio"],
    )


def link_listings(listings: DataFrame) -> DataFrame:
    """Return each listing key with the ``home_id`` and ``listing_count`` of its home.

    Listings are linked if they share an address, or coordinates and living area. A home is a
    connected component of linked listings, and its ID is its lowest listing key.
    """
    valid_listings = filter_not_null(listings, "listingkey")
    labels = connected_components(_build_listing_edges(valid_listings)).frame
    homes = labels.groupBy("label").agg(
        expr("min(node) AS home_id"), expr("count(*) AS listing_count")
    )
    linked_listings = join_lookup(labels, homes, ["label"]).withColumnRenamed(
        "node", "listingkey"
    )
    return (
        valid_listings.select("listingkey")
        .distinct()
        .join(linked_listings, "listingkey", "left")
        .selectExpr(
            "listingkey",
            "coalesce(home_id, listingkey) AS home_id",
            "coalesce(listing_count, 1) AS listing_count",
        )
    )


def _build_listing_edges(listings: DataFrame) -> DataFrame:
    """Link each listing to the lowest listing key that shares a match key, avoiding all pairs."""
    # Both match key types share one schema; unused columns hold sentinel values no real key has.
    match_keys = with_address_key(listings).selectExpr(
        "listingkey",
        f"""stack(2,
            address, postal_code, 0D, 0D, 0D,
            '', '', nullif(latitude, 0), nullif(longitude, 0), nullif(livingarea, 0)
        ) AS ({', '.join(_ADDRESS_KEY + _FOOTPRINT_KEY)})""",
    )
    match_keys = materialize_to_parquet(
        filter_not_null(match_keys, *_ADDRESS_KEY, *_FOOTPRINT_KEY), "listing-traits"
    ).frame
    shared_keys = (
        match_keys.groupBy(*_ADDRESS_KEY, *_FOOTPRINT_KEY)
        .agg(expr("min(listingkey) AS lowest"), expr("max(listingkey) AS highest"))
        .filter("lowest < highest")
    )
    matched_listings = join_lookup(
        match_keys, shared_keys, _ADDRESS_KEY + _FOOTPRINT_KEY, "inner"
    )
    return matched_listings.selectExpr("listingkey AS node", "lowest AS neighbor")
