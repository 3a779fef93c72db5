"""Repair or impute coordinates that fail the data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from hearthline.operators.homes import with_address_key
from hearthline.operators.joins import join_lookup
from hearthline.operators.quality import CALIFORNIA, Region
from hearthline.operators.quantiles import summarize_with_medians
from hearthline.operators.selection import filter_not_null
from hearthline.workspace import materialize_to_parquet

LOCATION_COLUMNS = ("unparsedaddress", "postalcode", "latitude", "longitude")
COORDINATE_SOURCES = ("given", "sign", "swapped", "address", "postalcode", "none")

_LOCATION_KEYS = {"address": ("address", "postal_code"), "postalcode": ("postal_code",)}
_COORDINATE_VARIANTS = {
    "given": ("given_latitude", "given_longitude"),
    "sign": ("given_latitude", "-given_longitude"),
    "swapped": ("given_longitude", "given_latitude"),
}


def repair_coordinates(
    records: DataFrame, reference_df: DataFrame, region: Region = CALIFORNIA
) -> DataFrame:
    """Assign each record its first candidate point in the region, and add ``coordinate_source``.

    The candidates, in order, are the original point (``given``), that point with its longitude
    negated (``sign``) or its values swapped (``swapped``), and the centers of the record's
    ``address`` and ``postalcode``. If none is valid, the source is ``none`` and the coordinates are
    null. The original values are preserved as ``given_latitude`` and ``given_longitude``.

    Args:
        records: Rows with the ``LOCATION_COLUMNS``. All are kept, including duplicates.
        reference_df: Rows with the same columns. A center is the median latitude and longitude of
            their distinct points in the region; only the centers that are needed are computed.
        region: The area in which coordinates are valid.
    """
    with_originals = records.withColumns(
        {"given_latitude": col("latitude"), "given_longitude": col("longitude")}
    )
    has_valid_variant = " OR ".join(
        region.holds(*point) for point in _COORDINATE_VARIANTS.values()
    )
    enriched = with_address_key(with_originals)
    unresolved = enriched.filter(f"({has_valid_variant}) IS NOT TRUE").select(
        "address", "postal_code"
    )
    reference_points = with_address_key(reference_df.filter(region.condition))

    candidates = dict(_COORDINATE_VARIANTS)
    for source, key in _LOCATION_KEYS.items():
        candidates[source] = f"{source}_latitude", f"{source}_longitude"
        enriched = join_lookup(
            enriched,
            _median_coordinates(reference_points, unresolved, key).toDF(
                *key, *candidates[source]
            ),
            key,
        )

    when_clauses = " ".join(
        f"WHEN {region.holds(lat, lon)}"
        f" THEN struct({lat} AS latitude, {lon} AS longitude, '{source}' AS source)"
        for source, (lat, lon) in candidates.items()
    )
    first_valid = expr(f"CASE {when_clauses} END")
    repaired_columns = {
        "latitude": first_valid.latitude,
        "longitude": first_valid.longitude,
        "coordinate_source": coalesce(first_valid.source, lit("none")),
    }
    return enriched.withColumns(repaired_columns).select(
        *with_originals.columns, "coordinate_source"
    )


def _median_coordinates(
    points: DataFrame, unresolved: DataFrame, key: Sequence[str]
) -> DataFrame:
    required_keys = filter_not_null(unresolved, *key).select(*key).distinct()
    matched_points = join_lookup(
        points.select(*key, "latitude", "longitude"), required_keys, key, "left_semi"
    )
    return summarize_with_medians(
        materialize_to_parquet(matched_points.distinct(), "known-points").frame,
        by=key,
        aggregates=[expr("count(*) AS point_count")],
        median_of=["latitude", "longitude"],
    ).select(*key, "median_latitude", "median_longitude")
