"""Cumulative days on market per home across relistings, which reset the per-listing count."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    datediff,
    expr,
    greatest,
    least,
    lit,
)

from hearthline.operators.joins import join_lookup
from hearthline.operators.listings import END_DATE_SQL, build_listing_lifecycles
from hearthline.workspace import materialize_to_parquet

_PRECEDING_ROWS_FRAME = Window.unboundedPreceding, -1


def compute_cumulative_days_on_market(
    snapshots_df: DataFrame,
    homes_df: DataFrame,
    closings_df: DataFrame,
    cutoff_date: date | None,
) -> DataFrame:
    """Compute cumulative days on market, returning one row per home and spell.

    A *spell* is a sequence of a home's listings, ordered by start date and key, up to and including
    one that sold. ``cumulative_days`` counts the days on which any of them was on the market, so
    overlaps count once and gaps are excluded. Listings are aggregated by start date before any
    per-home window is applied, which limits those windows to one row per calendar day.

    Args:
        snapshots_df: Snapshots of the listings to include.
        homes_df: Mapping from ``listingkey`` to ``home_id``.
        closings_df: Rows with the ``listingkey`` of each sold listing.
        cutoff_date: Exclusive upper bound on the days counted.
    """
    sold_df = closings_df.select("listingkey", lit(True).alias("is_sold")).distinct()
    intervals_df = materialize_to_parquet(
        build_listing_lifecycles(snapshots_df)
        .filter(f"{END_DATE_SQL} >= listed_on")
        .join(homes_df, "listingkey")
        .join(sold_df, "listingkey", "left")
        .select(
            "home_id",
            "listingkey",
            "listed_on",
            least(expr(END_DATE_SQL), lit(cutoff_date)).alias("ended_on"),
            expr("is_sold IS TRUE AS is_sold"),
        ),
        "listing-stays",
    ).frame

    last_listing_sql = """struct(
        listed_on, listingkey AS last_listingkey,
        greatest(datediff(ended_on, listed_on), 0) AS last_listing_days, is_sold
    )"""
    prior_days_window = (
        Window.partitionBy("home_id", "spell_no")
        .orderBy("listed_on")
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    non_overlapping_start = greatest(
        "listed_on", F.max("ended_on").over(prior_days_window)
    )
    return (
        _add_spell_number(intervals_df)
        .groupBy("home_id", "spell_no", "listed_on")
        .agg(
            expr("count(*) AS listings"),
            expr("max(ended_on) AS ended_on"),
            expr(f"max({last_listing_sql}) AS last"),
        )
        .withColumn(
            "new_days", greatest(datediff("ended_on", non_overlapping_start), lit(0))
        )
        .groupBy("home_id", "spell_no")
        .agg(
            expr("sum(listings) AS listing_count"),
            expr("min(listed_on) AS first_listed"),
            expr("int(sum(new_days)) AS cumulative_days"),
            expr("max(last) AS last"),
        )
        .select("*", "last.*")
        .drop("last", "listed_on")
    )


def _add_spell_number(intervals_df: DataFrame) -> DataFrame:
    """Add ``spell_no``: one plus the count of the home's prior sold listings, by date and key."""
    home_day_keys = ["home_id", "listed_on"]
    prior_days_window = (
        Window.partitionBy("home_id")
        .orderBy("listed_on")
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    prior_sales_df = (
        intervals_df.groupBy(*home_day_keys)
        .agg(count_if("is_sold").alias("sold"))
        .select(
            *home_day_keys, F.sum("sold").over(prior_days_window).alias("sold_earlier")
        )
        .filter("sold_earlier > 0")
    )
    same_day_window = (
        Window.partitionBy(*home_day_keys)
        .orderBy("listingkey")
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    spell_no = (
        1 + coalesce("sold_earlier", lit(0)) + count_if("is_sold").over(same_day_window)
    )
    return join_lookup(intervals_df, prior_sales_df, home_day_keys).withColumn(
        "spell_no", spell_no.cast("int")
    )
