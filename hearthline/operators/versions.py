"""Deduplication and reconciliation of records with multiple versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthline.operators.selection import filter_by_status, filter_not_null
from hearthline.schemas import SOLD


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, with nulls sorting lowest.

    The remaining columns break ties, so the result never depends on row order. Using an aggregate
    allows partial aggregation before the shuffle, no matter how many versions a key has.
    """
    tiebreak_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        expr(f"max(struct({', '.join([*order_by, *tiebreak_columns])})) AS winner")
    )
    return latest_df.select(*keys, "winner.*").selectExpr(*df.columns)


def reconcile_closings(listings_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Return closings that appear in only one history or have a mismatched date or price.

    Each history is first deduplicated to the most recently extracted closed version per listing.
    """

    def get_latest_closings(history_df: DataFrame, side: str) -> DataFrame:
        order_by = ["extracted_at", "closedate", "closeprice"]
        closed_df = filter_not_null(
            filter_by_status(history_df, SOLD.status), "listingkey"
        )
        latest_df = get_latest_per_key(
            closed_df.select("listingkey", *order_by), ["listingkey"], order_by
        )
        return latest_df.selectExpr(
            "listingkey",
            f"true AS in_{side}",
            f"closedate AS {side}_closedate",
            f"closeprice AS {side}_closeprice",
        )

    finding_sql = """CASE WHEN in_listing IS NULL THEN 'sale_only'
                      WHEN in_sold IS NULL THEN 'listing_only'
                      WHEN sold_closedate IS DISTINCT FROM listing_closedate
                        OR sold_closeprice IS DISTINCT FROM listing_closeprice THEN 'different'
                 END"""
    return (
        get_latest_closings(sales_df, "sold")
        .join(get_latest_closings(listings_df, "listing"), "listingkey", "full")
        .selectExpr(
            "listingkey",
            f"{finding_sql} AS finding",
            "sold_closedate",
            "sold_closeprice",
            "listing_closedate",
            "listing_closeprice",
        )
        .filter("finding IS NOT NULL")
    )
