"""Point-in-time county-month metrics and their revisions by later extracts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    collect_list,
    expr,
    lag,
    lead,
    row_number,
    struct,
    to_date,
)

from hearthline.functions.months import month_key
from hearthline.operators.joins import join_lookup
from hearthline.operators.market import COUNTY_MONTH_KEYS
from hearthline.operators.quantiles import summarize_with_medians
from hearthline.operators.selection import filter_not_null
from hearthline.workspace import checkpoint, materialize_to_parquet

_REVISION_KEYS = [*COUNTY_MONTH_KEYS, "as_of_month"]


def compute_county_month_revisions(sales_df: DataFrame) -> DataFrame:
    """Replay the extracts and return a numbered row per change in a county-month's count or median.

    As of the end of each extract month, listings are deduplicated to the latest extracted version
    (ties broken by latest close date, highest price, then last county alphabetically). A correction
    can therefore move a sale to another county or month, leaving a count of 0 and a null median.

    Metrics are computed only for months in which a version enters or leaves a county-month, and
    every window partition has at most one row per calendar month.
    """
    versions_df = materialize_to_parquet(
        _build_validity_intervals(sales_df), "sale-versions"
    ).frame
    boundaries_df = versions_df.selectExpr(
        *COUNTY_MONTH_KEYS, "stack(2, since, until) AS as_of_month"
    )
    change_points_df = checkpoint(
        filter_not_null(boundaries_df, "as_of_month").distinct()
    ).frame
    change_months_df = change_points_df.groupBy(*COUNTY_MONTH_KEYS).agg(
        collect_list("as_of_month").alias("months")
    )
    as_of_sales_df = join_lookup(
        versions_df, change_months_df, COUNTY_MONTH_KEYS, "inner"
    ).selectExpr(
        *COUNTY_MONTH_KEYS,
        "explode(filter(months, m -> m >= since AND (until IS NULL OR m < until))) AS as_of_month",
        "closeprice",
    )
    metrics_df = summarize_with_medians(
        as_of_sales_df,
        _REVISION_KEYS,
        [expr("count(*) AS sale_count")],
        median_of=["closeprice"],
    )

    revision_window = Window.partitionBy(*COUNTY_MONTH_KEYS).orderBy("as_of_month")
    metrics_struct = struct("sale_count", "median_closeprice")
    return (
        change_points_df.join(metrics_df, _REVISION_KEYS, "left")
        .fillna(0, ["sale_count"])
        .withColumn(
            "is_unchanged",
            metrics_struct.eqNullSafe(lag(metrics_struct).over(revision_window)),
        )
        .filter("NOT is_unchanged")
        .withColumn("revision_no", row_number().over(revision_window))
        .select(*_REVISION_KEYS, "revision_no", "sale_count", "median_closeprice")
    )


def _build_validity_intervals(sales_df: DataFrame) -> DataFrame:
    """Return each listing's latest version per extract month, valid over ``[since, until)``."""
    next_version_month = lead("since").over(
        Window.partitionBy("listingkey").orderBy("since")
    )
    return (
        filter_not_null(sales_df, "listingkey", "countyorparish", "closedate")
        .groupBy("listingkey", month_key(to_date("extracted_at")).alias("since"))
        .agg(
            expr(
                "max(struct(extracted_at, closedate, closeprice, countyorparish)) AS winner"
            )
        )
        .select(
            "winner.countyorparish",
            month_key("winner.closedate").alias("yrmo"),
            "winner.closeprice",
            "since",
            next_version_month.alias("until"),
        )
    )
