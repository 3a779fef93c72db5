"""Listing office metrics. Office names are matched ignoring case and surrounding spaces."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number, struct

from hearthline.functions.evaluation import expand_struct_once
from hearthline.functions.text import normalize_name
from hearthline.operators.quantiles import summarize_with_medians
from hearthline.operators.selection import filter_not_null
from hearthline.workspace import checkpoint, materialize_to_parquet


def rank_top_offices_by_county(sales_df: DataFrame, size: int = 10) -> DataFrame:
    """Return each county's top offices by dollar volume, with their share of the county total."""
    office_volumes_df = checkpoint(
        filter_not_null(sales_df, "countyorparish", "closeprice")
        .groupBy("countyorparish", normalize_name("listofficename").alias("office"))
        .agg(expr("count(*) AS sale_count"), expr("sum(closeprice) AS dollar_volume"))
    ).frame
    county_volumes_df = office_volumes_df.groupBy("countyorparish").agg(
        expr("sum(dollar_volume) AS county_volume")
    )
    # Spark applies the rank limit before the shuffle, so no task receives all of a county's offices.
    rank_window = Window.partitionBy("countyorparish").orderBy(
        desc("dollar_volume"), "office"
    )
    return (
        office_volumes_df.filter("office IS NOT NULL")
        .withColumn("office_rank", row_number().over(rank_window))
        .filter(f"office_rank <= {size}")
        .join(county_volumes_df, "countyorparish")
        .selectExpr(
            "countyorparish",
            "office_rank",
            "office",
            "sale_count",
            "dollar_volume",
            "try_divide(dollar_volume, county_volume) AS volume_share",
        )
    )


def build_office_scorecard(snapshots_df: DataFrame) -> DataFrame:
    """Summarize each office's listings, agents, closings, price cuts and median lowest list price."""
    office_col = expand_struct_once(
        struct(normalize_name("listofficename").alias("office"))
    )
    valid_df = filter_not_null(
        snapshots_df.select("*", office_col), "listingkey", "office"
    )
    listings_df = valid_df.groupBy("office", "listingkey").agg(
        expr("bool_or(mlsstatus = 'Closed') AS closed"),
        expr("bool_or(listprice < originallistprice) AS reduced"),
        expr("min(listprice) AS listprice"),
    )
    office_metrics_df = summarize_with_medians(
        materialize_to_parquet(listings_df.drop("listingkey"), "office-listings").frame,
        by=["office"],
        aggregates=[
            expr("count(*) AS listing_count"),
            expr("count_if(closed) AS closed_count"),
            expr("count_if(reduced) AS reduced_count"),
        ],
        median_of=["listprice"],
    )
    agent_counts_df = valid_df.groupBy("office").agg(
        expr("count(DISTINCT listagentfullname) AS agent_count")
    )
    return office_metrics_df.join(agent_counts_df, "office").select(
        "office",
        "listing_count",
        "agent_count",
        "closed_count",
        "reduced_count",
        "median_listprice",
    )
