"""Outliers in the price, living area and days on market of clean sales."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.operators import outliers
from hearthline.plans import stages
from hearthline.queries.inputs import Tables, resolve_output_folder


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, IQR fences and the outlier count for each screened metric."""
    sales = Tables(spark, data_dir).clean_sales()
    return outliers.build_fence_report(sales, outliers.iqr_fences(sales))


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences from approximate quartiles, with exact counts of values outside them."""
    sales = Tables(spark, data_dir).clean_sales()
    return outliers.build_fence_report(sales, outliers.compute_approx_fences(sales))


def flag_outlier_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all engineered sales with their three outlier flags."""
    sales = Tables(spark, data_dir).engineered_sales()
    folder = resolve_output_folder(spark, output_dir, "flagged")
    metrics = outliers.OUTLIER_COLUMNS
    return stages.store_flagged(
        sales, outliers.iqr_fences(sales), folder
    ).table.selectExpr(
        "listingkey", "closedate", *metrics, *map(outliers.outlier_flag, metrics)
    )


def drop_outlier_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the engineered sales with outliers removed, plus a report of the filter's impact."""
    sales = Tables(spark, data_dir).engineered_sales()
    folder = resolve_output_folder(spark, output_dir, "filtered")
    return stages.store_filtered(
        sales, outliers.iqr_fences(sales), folder
    ).table.selectExpr(
        "listingkey",
        "countyorparish",
        "yrmo",
        *outliers.OUTLIER_COLUMNS,
        "price_per_sqft"
    )


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales removed by outlier filtering."""
    return outliers.summarize_outliers(
        outliers.flag_outliers(Tables(spark, data_dir).clean_sales())
    )


def median_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median of each screened metric before and after outliers are removed."""
    return outliers.median_shift(
        outliers.flag_outliers(Tables(spark, data_dir).clean_sales())
    )


def county_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-county fences, since statewide ones flag typical homes in expensive counties."""
    report = outliers.build_group_fence_report(
        Tables(spark, data_dir).clean_sales(), "countyorparish"
    )
    return report.withColumnRenamed("group_outliers", "county_outliers")


def trim_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers iteratively until convergence, to show what a single pass misses."""
    return outliers.trim_outliers_iteratively(Tables(spark, data_dir).clean_sales())
