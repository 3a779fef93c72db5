"""Market aggregates over engineered sales. Sales with a null date or county are not grouped."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    percentile_approx,
    sequence,
    try_divide,
)

from hearthline.functions.months import month_end_date, month_key, month_number
from hearthline.operators.quantiles import summarize_with_medians
from hearthline.operators.rates import add_monthly_rate, join_monthly_rate
from hearthline.operators.selection import filter_not_null
from hearthline.operators.versions import get_latest_per_key

COUNTY_MONTH_KEYS = ("countyorparish", "yrmo")

# Values with a smaller range than this are treated as constant, so no regression is computed.
_MIN_SPAN = 1e-6


def compute_county_month_means(engineered_df: DataFrame) -> DataFrame:
    """Compute the sale count and mean prices per county and month, in batch or streaming mode."""
    return (
        filter_not_null(engineered_df, *COUNTY_MONTH_KEYS)
        .groupBy(*COUNTY_MONTH_KEYS)
        .agg(
            expr("count(*) AS sale_count"),
            expr("avg(closeprice) AS mean_closeprice"),
            expr("avg(price_per_sqft) AS mean_price_per_sqft"),
        )
    )


def compute_county_month_metrics(engineered_df: DataFrame) -> DataFrame:
    """Compute volume, exact median prices, days on market and price ratios per county and month."""
    median_columns = ["closeprice", "price_per_sqft", "daysonmarket"]
    metrics_df = summarize_with_medians(
        engineered_df,
        by=COUNTY_MONTH_KEYS,
        aggregates=[
            expr("count(*) AS sale_count"),
            expr("sum(closeprice) AS dollar_volume"),
            expr("avg(price_ratio) AS mean_price_ratio"),
            expr("avg(int(price_ratio > 1)) AS above_asking_share"),
        ],
        median_of=median_columns,
    )
    return metrics_df.selectExpr(
        *COUNTY_MONTH_KEYS,
        "sale_count",
        "dollar_volume",
        *(f"median_{name}" for name in median_columns),
        "mean_price_ratio",
        "above_asking_share",
    )


def county_price_trend(engineered_df: DataFrame, rolling_months: int = 3) -> DataFrame:
    """Compute each county's monthly price per square foot, with a rolling mean and growth ratios.

    The rolling mean is weighted by sale count. ``month_ratio`` and ``year_ratio`` compare against
    exactly one and twelve calendar months earlier, and are null if that month had no sales.
    """
    monthly_df = (
        filter_not_null(engineered_df, *COUNTY_MONTH_KEYS, "price_per_sqft")
        .groupBy(*COUNTY_MONTH_KEYS)
        .agg(
            month_number(F.min("closedate")).alias("month_no"),
            expr("count(*) AS sale_count"),
            expr("avg(price_per_sqft) AS mean_price_per_sqft"),
        )
    )
    county_window = Window.partitionBy("countyorparish").orderBy("month_no")
    rolling_window = county_window.rangeBetween(1 - rolling_months, 0)
    mean_price = col("mean_price_per_sqft")
    sale_count = col("sale_count")
    return monthly_df.withColumns(
        {
            "rolling_mean": F.sum(mean_price * sale_count).over(rolling_window)
            / F.sum(sale_count).over(rolling_window),
            "month_ratio": try_divide(
                mean_price, F.max(mean_price).over(county_window.rangeBetween(-1, -1))
            ),
            "year_ratio": try_divide(
                mean_price, F.max(mean_price).over(county_window.rangeBetween(-12, -12))
            ),
        }
    ).drop("month_no")


def compute_market_activity(
    engineered_df: DataFrame, snapshots_df: DataFrame, rates_df: DataFrame
) -> DataFrame:
    """Compute new listings, closed sales, the exact median price and the mortgage rate by month."""
    new_listings_df = (
        filter_not_null(snapshots_df, "listingkey", "listingcontractdate")
        .groupBy(month_key("listingcontractdate").alias("year_month"))
        .agg(expr("count(DISTINCT listingkey) AS new_listings"))
    )
    monthly_sales_df = summarize_with_medians(
        engineered_df.selectExpr("yrmo AS year_month", "closeprice"),
        by=["year_month"],
        aggregates=[expr("count(*) AS sale_count")],
        median_of=["closeprice"],
    )
    activity_df = new_listings_df.join(monthly_sales_df, "year_month", "full").fillna(
        0, ["new_listings", "sale_count"]
    )
    return join_monthly_rate(activity_df, rates_df)


def compute_months_of_supply(
    inventory_df: DataFrame,
    sales_df: DataFrame,
    covered_months_df: DataFrame,
    trailing_months: int = 3,
) -> DataFrame:
    """Compute how many months each county's month-end inventory would last at recent sales rates.

    ``months_counted`` is the number of months in the trailing window, including the current one,
    that the sales history covers. ``recent_sales`` counts the closed sales in those months. Months
    of supply is null if there are none, and month ends the history does not cover are excluded.

    Args:
        inventory_df: The output of ``compute_month_end_inventory``.
        sales_df: Extracted sales. Deduplicated by listing key, keeping the latest extract.
        covered_months_df: Rows whose ``extract_month`` is a month for which sales were extracted.
    """
    month_numbers_df = covered_months_df.select(
        month_number(expr("try_cast(extract_month || '-01' AS DATE)")).alias("month_no")
    ).distinct()
    version_columns = ["extracted_at", "closedate", "countyorparish"]
    valid_sales_df = filter_not_null(sales_df, "countyorparish", "closedate").select(
        "listingkey", *version_columns
    )
    deduplicated_df = get_latest_per_key(
        filter_not_null(valid_sales_df, "listingkey"), ["listingkey"], version_columns
    )
    monthly_sales_df = (
        deduplicated_df.unionByName(valid_sales_df.filter("listingkey IS NULL"))
        .groupBy("countyorparish", month_number("closedate").alias("month_no"))
        .count()
        .join(month_numbers_df, "month_no")
    )

    def explode_to_trailing_windows(monthly_df: DataFrame) -> DataFrame:
        window_end = explode(
            sequence("month_no", col("month_no") + trailing_months - 1)
        )
        return monthly_df.withColumn("later", window_end).withColumn(
            "month_end", month_end_date(col("later"))
        )

    trailing_sales_df = (
        explode_to_trailing_windows(monthly_sales_df)
        .groupBy("countyorparish", "month_end")
        .sum("count")
    )
    coverage_df = (
        explode_to_trailing_windows(month_numbers_df)
        .groupBy("month_end")
        .agg(
            expr("int(count(*)) AS months_counted"),
            expr("bool_or(later = month_no) AS covered"),
        )
        .filter("covered")
    )
    return (
        inventory_df.join(coverage_df, "month_end")
        .join(
            trailing_sales_df.toDF("countyorparish", "month_end", "sold"),
            ["countyorparish", "month_end"],
            "left",
        )
        .selectExpr(
            "countyorparish",
            "month_end",
            "active_listings",
            "coalesce(sold, 0) AS recent_sales",
            "months_counted",
            "active_listings * months_counted / sold AS months_of_supply",
        )
    )


def compute_rental_yield(sales_df: DataFrame, leases_df: DataFrame) -> DataFrame:
    """Compute the gross rental yield per county and year.

    The yield is twelve times the median monthly rent divided by the median sale price, both per
    square foot. Both inputs are engineered closed records; a lease's price is its monthly rent.
    If a county and year has only sales or only leases, the other median and the yield are null.
    """
    group_keys = ["countyorparish", "year"]
    prices_df, rents_df = (
        filter_not_null(df, *group_keys, "price_per_sqft").selectExpr(
            *group_keys, f"price_per_sqft AS {name}"
        )
        for df, name in ((sales_df, "price_per_sqft"), (leases_df, "rent_per_sqft"))
    )
    medians_df = summarize_with_medians(
        prices_df.unionByName(rents_df, allowMissingColumns=True),
        by=group_keys,
        aggregates=[
            expr("count(price_per_sqft) AS sale_count"),
            expr("count(rent_per_sqft) AS lease_count"),
        ],
        median_of=["price_per_sqft", "rent_per_sqft"],
    )
    return medians_df.selectExpr(
        "*",
        "try_divide(12 * median_rent_per_sqft, median_price_per_sqft) AS gross_yield",
    )


def compute_price_cut_outcomes(
    engineered_df: DataFrame, band_percent: int = 5
) -> DataFrame:
    """Summarize days on market and sale-to-list performance by year and price cut band.

    ``cut_up_to_percent`` is the upper bound of the band, or 0 for homes with no price cut.
    """
    cut_percent_sql = (
        "100 * greatest(originallistprice - listprice, 0) / originallistprice"
    )
    banded_df = engineered_df.filter(
        "originallistprice > 0 AND listprice > 0"
    ).withColumn(
        "cut_up_to_percent",
        expr(f"int(ceil({cut_percent_sql} / {band_percent}) * {band_percent})"),
    )
    return summarize_with_medians(
        banded_df,
        by=["year", "cut_up_to_percent"],
        aggregates=[
            expr("count(*) AS sale_count"),
            expr("avg(int(closeprice > listprice)) AS above_last_asking_share"),
        ],
        median_of=["daysonmarket", "price_ratio"],
    )


def compute_county_rate_sensitivity(
    engineered_df: DataFrame, rates_df: DataFrame
) -> DataFrame:
    """Compute each county's slope and correlation of log price per square foot on monthly rate."""
    points_df = add_monthly_rate(engineered_df, rates_df, "closedate").selectExpr(
        "countyorparish", "rate_30yr_fixed AS x", "ln(price_per_sqft) AS y"
    )
    has_variance_sql = (
        f"max(x) - min(x) > {_MIN_SPAN} AND max(y) - min(y) > {_MIN_SPAN}"
    )
    slope_sql = "try_divide(covar_pop(x, y), var_pop(x))"
    correlation_sql = "try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))"
    return (
        filter_not_null(points_df, "countyorparish", "x", "y")
        .groupBy("countyorparish")
        .agg(
            expr("count(*) AS sale_count"),
            expr(f"IF({has_variance_sql}, {slope_sql}, NULL) AS slope"),
            expr(f"IF({has_variance_sql}, {correlation_sql}, NULL) AS correlation"),
        )
    )


def compute_approx_price_quantiles(
    engineered_df: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Approximate the p10, p50 and p90 price per square foot by county and year in a single scan.

    The relative rank error of each quantile is at most ``1 / accuracy``.
    """
    return (
        filter_not_null(engineered_df, "countyorparish", "year", "price_per_sqft")
        .groupBy("countyorparish", "year")
        .agg(
            expr("count(*) AS value_count"),
            percentile_approx("price_per_sqft", [0.1, 0.5, 0.9], accuracy).alias("at"),
        )
        .selectExpr(
            "countyorparish",
            "year",
            "value_count",
            "at[0] AS p10",
            "at[1] AS p50",
            "at[2] AS p90",
        )
    )
