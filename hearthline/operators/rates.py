"""Monthly and daily mortgage rates, and their joins to sales and listings.

A rate table has the columns ``observation_date`` and ``rate_30yr_fixed`` (in percent).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    lead,
    least,
    try_divide,
    when,
)

from hearthline.functions.months import month_key
from hearthline.operators.joins import join_lookup
from hearthline.operators.selection import filter_by_property_type, filter_not_null
from hearthline.schemas import RecordKind, require_columns

_MONTHLY_COLUMNS = ["year_month", "rate_30yr_fixed", "observation_count"]


def compute_monthly_rates(rates_df: DataFrame) -> DataFrame:
    """Compute the unweighted mean rate and ``observation_count`` for each ``year_month`` with rows.

    Already aggregated input is returned as is, so a job with several monthly joins can average once.
    """
    if rates_df.columns == _MONTHLY_COLUMNS:
        return rates_df
    return (
        filter_not_null(rates_df, "observation_date")
        .groupBy(month_key("observation_date").alias("year_month"))
        .agg(
            avg("rate_30yr_fixed").alias("rate_30yr_fixed"),
            count("rate_30yr_fixed").alias("observation_count"),
        )
    )


def join_monthly_rate(df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Add the mean rate for each row's ``year_month``, or null if that month has no rate."""
    # Safe to broadcast: one small row per month (1,200 per century), whatever the input size.
    monthly_rates_df = broadcast(
        compute_monthly_rates(rates_df).drop("observation_count")
    )
    return df.join(monthly_rates_df, "year_month", "left").selectExpr(
        *(f"`{name}`" for name in df.columns), "rate_30yr_fixed"
    )


def add_monthly_rate(df: DataFrame, rates_df: DataFrame, date_column: str) -> DataFrame:
    """Add the ``year_month`` of ``date_column`` and its mean rate. No rows are added or dropped."""
    return join_monthly_rate(
        df.withColumn("year_month", month_key(date_column)), rates_df
    )


def enrich_with_rates(
    history_df: DataFrame, rates_df: DataFrame, kind: RecordKind
) -> DataFrame:
    """Return the residential records with the rate for the month each was closed or listed."""
    require_columns(history_df, ["propertytype", kind.date_column])
    return add_monthly_rate(
        filter_by_property_type(history_df), rates_df, kind.date_column
    )


def count_unmatched_rates(enriched_df: DataFrame) -> DataFrame:
    """Return a single row with the number of enriched rows and months that have no matching rate."""
    monthly_counts_df = enriched_df.groupBy("year_month").agg(
        expr("count(*) AS month_rows"),
        expr("count_if(rate_30yr_fixed IS NULL) AS unmatched"),
    )
    return monthly_counts_df.selectExpr(
        "coalesce(sum(month_rows), 0) AS row_count",
        "coalesce(sum(unmatched), 0) AS unmatched_count",
        "coalesce(sum(month_rows) FILTER (WHERE year_month IS NULL), 0) AS undated_count",
        "count(year_month) FILTER (WHERE unmatched > 0) AS unmatched_months",
    )


def join_rate_as_of(df: DataFrame, rates_df: DataFrame, date_column: str) -> DataFrame:
    """Add the latest rate on or before ``date_column``, regardless of age, and its ``rate_date``.

    The series is forward-filled to one row per day, which turns the as-of join into an equi-join
    that avoids shuffling ``df``. Dates past the end of the series are clamped to its last day.
    """
    observations_df = (
        filter_not_null(rates_df, "observation_date", "rate_30yr_fixed")
        .groupBy(col("observation_date").alias("rate_date"))
        .agg(avg("rate_30yr_fixed").alias("rate_30yr_fixed"))
    )
    # The unpartitioned window is safe because it holds at most one row per calendar day.
    next_rate_date = lead("rate_date").over(Window.orderBy("rate_date"))
    daily_rates_df = observations_df.withColumn(
        "superseded_on", next_rate_date
    ).selectExpr(
        "explode(sequence(rate_date, coalesce(superseded_on - 1, rate_date))) AS rate_day",
        "rate_date",
        "rate_30yr_fixed",
    )
    max_rate_date = observations_df.agg(F.max("rate_date")).scalar()
    lookup_date = when(
        col(date_column).isNotNull(), least(col(date_column), max_rate_date)
    )
    return join_lookup(
        df.withColumn("rate_day", lookup_date), daily_rates_df, ["rate_day"]
    ).drop("rate_day")


def add_monthly_payment(sales_df: DataFrame, term_months: int = 360) -> DataFrame:
    """Add the fixed ``monthly_payment`` that amortizes the full price at ``rate_30yr_fixed``."""
    monthly_rate = col("rate_30yr_fixed") / 1200
    payment = try_divide(
        col("closeprice") * monthly_rate, 1 - F.pow(1 + monthly_rate, -term_months)
    )
    return sales_df.withColumn("monthly_payment", when(monthly_rate > 0, payment))
