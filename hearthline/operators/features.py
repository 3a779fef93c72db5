"""Per-sale market metrics. Each is null if any of its inputs is null."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, expr, month, year

from hearthline.functions.months import month_key
from hearthline.schemas import require_columns

FEATURE_INPUTS = (
    "closeprice",
    "originallistprice",
    "livingarea",
    "daysonmarket",
    "listingcontractdate",
    "purchasecontractdate",
    "closedate",
)
METRICS = (
    "price_ratio",
    "price_per_sqft",
    "days_on_market",
    "year",
    "month",
    "yrmo",
    "listing_to_contract_days",
    "contract_to_close_days",
)


def add_price_features(sales: DataFrame) -> DataFrame:
    """Add ``price_ratio`` (close price over original list price) and ``price_per_sqft``.

    Division by zero returns null, so that one such sale cannot make a whole group's mean infinite.
    """
    return sales.withColumns(
        {
            "price_ratio": expr("try_divide(closeprice, originallistprice)"),
            "price_per_sqft": expr("try_divide(closeprice, livingarea)"),
        }
    )


def add_calendar_features(sales: DataFrame) -> DataFrame:
    """Add the ``year``, ``month`` and ``yrmo`` of the close date."""
    return sales.withColumns(
        {
            "year": year("closedate"),
            "month": month("closedate"),
            "yrmo": month_key("closedate"),
        }
    )


def add_duration_features(sales: DataFrame) -> DataFrame:
    """Add days on market, days from listing to contract, and days from contract to close."""
    return sales.withColumns(
        {
            "days_on_market": expr("daysonmarket"),
            "listing_to_contract_days": datediff(
                "purchasecontractdate", "listingcontractdate"
            ),
            "contract_to_close_days": datediff("closedate", "purchasecontractdate"),
        }
    )


def engineer(sales: DataFrame) -> DataFrame:
    """Add all eight ``METRICS`` columns, in the order listed."""
    require_columns(sales, FEATURE_INPUTS)
    passthrough_columns = (f"`{name}`" for name in sales.columns if name not in METRICS)
    return add_duration_features(
        add_calendar_features(add_price_features(sales))
    ).selectExpr(*passthrough_columns, *METRICS)
