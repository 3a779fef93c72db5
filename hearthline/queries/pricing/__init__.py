"""Home sale price models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthline.models import hedonic, repeat_sales
from hearthline.models.bidding import backtest_bidding
from hearthline.models.valuation import backtest_valuation
from hearthline.operators.homes import repeat_sale_pairs
from hearthline.plans.stages import write_backtest
from hearthline.queries.inputs import Tables, resolve_output_folder

TRAINING_CUTOFF_DATE = date(2026, 1, 1)


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a monthly price index from homes that sold more than once."""
    return repeat_sales.repeat_sales_index(
        repeat_sale_pairs(Tables(spark, data_dir).clean_sales())
    )


def hedonic_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of size, rooms, coast distance and mortgage rate on sale price."""
    tables = Tables(spark, data_dir)
    return hedonic.fit_hedonic_price_model(tables.clean_sales(), tables.rates())


def predict_close_price(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF_DATE,
) -> DataFrame:
    """Train on sales before the cutoff, predict close prices for the rest and report the error."""
    backtest = backtest_valuation(Tables(spark, data_dir).clean_sales(), cutoff)
    return write_backtest(
        backtest, resolve_output_folder(spark, output_dir, "valuations")
    ).table


def predict_above_asking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF_DATE,
) -> DataFrame:
    """Predict, as of listing time, which sales since the cutoff exceed the original list price."""
    tables = Tables(spark, data_dir)
    backtest = backtest_bidding(tables.clean_sales(), tables.rates(), cutoff)
    return write_backtest(
        backtest, resolve_output_folder(spark, output_dir, "bidding")
    ).table
