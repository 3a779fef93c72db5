"""Read and write the mortgage rate series as two-column CSV."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.errors import InputError
from hearthline.functions.parsing import parse_date, parse_number
from hearthline.sources.stages import write_stage


def read_rates(spark: SparkSession, path: str) -> DataFrame:
    """Read a downloaded series as ``date`` and ``rate_30yr_fixed``.

    Columns are matched by position, because publishers name the second one after the series. Empty
    and unparseable values become null, and no rows are dropped.

    Raises:
        InputError: If the file does not have exactly two columns.
    """
    raw_df = spark.read.csv(path, header=True, escape='"')
    if len(raw_df.columns) != 2:
        raise InputError(
            f"A rate file needs exactly two columns, but {path} has {raw_df.columns}"
        )
    return raw_df.toDF("day", "rate").selectExpr(
        f"{parse_date('day')} AS date", f"{parse_number('rate')} AS rate_30yr_fixed"
    )


def write_rates(rates: DataFrame, path: str, series_name: str = "SERIES_30Y") -> None:
    """Export a rate table in the publisher's download format, which ``read_rates`` accepts."""
    write_stage(
        rates.select("observation_date", rates.rate_30yr_fixed.alias(series_name)), path
    )
