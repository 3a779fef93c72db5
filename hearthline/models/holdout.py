"""Time-based train/test splitting for model backtests."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


@dataclass(frozen=True)
class BacktestResult:
    """Holdout predictions and their evaluation metrics. Undefined metrics are None."""

    predictions: DataFrame
    scores: dict[str, float | None]


def split_by_close_date(sales: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split sales into those closed before ``cutoff`` and those closed on or after it."""
    is_before_cutoff = col("closedate") < cutoff
    return sales.filter(is_before_cutoff), sales.filter(~is_before_cutoff)
