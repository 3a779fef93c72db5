"""Estimate a home's value from its size, rooms and location, without using its own prices."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from hearthline.functions.numbers import double_literal
from hearthline.models import encoding
from hearthline.models.holdout import BacktestResult, split_by_close_date
from hearthline.operators.quantiles import compute_medians
from hearthline.operators.selection import filter_not_null
from hearthline.workspace import checkpoint

_FEATURES = encoding.HOME_FEATURES | {"close_day": "unix_date(closedate)"}
_LABEL = {"label": "ln(closeprice / livingarea)"}


@dataclass(frozen=True)
class ValuationModel:
    """Ridge regression of log price per square foot on home features and the local price level."""

    numbers: encoding.Winsorizer
    places: encoding.PlaceMeans
    formula: str

    @classmethod
    def fit(cls, sales: DataFrame) -> "ValuationModel":
        """Train on a non-empty set of cleaned sales with non-null price and living area."""
        features_df = checkpoint(
            encoding.select_home_features(sales, _FEATURES | _LABEL)
        ).frame
        winsorizer = encoding.Winsorizer.fit(features_df, [*_FEATURES, *_LABEL])
        winsorized_df = winsorizer.transform(features_df)
        target_encoder = encoding.PlaceMeans.fit(
            winsorized_df, ["label"], prior_sales=3
        )
        feature_cols = [*_FEATURES, *target_encoder.columns]
        train_df = encoding.build_training_examples(
            target_encoder.transform(winsorized_df, leave_out_self=True), feature_cols
        )
        ridge = LinearRegression(solver="normal", regParam=1e-4).fit(train_df)
        return cls(
            winsorizer,
            target_encoder,
            encoding.linear_predictor_sql(ridge, feature_cols),
        )

    def predict(self, homes: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and ``predicted_price``, handling null features and new locations."""
        features_df = encoding.select_home_features(
            homes, _FEATURES | {"area": "livingarea"}, keep_cols
        )
        price_sql = f"area * exp({self.numbers.limit('label', self.formula)})"
        encoded_df = self.places.transform(self.numbers.transform(features_df))
        return encoded_df.selectExpr(*keep_cols, f"{price_sql} AS predicted_price")


def backtest_valuation(sales: DataFrame, cutoff: date) -> BacktestResult:
    """Train on sales closed before ``cutoff`` and predict prices for the holdout set.

    Reports the median absolute relative error of the model and of a baseline that multiplies the
    living area by the median training price per square foot.
    """
    train_df, test_df = split_by_close_date(
        filter_not_null(sales, "closeprice", "livingarea"), cutoff
    )
    [median_unit_price] = compute_medians(
        train_df.selectExpr("closeprice / livingarea AS unit_price")
    ).values()
    output_cols = ["listingkey", "closedate", "livingarea", "closeprice"]
    if median_unit_price is None:
        scored_df = test_df.selectExpr(*output_cols, "double(NULL) AS predicted_price")
    else:
        scored_df = ValuationModel.fit(train_df).predict(test_df, output_cols)
    predictions = checkpoint(scored_df)
    errors_df = predictions.frame.selectExpr(
        "abs(predicted_price / closeprice - 1) AS model_error",
        f"abs(livingarea * {double_literal(median_unit_price)} / closeprice - 1) AS baseline_error",
    )
    return BacktestResult(
        predictions.frame, compute_medians(errors_df, row_count=predictions.rows)
    )
