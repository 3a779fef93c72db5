"""Predict whether a home sells above its original list price, using listing-time features."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame

from hearthline.models import encoding
from hearthline.models.holdout import BacktestResult, split_by_close_date
from hearthline.operators.rates import join_rate_as_of
from hearthline.workspace import checkpoint

_SEASON_ANGLE_SQL = "2 * pi() * dayofyear(listingcontractdate) / 365.25"
_FEATURES = encoding.HOME_FEATURES | {
    "log_unit_asking_price": "ln(try_divide(originallistprice, livingarea))",
    "rate_when_listed": "rate_30yr_fixed",
    "season_sine": f"sin({_SEASON_ANGLE_SQL})",
    "season_cosine": f"cos({_SEASON_ANGLE_SQL})",
}
_LABEL = {"label": "above_asking"}


@dataclass(frozen=True)
class BiddingModel:
    """Logistic regression on home features, asking price, season, mortgage rate and location.

    Location is encoded as the local mean log asking price per square foot and the local share of
    homes sold above asking.
    """

    numbers: encoding.Winsorizer
    places: encoding.PlaceMeans
    log_odds: str

    @classmethod
    def fit(cls, sales: DataFrame) -> "BiddingModel":
        """Train on non-empty ``with_listing_rate`` output with non-null ``above_asking`` labels."""
        features_df = checkpoint(
            encoding.select_home_features(sales, _FEATURES | _LABEL)
        ).frame
        winsorizer = encoding.Winsorizer.fit(features_df, list(_FEATURES))
        winsorized_df = winsorizer.transform(features_df)
        target_encoder = encoding.PlaceMeans.fit(
            winsorized_df, ["label", "log_unit_asking_price"], prior_sales=10
        )
        feature_cols = [*_FEATURES, *target_encoder.columns]
        train_df = encoding.build_training_examples(
            target_encoder.transform(winsorized_df, leave_out_self=True), feature_cols
        )
        classifier = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
            train_df
        )
        return cls(
            winsorizer,
            target_encoder,
            encoding.linear_predictor_sql(classifier, feature_cols),
        )

    def predict(self, listings: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and above-asking ``probability`` for ``with_listing_rate`` rows."""
        features_df = encoding.select_home_features(listings, _FEATURES, keep_cols)
        encoded_df = self.places.transform(self.numbers.transform(features_df))
        return encoded_df.selectExpr(
            *keep_cols, f"1 / (1 + exp(-{self.log_odds})) AS probability"
        )


def with_listing_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the latest published mortgage rate as of each home's listing date."""
    return join_rate_as_of(df, rates, "listingcontractdate")


def backtest_bidding(
    sales: DataFrame, rates: DataFrame, cutoff: date
) -> BacktestResult:
    """Train on sales closed before ``cutoff``, score the holdout set and report ROC AUC."""
    labeled_df = (
        with_listing_rate(sales, rates)
        .filter("closeprice IS NOT NULL AND originallistprice > 0")
        .selectExpr("*", "closeprice > originallistprice AS above_asking")
    )
    train_df, test_df = split_by_close_date(labeled_df, cutoff)
    output_cols = ["listingkey", "closedate", "above_asking"]
    if train_df.isEmpty():
        scored_df = test_df.selectExpr(*output_cols, "double(NULL) AS probability")
    else:
        scored_df = BiddingModel.fit(train_df).predict(test_df, output_cols)
    predictions = checkpoint(scored_df).frame
    return BacktestResult(predictions, {"area_under_roc": _area_under_roc(predictions)})


def _area_under_roc(predictions: DataFrame) -> float | None:
    eval_df = predictions.filter("probability IS NOT NULL").selectExpr(
        "probability AS rawPrediction", "double(above_asking) AS label"
    )
    if not eval_df.selectExpr("min(label) < max(label)").first()[0]:
        return None
    return BinaryClassificationEvaluator().evaluate(eval_df)
