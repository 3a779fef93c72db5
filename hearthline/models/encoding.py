"""Feature encoding that handles outliers, nulls and locations not seen during training."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from hearthline.functions.numbers import double_literal
from hearthline.operators.joins import join_lookup
from hearthline.operators.spatial import distance_to_coast
from hearthline.workspace import Materialized, checkpoint

# Property features that are available whether or not the home has sold.
HOME_FEATURES = {
    "log_area": "ln(livingarea)",
    "bedrooms": "bedroomstotal",
    "bathrooms": "bathroomstotalinteger",
    "has_view": "viewyn IS TRUE",
    "has_pool": "poolprivateyn IS TRUE",
    "log_coast_miles": "log1p(distance_to_coast_miles)",
}

# Location hierarchies. Each lists SQL expressions for nested areas, from coarsest to finest.
PLACE_HIERARCHIES = {
    "named": (
        "lower(trim(countyorparish))",
        "lower(trim(city))",
        "substring(postalcode, 1, 5)",
    ),
    "mapped": (
        "floor(latitude * 4), floor(longitude * 4)",
        "floor(latitude * 16), floor(longitude * 16)",
        "floor(latitude * 64), floor(longitude * 64)",
    ),
}

_PLACE_KEYS = {
    hierarchy: {
        f"{hierarchy}_place_{depth}": f"xxhash64({depth}, {', '.join(levels[:depth])})"
        for depth in range(1, len(levels) + 1)
    }
    for hierarchy, levels in PLACE_HIERARCHIES.items()
}


def select_home_features(
    df: DataFrame, feature_exprs: Mapping[str, str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep_cols``, each named SQL expression as a double, and the hashed location keys."""
    return distance_to_coast(df).selectExpr(
        *keep_cols,
        *(f"double({expr}) AS {name}" for name, expr in feature_exprs.items()),
        *(
            f"{key} AS {name}"
            for keys in _PLACE_KEYS.values()
            for name, key in keys.items()
        ),
    )


@dataclass(frozen=True)
class Winsorizer:
    """Clips numeric columns to training quantiles and imputes nulls with the training median."""

    ranges: Mapping[str, Sequence[float]]

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], tail: float = 0.01
    ) -> "Winsorizer":
        """Estimate each column's median and its ``tail`` and ``1 - tail`` quantiles."""
        probabilities = f"array({tail}D, 0.5D, {1 - tail}D)"
        quantile_exprs = (
            f"percentile_approx({name}, {probabilities}, 1000)" for name in columns
        )
        row = train_df.selectExpr(*quantile_exprs).first()
        return cls(
            {
                name: quantiles or (0.0, 0.0, 0.0)
                for name, quantiles in zip(columns, row)
            }
        )

    def limit(self, column: str, expr: str) -> str:
        """Return SQL that imputes and clips ``expr`` using the quantiles fitted for ``column``."""
        low, median, high = map(double_literal, self.ranges[column])
        return f"least(greatest(coalesce({expr}, {median}), {low}), {high})"

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute and clip the fitted columns that are present in ``df``."""
        clipped_cols = {
            name: F.expr(self.limit(name, name))
            for name in df.columns
            if name in self.ranges
        }
        return df.withColumns(clipped_cols)


@dataclass(frozen=True)
class PlaceMeans:
    """Hierarchical target encoder that shrinks each location's mean toward its parent area's.

    Locations with few sales stay close to the parent mean, and unseen locations fall back to it.
    """

    totals: Materialized
    prior_sales: float

    @classmethod
    def fit(
        cls, df: DataFrame, targets: Sequence[str], prior_sales: float
    ) -> "PlaceMeans":
        """Sum non-null targets by location; ``prior_sales`` is the parent mean's pseudo-count."""
        key_cols_sql = ", ".join(name for keys in _PLACE_KEYS.values() for name in keys)
        sum_exprs = (F.expr(f"sum({name}) AS place_{name}") for name in targets)
        totals_df = (
            df.selectExpr(f"explode(array({key_cols_sql})) AS place", *targets)
            .groupBy("place")
            .agg(F.expr("count(*) AS place_sales"), *sum_exprs)
        )
        global_means = {
            name: F.expr(f"sum(place_{name}) / sum(place_sales)") for name in targets
        }
        return cls(checkpoint(totals_df, **global_means), prior_sales)

    @property
    def columns(self) -> list[str]:
        """Names of the columns added by ``transform``."""
        return [
            f"{hierarchy}_{name}"
            for hierarchy in _PLACE_KEYS
            for name in self.totals.metrics
        ]

    def transform(self, df: DataFrame, leave_out_self: bool = False) -> DataFrame:
        """Add the smoothed means. Training rows need ``leave_out_self`` to avoid target leakage."""
        prior = double_literal(self.prior_sales)
        count = "place_sales - 1" if leave_out_self else "coalesce(place_sales, 0)"
        for hierarchy, keys in _PLACE_KEYS.items():
            smoothed_means = {}
            for name, global_mean in self.totals.metrics.items():
                mean_col = f"{hierarchy}_{name}"
                total = (
                    f"place_{name} - {name}"
                    if leave_out_self
                    else f"coalesce(place_{name}, 0)"
                )
                smoothed_means[mean_col] = F.expr(
                    f"({total} + {prior} * {mean_col}) / ({count} + {prior})"
                )
                df = df.withColumn(mean_col, lit(global_mean))
            for key in keys:
                joined_df = join_lookup(
                    df.withColumnRenamed(key, "place"), self.totals, ["place"]
                )
                df = joined_df.withColumns(smoothed_means).drop(
                    *self.totals.frame.columns
                )
        return df


def build_training_examples(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Build MLlib ``features`` and ``label`` columns, checkpointing inputs to reuse across passes."""
    checkpointed_df = checkpoint(df.selectExpr(*feature_cols, "label")).frame
    return checkpointed_df.select(
        array_to_vector(array(*feature_cols)).alias("features"), "label"
    )


def linear_predictor_sql(
    model: LinearRegressionModel | LogisticRegressionModel, feature_cols: Sequence[str]
) -> str:
    """Return a fitted model's linear predictor as SQL, so scoring needs no vectors or UDFs."""
    weights = map(double_literal, model.coefficients.toArray())
    terms = (f"{weight} * {name}" for name, weight in zip(feature_cols, weights))
    return f"({' + '.join([double_literal(model.intercept), *terms])})"
