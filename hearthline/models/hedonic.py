"""Hedonic regression of log sale price on size, rooms, distance to coast and mortgage rate."""

from collections.abc import Mapping
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from hearthline.operators.rates import add_monthly_rate
from hearthline.operators.spatial import distance_to_coast
from hearthline.sources.literals import create_literal_df

HEDONIC_TERMS = {
    "log_livingarea": "ln(livingarea)",
    "bedroomstotal": "bedroomstotal",
    "bathroomstotalinteger": "bathroomstotalinteger",
    "coast_miles": "distance_to_coast_miles",
    "rate": "rate_30yr_fixed",
}

# Relative variation below this is floating-point noise: the term is constant or collinear.
_NUMERICAL_TOLERANCE = 1e-12


def fit_hedonic_price_model(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Estimate the OLS ``coefficient`` for the intercept and each of the ``HEDONIC_TERMS``."""
    enriched_df = distance_to_coast(add_monthly_rate(sales, rates, "closedate"))
    return fit_least_squares(enriched_df, "ln(closeprice)", HEDONIC_TERMS)


def fit_least_squares(
    df: DataFrame, target: str, terms: Mapping[str, str]
) -> DataFrame:
    """Fit ordinary least squares with an intercept, dropping rows with missing values.

    A single aggregation computes the means and covariances, which determine both the solution and
    whether it is unique. If there is no unique solution, all coefficients are null.

    Args:
        df: Input data.
        target: SQL expression for the dependent variable.
        terms: Mapping of regressor name to SQL expression.
    """
    variables = {**terms, "target": target}
    names = list(variables)
    index_pairs = list(combinations_with_replacement(range(len(names)), 2))
    row_count, means, covariances = (
        df.selectExpr(
            *(f"double({expr}) AS {name}" for name, expr in variables.items())
        )
        .dropna()
        .selectExpr(
            "count(*)",
            f"array({', '.join(f'avg({name})' for name in names)})",
            f"array({', '.join(f'covar_pop({names[i]}, {names[j]})' for i, j in index_pairs)})",
        )
        .first()
    )
    coefficients = [None] * len(names)
    if row_count > len(terms):
        cov_matrix = np.zeros((len(names), len(names)))
        for (i, j), covariance in zip(index_pairs, covariances):
            cov_matrix[i, j] = cov_matrix[j, i] = covariance
        coefficients = (
            _solve_normal_equations(np.array(means), cov_matrix) or coefficients
        )
    rows = (
        (term, value, row_count)
        for term, value in zip(["intercept", *terms], coefficients)
    )
    return create_literal_df(
        df.sparkSession, rows, "term string, coefficient double, sale_count bigint"
    )


def _solve_normal_equations(
    means: np.ndarray, covariances: np.ndarray
) -> list[float] | None:
    """Return the intercept and slopes, or None if singular. The last variable is the target."""
    std_devs = np.sqrt(covariances.diagonal()[:-1])
    if (std_devs <= _NUMERICAL_TOLERANCE * np.abs(means[:-1])).any():
        return None
    correlations = covariances[:-1, :-1] / np.outer(std_devs, std_devs)
    if np.linalg.eigvalsh(correlations)[0] <= _NUMERICAL_TOLERANCE:
        return None
    slopes = np.linalg.solve(correlations, covariances[:-1, -1] / std_devs) / std_devs
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]
