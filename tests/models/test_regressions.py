from datetime import date

import numpy as np
import pytest

from hearthline.models.hedonic import HEDONIC_TERMS, fit_least_squares
from hearthline.models.repeat_sales import repeat_sales_index
from hearthline.operators.rates import add_monthly_rate
from hearthline.operators.spatial import distance_to_coast
from hearthline.queries import lifecycles, pricing
from hearthline.queries.inputs import Tables
from hearthline.sources.literals import create_literal_df
from tests.support import assert_same_rows, collect_sorted_rows

PAIR_SCHEMA = "previous_date date, closedate date, resale_ratio double"


def test_hedonic_coefficients_match_numpy_lstsq(spark, data_dir):
    tables = Tables(spark, data_dir)
    enriched_df = distance_to_coast(
        add_monthly_rate(tables.clean_sales(), tables.rates(), "closedate")
    )
    regression_df = enriched_df.selectExpr(
        "ln(closeprice)", "1D", *HEDONIC_TERMS.values()
    )
    values = regression_df.toPandas().dropna().to_numpy()
    coefficients = np.linalg.lstsq(values[:, 1:], values[:, 0])[0].tolist()
    expected = [
        (term, value, len(values))
        for term, value in zip(["intercept", *HEDONIC_TERMS], coefficients)
    ]
    assert_same_rows(
        collect_sorted_rows(pricing.hedonic_price_model(spark, data_dir)), expected
    )


@pytest.mark.parametrize(
    ("rows", "second_term"),
    [(50, "6.1D"), (50, "0.3D * id + 7"), (2, "id * id"), (0, "id * id")],
    ids=["constant", "collinear", "too few rows", "no rows"],
)
def test_rank_deficient_fit_returns_null_coefficients(spark, rows, second_term):
    fit_df = fit_least_squares(
        spark.range(rows), "sin(id)", {"one": "id", "two": second_term}
    )
    assert collect_sorted_rows(fit_df) == [
        (term, None, rows) for term in ("intercept", "one", "two")
    ]


def test_repeat_sales_index_matches_pair_level_regression(spark, data_dir):
    pairs = [
        (
            f"{pair.previous_date:%Y-%m}",
            f"{pair.closedate:%Y-%m}",
            np.log(pair.resale_ratio),
        )
        for pair in lifecycles.repeat_sale_pairs(spark, data_dir).collect()
    ]
    pairs = [pair for pair in pairs if pair[0] != pair[1]]
    months = sorted({month for pair in pairs for month in pair[:2]})
    design_matrix = np.array(
        [
            [(month == sale_month) - (month == purchase_month) for month in months]
            for purchase_month, sale_month, _ in pairs
        ]
    )
    month_effects = np.linalg.lstsq(
        design_matrix[:, 1:], [log_ratio for *_, log_ratio in pairs]
    )[0]

    index_pdf = pricing.repeat_sales_index(spark, data_dir).orderBy("yrmo").toPandas()

    has_index = index_pdf.price_index.notna()
    assert index_pdf.yrmo.tolist() == months and has_index.mean() > 0.5
    assert index_pdf.pair_count.tolist() == np.abs(design_matrix).sum(axis=0).tolist()
    assert index_pdf.price_index[has_index].to_numpy() == pytest.approx(
        100 * np.exp([0, *month_effects])[has_index]
    )


def test_months_disconnected_from_base_month_have_null_index(spark):
    resales = [(1, 3, 1.21), (2, 3, 1.1), (5, 6, 2.0), (7, 7, 3.0)]
    rows = (
        (date(2025, purchase_month, 1), date(2025, sale_month, 20), ratio)
        for purchase_month, sale_month, ratio in resales
    )
    index_df = repeat_sales_index(create_literal_df(spark, rows, PAIR_SCHEMA))
    assert_same_rows(
        collect_sorted_rows(index_df, "yrmo", "price_index"),
        [
            ("2025-01", 100.0),
            ("2025-02", 110.0),
            ("2025-03", 121.0),
            ("2025-05", None),
            ("2025-06", None),
        ],
    )
    assert repeat_sales_index(create_literal_df(spark, [], PAIR_SCHEMA)).isEmpty()
