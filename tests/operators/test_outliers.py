import numpy as np
import pytest

from hearthline.operators import outliers
from hearthline.queries import markets, screening
from hearthline.queries.inputs import Tables
from tests.support import assert_same_rows, collect_sorted_rows, sales


def make_sales_with_prices(spark, *prices):
    return sales(
        spark,
        *(
            {"closeprice": price, "livingarea": None, "daysonmarket": 0}
            for price in prices
        )
    )


def assert_near_rank(estimate, values, probability, relative_error):
    assert (values < estimate).sum() <= (probability + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - relative_error) * len(
        values
    ) - 1


@pytest.fixture(scope="module")
def clean_sales(spark, data_dir):
    columns = [*outliers.OUTLIER_COLUMNS, "countyorparish", "year", "price_per_sqft"]
    return Tables(spark, data_dir).engineered_sales().select(*columns).toPandas()


def test_iqr_fences_flags_and_reports(spark):
    sales_df = make_sales_with_prices(spark, 1, 2, 3, 4, 5, 100, None)
    fences = outliers.iqr_fences(sales_df)
    flagged_df = outliers.flag_outliers(sales_df, fences)

    assert collect_sorted_rows(outliers.build_fence_report(sales_df, fences)) == [
        ("closeprice", 6, 2.25, 4.75, -1.5, 8.5, 1),
        ("daysonmarket", 7, 0, 0, 0, 0, 0),
        ("livingarea", 0, None, None, None, None, 0),
    ]
    result_df = outliers.drop_outliers(flagged_df)
    assert collect_sorted_rows(result_df, "closeprice") == list(
        zip([None, 1, 2, 3, 4, 5])
    )
    assert collect_sorted_rows(outliers.summarize_outliers(flagged_df)) == [
        (7, 6, 1, 14.29)
    ]
    assert collect_sorted_rows(
        outliers.build_outlier_alerts(sales_df, fences, keep=[])
    ) == [("closeprice", 100, 8.5)]
    assert collect_sorted_rows(outliers.median_shift(flagged_df)) == [
        ("closeprice", 3.5, 3, -14.29, "-14.29%"),
        ("daysonmarket", 0, 0, None, None),
        ("livingarea", None, None, None, None),
    ]


def test_value_equal_to_fence_is_not_an_outlier(spark):
    flagged_df = outliers.flag_outliers(make_sales_with_prices(spark, 5, 5, 5, 5, 6))
    actual = collect_sorted_rows(flagged_df, "closeprice", "closeprice_outlier_flag")
    assert actual == [(5, False)] * 4 + [(6, True)]


def test_empty_input(spark):
    result_df = outliers.summarize_outliers(
        outliers.flag_outliers(make_sales_with_prices(spark))
    )
    assert collect_sorted_rows(result_df) == [(0, 0, 0, None)]
    assert collect_sorted_rows(
        outliers.trim_outliers_iteratively(make_sales_with_prices(spark))
    ) == [(1, 0, 0, None, None, None)]
    assert set(
        outliers.compute_approx_fences(make_sales_with_prices(spark)).values()
    ) == {outliers.Fences()}


def test_iterative_trimming_matches_pandas_reference(spark, data_dir, clean_sales):
    remaining_pdf = clean_sales[list(outliers.OUTLIER_COLUMNS)]
    expected = []
    while not expected or expected[-1][2]:
        q1 = remaining_pdf.quantile(0.25)
        q3 = remaining_pdf.quantile(0.75)
        margin = 1.5 * (q3 - q1)
        is_outlier = (
            remaining_pdf.lt(q1 - margin) | remaining_pdf.gt(q3 + margin)
        ).any(axis=1)
        expected.append(
            (len(expected) + 1, len(remaining_pdf), is_outlier.sum(), *(q3 + margin))
        )
        remaining_pdf = remaining_pdf[~is_outlier]

    assert len(expected) > 2
    assert_same_rows(
        collect_sorted_rows(screening.trim_outliers_until_stable(spark, data_dir)),
        expected,
    )


def test_approx_fences_are_within_tolerance_and_outlier_counts_are_exact(
    spark, data_dir, clean_sales
):
    report = screening.approx_iqr_fences(spark, data_dir).collect()
    assert len(report) == 3
    for row in report:
        values = clean_sales[row.metric].dropna()
        assert_near_rank(row.p25, values, 0.25, 0.001)
        assert_near_rank(row.p75, values, 0.75, 0.001)
        assert row.upper_fence == row.p75 + 1.5 * (row.p75 - row.p25)
        assert row.outlier_count == np.sum(
            ~values.between(row.lower_fence, row.upper_fence)
        )


def test_approx_county_quantiles_are_within_tolerance(spark, data_dir, clean_sales):
    groups = clean_sales.dropna(subset="price_per_sqft").groupby(
        ["countyorparish", "year"]
    )
    estimates = markets.approx_county_price_quantiles(spark, data_dir).collect()
    assert len(estimates) == groups.ngroups
    for county, year, count, *quantiles in estimates:
        values = groups.get_group((county, year)).price_per_sqft
        assert count == len(values)
        for estimate, probability in zip(quantiles, (0.1, 0.5, 0.9)):
            assert_near_rank(estimate, values, probability, 0.01)
