from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hearthline.functions.geo import haversine_miles
from hearthline.functions.months import month_end_date, month_key, month_number
from hearthline.functions.numbers import percent_change, format_percent, round2
from hearthline.functions.text import (
    normalize_address,
    normalize_name,
    normalize_postal_code,
)


@pytest.fixture
def value_of(spark):
    return lambda expression: spark.range(1).select(expression).first()[0]


def test_round2_matches_numpy(spark):
    rounded = (
        spark.range(20_000, numPartitions=1).select(round2(col("id") / 1000)).toArrow()
    )
    assert np.array_equal(rounded[0].to_numpy(), np.round(np.arange(20_000) / 1000, 2))


@pytest.mark.parametrize(
    ("before", "after", "text"),
    [
        (100.0, 95.0, "-5.0%"),
        (3.5, 3.0, "-14.29%"),
        (8.0, 9.0, "12.5%"),
        (1e6, 1e6 - 1, "0.0%"),
        (1.0, 1_000_001.0, "100000000.0%"),
        (0.0, 5.0, None),
    ],
)
def test_format_percent_change(value_of, before, after, text):
    assert value_of(format_percent(percent_change(lit(before), lit(after)))) == text


def test_haversine(value_of):
    assert value_of(haversine_miles((34, -118), (35, -118))) == pytest.approx(
        69.0452, abs=1e-4
    )
    assert value_of(haversine_miles((34.4208, -119.6982), (34.4208, -119.6982))) == 0
    assert value_of(haversine_miles((34, -118), (-34, 62))) == pytest.approx(
        3956 * np.pi
    )
    assert value_of(haversine_miles((146, 62), (34, -118))) == pytest.approx(
        0, abs=1e-3
    )
    assert value_of(haversine_miles(("NULL", -118), (35, -118))) is None


def test_month_functions(value_of):
    day = lit(date(2024, 2, 1))
    assert value_of(month_key(day)) == "2024-02"
    assert value_of(month_end_date(month_number(day))) == date(2024, 2, 29)
    assert value_of(month_number(day) - month_number(lit(date(2022, 12, 31)))) == 14


def test_text_normalization(value_of):
    assert value_of(normalize_name(lit(" ÁLAMO  Realty\t"))) == "Álamo  realty\t"
    assert value_of(normalize_name(lit("  "))) is None
    assert value_of(normalize_address(lit(" 12   Elm  ST "))) == "12 elm st"
    assert value_of(normalize_address(lit("0  UNDISCLOSED"))) is None
    assert value_of(normalize_postal_code(lit("90210-1234"))) == "90210"
