"""Tests for string parsing. The malformed values are synthetic."""

from datetime import date

import pytest

from hearthline.functions.parsing import MISSING_TOKENS, null_if_missing, parse_as
from hearthline.sources.literals import create_literal_df

SAMPLE_DATE = date(2026, 2, 3)
VALID_INPUTS = {
    "double": {
        "3": 3,
        "3.": 3,
        ".5": 0.5,
        " -3.0 ": -3,
        "+7.5E+05": 750_000,
        "1e308": 1e308,
    },
    "bigint": {"12": 12, " 007 ": 7, "9223372036854775807": 2**63 - 1},
    "date": {
        "2026-02-03": SAMPLE_DATE,
        " 2/3/2026 ": SAMPLE_DATE,
        "02/03/2026": SAMPLE_DATE,
        "2026-02-03T23:59:59-08:00": SAMPLE_DATE,
        "2026-02-03 or so\nthey say": SAMPLE_DATE,
        "2/29/2024": date(2024, 2, 29),
    },
    "boolean": {"true": True, " FALSE ": False, "tRuE": True},
    "string": {" N/A ": " N/A ", "N/A": "N/A"},
}
INVALID_INPUTS = {
    "double": [
        "1,200",
        "$5",
        "12d",
        "1f",
        "0x1p3",
        "1e999",
        "NaN",
        "inf",
        ".",
        "1e",
        "3\n",
        "\t3",
        "٣",
    ],
    "bigint": ["3.0", "1e3", "-1", "9223372036854775808", "1 2"],
    "date": [
        "2025-02-30",
        "2/29/2025",
        "13/1/2026",
        "2026-2-3",
        "2026",
        "2026-02-031",
        "2/3/26",
        "2/3/2026 10:00",
        "0000-01-01",
        "TBD",
    ],
    "boolean": ["y", "1", "t", "yes"],
    "string": [],
}


def evaluate(spark, expression, texts):
    df = create_literal_df(spark, zip(texts), "text string")
    return dict(df.selectExpr("text", expression).collect())


@pytest.mark.parametrize("data_type", VALID_INPUTS)
def test_parses_valid_input_and_returns_null_for_invalid(spark, data_type):
    expected = VALID_INPUTS[data_type] | dict.fromkeys(
        [*INVALID_INPUTS[data_type], "", None]
    )
    assert evaluate(spark, parse_as("text", data_type), expected) == expected


def test_missing_tokens_match_exactly(spark):
    expected = dict.fromkeys(MISSING_TOKENS) | {
        text: text for text in (" NA", "na", "none", " ")
    }
    assert evaluate(spark, null_if_missing("text"), expected) == expected
