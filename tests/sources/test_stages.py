import csv
from datetime import date

import pytest

from hearthline.errors import InputError
from hearthline.sources.literals import create_literal_df
from hearthline.sources.rates import read_rates
from hearthline.sources.stages import read_stage, write_stage
from tests.support import collect_sorted_rows

# Synthetic test data: strings that are often corrupted by a CSV round trip.
EDGE_CASE_STRINGS = [
    " x ",
    "a,b",
    '"',
    '""',
    'a "b"',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#x",
    "ñ",
    "x" * 9000,
]


def test_round_trip_preserves_strings_and_types(spark, tmp_path):
    rows = [
        (text, 0.1 + 0.2, date(1999, 12, 31), True, 2**62) for text in EDGE_CASE_STRINGS
    ] + [(None,) * 5]
    df = create_literal_df(
        spark, rows, "text string, x double, day date, yes boolean, key bigint"
    )
    write_stage(df, str(tmp_path))

    assert collect_sorted_rows(read_stage(spark, str(tmp_path))) == collect_sorted_rows(
        df
    )
    written_values = []
    for part_file in tmp_path.glob("*.csv"):
        with part_file.open(newline="") as stream:
            written_values += [record["text"] for record in csv.DictReader(stream)]
    assert sorted(written_values) == sorted(["", *EDGE_CASE_STRINGS])


def test_write_overwrites_stage_and_null_tokens_read_as_null(spark, tmp_path):
    write_stage(spark.range(9), str(tmp_path))
    write_stage(
        create_literal_df(spark, enumerate(["", "N/A", " N/A"]), "n int, text string"),
        str(tmp_path),
    )
    assert collect_sorted_rows(read_stage(spark, str(tmp_path))) == [
        (0, None),
        (1, None),
        (2, " N/A"),
    ]


def test_reads_rate_columns_by_position(spark, tmp_path):
    path = tmp_path / "rates.csv"
    path.write_text(
        "observation_date,ANY.NAME\n2026-01-08,6.0\n2026-01-15,.\n,6.5\n,\n"
    )
    assert collect_sorted_rows(
        read_rates(spark, str(path)), "date", "rate_30yr_fixed"
    ) == [
        (None, None),
        (None, 6.5),
        (date(2026, 1, 8), 6.0),
        (date(2026, 1, 15), None),
    ]


@pytest.mark.parametrize("header", ["observation_date", "observation_date,a,b"])
def test_rate_file_requires_exactly_two_columns(spark, tmp_path, header):
    (tmp_path / "rates.csv").write_text(f"{header}\n")
    with pytest.raises(InputError, match="exactly two columns"):
        read_rates(spark, str(tmp_path / "rates.csv"))
