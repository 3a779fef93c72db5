import json

from hearthline.cli import main
from hearthline.queries.catalog import get_all_queries
from tests.support import FEED_SALE, body


def test_list_prints_all_queries(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_queries()
    )


def test_query_prints_or_writes_result(spark, data_dir, tmp_path, capsys):
    assert main(["query", "record_counts", data_dir], spark) == 0
    assert "residential_count" in capsys.readouterr().out

    assert (
        main(["query", "means_by_county", data_dir, "--output", str(tmp_path)], spark)
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/results/means_by_county").count() > 5
    assert (
        len(
            json.loads((tmp_path / "means_by_county/_REPORT.json").read_text())[
                "sample"
            ]
        )
        == 5
    )


def test_analyze_reads_extract_output(spark, tmp_path, capsys):
    pages = tmp_path / "pages"
    extracts = tmp_path / "extracts"
    pages.mkdir()
    (pages / "1.json").write_text(body(FEED_SALE, FEED_SALE | {"Latitude": 35}))
    for kind, month in [("sold", "2026-02"), ("listing", "2026-01")]:
        command = [
            "extract",
            str(pages),
            str(extracts),
            "--json",
            "--kind",
            kind,
            "--month",
            month,
        ]
        assert main(command, spark) == 0
        assert capsys.readouterr().out == "2 records exported\n"
    (extracts / "mortgage_rates.csv").write_text(
        "observation_date,RATE\n2026-02-05,6.5\n"
    )

    assert main(["analyze", str(extracts), str(tmp_path / "analysis")], spark) == 0
    assert "|spatial|2|0|1500000.0|" in capsys.readouterr().out.replace(" ", "")


def test_missing_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert main(["analyze", str(tmp_path), str(tmp_path / "analysis")], spark) == 1
    assert "matches sold_*.csv" in capsys.readouterr().err
