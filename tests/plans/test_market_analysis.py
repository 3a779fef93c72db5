import csv
import json
from threading import Lock

import pytest

from hearthline.errors import MissingColumnsError, RejectedDateError
from hearthline.models import neighborhoods
from hearthline.operators import outliers
from hearthline.plans import market_analysis, stages
from hearthline.plans.market_analysis import (
    STAGES,
    AnalysisSettings,
    run_market_analysis,
)
from hearthline.sources.stages import read_stage
from tests.support import (
    FEED_SALE,
    get_modification_times,
    physical_plan,
    collect_sorted_rows,
)

SETTINGS = AnalysisSettings(neighborhoods=2, restarts=1)


def write_extract(path, *row_overrides, without=()):
    with path.open("w", newline="") as stream:
        writer = csv.DictWriter(
            stream,
            [name for name in FEED_SALE if name not in without],
            extrasaction="ignore",
        )
        writer.writeheader()
        writer.writerows(FEED_SALE | overrides for overrides in row_overrides)


@pytest.fixture
def inputs(tmp_path):
    input_dir = tmp_path / "input"
    input_dir.mkdir()
    price_overrides = ({"ClosePrice": price} for price in (1, 2, 3, 4, 5, 100))
    write_extract(
        input_dir / "sold_1.csv",
        *price_overrides,
        {"Latitude": 0, "ClosePrice": 7},
        {"PropertyType": "Land"},
    )
    write_extract(input_dir / "listing_1.csv", {"ListingContractDate": "TBD"})
    (input_dir / "mortgage_rates.csv").write_text(
        "observation_date,RATE\n2026-02-05,6.5\n"
    )
    return input_dir


def test_interrupted_analysis_resumes_and_detects_new_input(
    spark, tmp_path, inputs, monkeypatch
):
    output_dir = tmp_path / "output"

    def run_analysis():
        return collect_sorted_rows(
            run_market_analysis(spark, str(inputs), str(output_dir), SETTINGS)
        )

    def read_report(stage):
        return json.loads((output_dir / stage / "_REPORT.json").read_text())

    def raise_interrupted(*_, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stages, "store_spatial", raise_interrupted)
        run_analysis()
    mtimes_before_resume = get_modification_times(output_dir)

    assert run_analysis() == [
        ("cleaned", 6, 0, 115),
        ("engineered", 6, 0, 115),
        ("enriched_listings", 1, 1, 750_000),
        ("enriched_sales", 7, 0, 122),
        ("filtered", 5, 0, 15),
        ("flagged", 6, 0, 115),
        ("spatial", 6, 0, 115),
    ]
    assert mtimes_before_resume.items() < get_modification_times(output_dir).items()
    actual = [
        len(read_stage(spark, f"{output_dir}/{stage}").columns) for stage in STAGES
    ]
    assert actual == [81, 72, 81, 89, 92, 92, 92]
    actual = read_report("cleaned")["rows_removed"]
    assert actual == read_report("cleaned")["rows_per_flag"]["zero_coord_flag"] == 1
    assert read_report("flagged")["outliers"] == {
        "closeprice": 1,
        "livingarea": 0,
        "daysonmarket": 0,
    }
    assert read_report("filtered")["medians"][0]["percent_change_text"] == "-14.29%"
    county_means_df = read_stage(spark, f"{output_dir}/means_by_county")
    assert collect_sorted_rows(county_means_df, "countyorparish", "sale_count") == [
        ("Alder", 6)
    ]

    write_extract(inputs / "sold_2.csv", {"ClosePrice": 3})
    assert ("spatial", 7, 0, 118) in run_analysis()


def test_shared_stage_inputs_are_computed_once(spark, tmp_path, inputs, monkeypatch):
    input_dfs, plans, plan_lock = {}, {}, Lock()

    def spy_on_input(module, name):
        original_func = getattr(module, name)

        def wrapper(df, *args, **kwargs):
            with plan_lock:
                input_dfs[name], plans[name] = df, physical_plan(df.select("*"))
            return original_func(df, *args, **kwargs)

        monkeypatch.setattr(module, name, wrapper)

    cache_readers = {
        "means_by_property_type": market_analysis,
        "iqr_fences": market_analysis,
        "store_county_means": stages,
        "store_sale_sample": stages,
        "store_centers": stages,
        "median_shift": outliers,
        "_fit_starts": neighborhoods,
    }
    stage_writers = dict.fromkeys(
        ["store_engineered", "store_flagged", "store_filtered", "store_spatial"], stages
    )
    for name, module in (
        cache_readers | stage_writers | {"engineer": market_analysis}
    ).items():
        spy_on_input(module, name)
    run_market_analysis(spark, str(inputs), str(tmp_path / "output"), SETTINGS)

    assert [
        name for name in cache_readers if "InMemoryTableScan" not in plans[name]
    ] == []
    assert not any("StorageLevel(disk, memory" in plans[name] for name in cache_readers)
    assert not any(input_dfs[name].storageLevel.useDisk for name in cache_readers)
    assert [
        name
        for name in stage_writers
        if "Join" in plans[name] or "Filter" in plans[name]
    ] == []
    assert "Scan csv" not in plans["engineer"] and "Aggregate" not in plans["engineer"]


def test_summaries_handle_nulls_and_duplicate_sales(spark, tmp_path, inputs):
    blank_fields = dict.fromkeys(
        ["ListingKey", "CountyOrParish", "ClosePrice", "CloseDate"], ""
    )
    write_extract(
        inputs / "sold_1.csv",
        blank_fields,
        *({"ClosePrice": price} for price in (2, 2, 8)),
    )
    output_dir = tmp_path / "output"

    totals = collect_sorted_rows(
        run_market_analysis(spark, str(inputs), str(output_dir), SETTINGS)
    )

    def read_report(stage):
        return json.loads((output_dir / stage / "_REPORT.json").read_text())

    assert {row[1:] for row in totals if row[0] != "enriched_listings"} == {(4, 1, 12)}
    for name, expected_count in {
        "means_by_property_type": 4,
        "means_by_county": 3,
    }.items():
        means_df = read_stage(spark, f"{output_dir}/{name}")
        assert collect_sorted_rows(means_df, "sale_count", "mean_closeprice") == [
            (expected_count, 4)
        ]
    sample = read_report("sale_sample")["sample"]
    assert sorted(sale["closeprice"] or 0 for sale in sample) == [0, 2, 2, 8]
    assert read_report("filtered")["medians"][0]["median_before"] == 2
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/centers"), "member_count"
    ) == [(4,)]


def test_produces_all_stages_with_no_rates_or_valid_sales(spark, tmp_path, inputs):
    write_extract(inputs / "sold_1.csv", {"Latitude": ""})
    (inputs / "mortgage_rates.csv").write_text("observation_date,RATE\n")
    totals = collect_sorted_rows(
        run_market_analysis(spark, str(inputs), str(tmp_path / "output"), SETTINGS)
    )
    assert totals == [
        (stage, 1, 1, 750_000) if stage.startswith("enriched") else (stage, 0, 0, None)
        for stage in sorted(STAGES)
    ]


def test_fails_before_writing_when_columns_are_missing_from_all_files(
    spark, tmp_path, inputs
):
    write_extract(
        inputs / "sold_1.csv", {}, without=["Latitude", "LivingArea", "ClosePrice"]
    )
    write_extract(inputs / "sold_2.csv", {}, without=["Latitude", "LivingArea"])
    with pytest.raises(MissingColumnsError, match="sold files: latitude, livingarea$"):
        run_market_analysis(spark, str(inputs), str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_strict_dates_error_includes_file_name_and_value(spark, tmp_path, inputs):
    with pytest.raises(
        RejectedDateError, match="listing_1.csv: listingcontractdate 'TBD'"
    ):
        run_market_analysis(
            spark,
            str(inputs),
            str(tmp_path / "output"),
            AnalysisSettings(strict_dates=True),
        )
