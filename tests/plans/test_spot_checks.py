"""Tests for the market analysis with non-default settings and for the samples in its reports."""

import json

import numpy as np
import pytest

from hearthline.queries import analysis
from tests.support import great_circle_miles


def report(folder):
    return json.loads((folder / "_REPORT.json").read_text())


def test_regional_analysis_uses_configured_file_patterns_region_and_coast(
    spark, data_dir, tmp_path
):
    # Synthetic extracts, including one sale north of California (in a backup file) and one
    # beyond the region's northern bound.
    header = (
        "ListingKey,PropertyType,Latitude,Longitude,ClosePrice,LivingArea,CloseDate,"
        "OriginalListPrice,DaysOnMarket,BedroomsTotal,BathroomsTotalInteger,ListingContractDate,"
        "PurchaseContractDate\n"
    )
    archive_rows = [
        (file_name, f"{header}{key},Residential,{latitude},-122,500,10,2026-02-01\n")
        for key, (file_name, latitude) in enumerate(
            {
                "sold_a.csv": 38,
                "sold_b.bak": 47,
                "sold_c.csv": 50,
                "listing_a.bak": 38,
            }.items()
        )
    ]
    spark.createDataFrame(archive_rows, ["file_name", "csv_text"]).write.parquet(
        f"{tmp_path}/extract_files.parquet"
    )
    (tmp_path / "mortgage_rates.parquet").symlink_to(
        f"{data_dir}/mortgage_rates.parquet"
    )

    result_pdf = analysis.run_regional_analysis(
        spark, str(tmp_path), str(tmp_path)
    ).toPandas()

    assert sorted(result_pdf.listingkey) == [0, 1]
    coast_coords = np.array(analysis.WEST_COAST_SETTINGS.coast).T
    for sale in result_pdf.itertuples():
        expected_miles = great_circle_miles(
            (sale.latitude, sale.longitude), coast_coords
        ).min()
        assert sale.distance_to_coast_miles == pytest.approx(expected_miles, abs=0.005)
    assert len(report(tmp_path / "analysis/sale_sample")["sample"]) == 2
    assert [
        row["latitude"] for row in report(tmp_path / "analysis/spatial")["preview"]
    ] == [38, 47]


def test_county_sample_matches_report(spark, data_dir, tmp_path):
    county_count = analysis.means_by_county(spark, data_dir, str(tmp_path)).count()
    sampled_rows = (
        analysis.sample_county_means(spark, data_dir).orderBy("draw_no").collect()
    )
    assert len(sampled_rows) == 5
    assert [row.asDict() for row in sampled_rows] == [
        {"draw_no": draw_no, "county_count": county_count, **row}
        for draw_no, row in enumerate(report(tmp_path / "means_by_county")["sample"], 1)
    ]
