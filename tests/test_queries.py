"""Test each deterministic query against its reference SQL on the sample tables."""

from unittest.mock import Mock

import pytest

from hearthline.queries.catalog import get_all_queries, load_expected_sql
from hearthline.sources import feed
from tests.support import assert_matches_sql, physical_plan

FORBIDDEN_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", load_expected_sql())
def test_query_matches_expected_sql(spark, data_dir, name):
    result = get_all_queries()[name](spark, data_dir)
    assert not [
        node for node in FORBIDDEN_PLAN_OPERATORS if node in physical_plan(result)
    ]
    assert_matches_sql(result, load_expected_sql()[name], data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "quality_flags",
        "distance_to_coast",
        "assign_neighborhoods",
        "nearest_shore_point",
    ],
)
def test_row_wise_queries_do_not_shuffle(spark, data_dir, name):
    assert "Exchange" not in physical_plan(get_all_queries()[name](spark, data_dir))


def test_cleaning_filters_are_pushed_down_and_columns_pruned(spark, data_dir):
    plan = physical_plan(get_all_queries()["county_price_trend"](spark, data_dir))
    assert "EqualTo(propertytype,Residential)" in plan
    assert "GreaterThanOrEqual(latitude,32.0)" in plan
    assert "unparsedaddress" not in plan


def test_neighborhood_filter_evaluates_nearest_site_once(spark, data_dir):
    plan = physical_plan(get_all_queries()["neighborhood_top_movers"](spark, data_dir))
    assert plan.count("nearest_site(") == 1


def test_feed_bodies_are_parsed_once(spark, data_dir):
    assert (
        physical_plan(get_all_queries()["feed_pull_audit"](spark, data_dir)).count(
            "from_json("
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "extract_month_sales",
        "extract_month_listings",
        "backfill_month_extracts",
        "replace_extract_months",
        "feed_to_county_means",
        "merge_feed_into_sales",
        "stream_feed_to_sales",
    ],
)
def test_feed_jobs_decode_each_page_once(spark, data_dir, monkeypatch, name):
    page_count = spark.sparkContext.accumulator(0)
    real_decode = feed.decode_pages

    def count_pages(batches):
        for batch in batches:
            page_count.add(len(batch))
            yield batch

    decode_spy = Mock(
        side_effect=lambda df, kind: real_decode(
            df.mapInArrow(count_pages, df.schema), kind
        )
    )
    monkeypatch.setattr(feed, "decode_pages", decode_spy)
    get_all_queries()[name](spark, data_dir).collect()
    assert (
        page_count.value == spark.read.parquet(f"{data_dir}/feed_pages.parquet").count()
    )


def test_spatial_features_result_does_not_recompute_nearest_site(spark, data_dir):
    result = get_all_queries()["spatial_features_given_centers"](spark, data_dir)
    assert "nearest_site(" not in physical_plan(result)
