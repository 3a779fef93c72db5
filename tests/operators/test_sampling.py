from collections import Counter

import pytest

from hearthline.operators.sampling import sample_by_key_hash, sample_rows
from hearthline.queries import analysis
from hearthline.queries.inputs import Tables
from tests.support import collect_sorted_rows


def test_sample_depends_on_seed_but_not_on_order_or_partitioning(spark):
    df = spark.range(20_000).selectExpr("id % 9000 AS n")
    sampled_rows = collect_sorted_rows(sample_rows(df))
    assert [draw_no for draw_no, _ in sampled_rows] == [1, 2, 3, 4, 5]
    assert (
        collect_sorted_rows(sample_rows(df.orderBy(df.n.desc()).repartition(7)))
        == sampled_rows
    )
    assert collect_sorted_rows(sample_rows(df, seed=7)) != sampled_rows


def test_returns_all_rows_when_input_is_smaller_than_sample_size(spark):
    df = spark.sql("SELECT explode(array(1, 1, NULL, NULL)) AS n")
    assert collect_sorted_rows(sample_rows(df), "n") == collect_sorted_rows(df)
    assert sample_rows(df.limit(0)).isEmpty()


def test_duplicate_rows_are_sampled_without_bias(spark):
    strata_df = spark.range(60_000).selectExpr(
        "id DIV 15 AS stratum", "greatest(id % 15, 4) AS n"
    )
    sampled_rows = collect_sorted_rows(
        sample_rows(strata_df, by=["stratum"]), "stratum", "n"
    )
    duplicate_histogram = Counter(
        Counter(stratum for stratum, n in sampled_rows if n == 4).values()
    )

    # When sampling 5 of 15 rows, of which 5 are identical, the number of identical rows
    # sampled follows the hypergeometric distribution.
    proportions = [duplicate_histogram[count] / 4000 for count in (1, 2, 3, 4, 5)]
    assert proportions == pytest.approx([0.350, 0.400, 0.150, 0.017, 0.000], abs=0.025)


def test_key_hash_sample_is_distinct_and_independent_of_partitioning(spark):
    sampled_rows = collect_sorted_rows(sample_by_key_hash(spark.range(100), "id"))
    assert len(set(sampled_rows)) == 5
    assert (
        collect_sorted_rows(sample_by_key_hash(spark.range(100).repartition(3), "id"))
        == sampled_rows
    )


def test_sales_sample_is_subset_of_engineered_sales(spark, data_dir):
    population_df = Tables(spark, data_dir).engineered_sales()
    sample_df = analysis.sample_sales(spark, data_dir)
    sampled_row_counts = Counter(collect_sorted_rows(sample_df))
    assert sampled_row_counts.total() == 5
    assert sampled_row_counts <= Counter(
        collect_sorted_rows(population_df, *sample_df.columns)
    )


def test_stratified_sample_covers_every_county(spark, data_dir):
    columns = ("countyorparish", "listingkey", "closedate", "closeprice")
    population = collect_sorted_rows(Tables(spark, data_dir).clean_sales(), *columns)
    county_counts = Counter(row[0] for row in population if row[0] is not None)
    sample_df = analysis.county_stratified_sample(spark, data_dir)

    assert Counter(collect_sorted_rows(sample_df, *columns)) <= Counter(population)
    assert collect_sorted_rows(
        sample_df, "countyorparish", "draw_no", "county_sales"
    ) == [
        (county, i + 1, sale_count)
        for county, sale_count in sorted(county_counts.items())
        for i in range(min(sale_count, 5))
    ]
