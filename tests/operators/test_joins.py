import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from hearthline.operators.joins import join_lookup, salted_join, add_group_aggregates
from tests.support import physical_plan, collect_sorted_rows, settings


@pytest.fixture
def facts(spark):
    key_expr = "CASE id % 4 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 8 END AS key"
    return spark.range(16_000, numPartitions=16).selectExpr(
        key_expr, "id % 2 AS payload"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 16_000, 8).selectExpr("id AS key", "string(id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, how):
    salted_df = salted_join(facts, lookup, ["key"], how, rows_per_task=500)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        facts.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    spark, facts, lookup
):
    with settings(
        spark, {"spark.sql.shuffle.partitions": 32, "spark.sql.adaptive.enabled": False}
    ):
        joined_df = salted_join(facts, lookup, ["key"], rows_per_task=500)
        partition_sizes_df = (
            joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 3000


def test_broadcasts_lookup_only_within_size_limit(facts, lookup):
    broadcast_join_df = join_lookup(facts, lookup, ["key"])
    shuffle_join_df = join_lookup(facts, lookup, ["key"], max_broadcast_bytes=1000)
    assert "SortMergeJoin" not in physical_plan(broadcast_join_df)
    assert "SortMergeJoin" in physical_plan(shuffle_join_df)
    assert collect_sorted_rows(broadcast_join_df) == collect_sorted_rows(
        shuffle_join_df
    )


@pytest.mark.parametrize("rows_per_window", [500, 100_000])
def test_group_aggregates_match_group_by_and_join(facts, rows_per_window):
    non_null_df = facts.filter("key IS NOT NULL")
    aggregates = {"n": count("*"), "top": F.max("payload")}
    aggregated_df = non_null_df.groupBy("key").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    result_df = add_group_aggregates(non_null_df, "key", rows_per_window, **aggregates)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        non_null_df.join(aggregated_df, "key")
    )


def test_group_aggregates_keep_hot_key_distributed_across_partitions(facts):
    result_df = add_group_aggregates(
        facts.filter("key IS NOT NULL"), "key", 500, n=count("*")
    )
    partition_ids_df = result_df.select("n", spark_partition_id().alias("task"))
    assert partition_ids_df.filter("n > 1").distinct().count() == 16
