import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from hearthline.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    shard_for_key,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import physical_plan, collect_sorted_rows, settings


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize("shards", [1, 2, 8, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 500)
    assert jump_hash(keys, shards).tolist() == [
        reference_jump_hash(int(k) % 2**64, shards) for k in keys
    ]


def test_resharding_moves_proportional_share_only_to_new_shard(spark):
    sharded_df = assign_shards(spark.range(9000).toDF("doc_id"), 8)
    assert_contiguous_slots(sharded_df)
    moved_rows = collect_sorted_rows(find_rows_to_reshard(sharded_df, 9), "new_shard")
    assert set(moved_rows) == {(8,)} and 900 < len(moved_rows) < 1100


def test_shard_assignment_is_independent_of_partitioning(spark):
    expected = collect_sorted_rows(assign_shards(spark.range(500).toDF("doc_id"), 3))
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert (
            collect_sorted_rows(
                assign_shards(spark.range(500).toDF("doc_id").repartition(5), 3)
            )
            == expected
        )


def test_rows_are_shuffled_once_without_hash_columns(spark):
    docs = spark.range(50).selectExpr("id AS doc_id", "string(id) AS text")
    plan = re.sub(r"#\d+L?", "", physical_plan(assign_shards(docs, 4)))
    [shuffled_columns] = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert sorted(shuffled_columns.split(", ")) == [
        "_first_slot",
        "_shard",
        "doc_id",
        "text",
    ]


def test_slots_follow_hash_order_including_null_and_duplicate_ids(spark):
    ids = [None, None, 7, 7, *range(60)]
    sharded_df = assign_shards(documents(spark, [None] * len(ids), ids), 3)
    assert sharded_df.dtypes[2:] == [("shard", "int"), ("slot", "bigint")]
    window_spec = "PARTITION BY shard ORDER BY xxhash64('slot', string(doc_id)), doc_id"
    assert collect_sorted_rows(
        sharded_df, "doc_id", "shard", "slot"
    ) == collect_sorted_rows(
        sharded_df,
        "doc_id",
        shard_for_key("doc_id", 3),
        expr(f"row_number() OVER ({window_spec}) - 1"),
    )


def test_hot_key_maps_to_single_shard(spark):
    docs = spark.range(900).selectExpr(
        "id AS doc_id", "IF(id < 600, 'hot', string(id)) AS source"
    )
    sharded_df = assign_shards(docs, 8, key_column="source")
    assert_contiguous_slots(sharded_df)
    assert (
        len(set(collect_sorted_rows(sharded_df.filter("source = 'hot'"), "shard"))) == 1
    )


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000, "same", "same"]
    docs = documents(spark, texts, [None, None, *range(7), 9, 9])
    name_collision_df = docs.withColumns(
        {"shard": lit("old"), "Slot": lit("old"), "_range": lit(1)}
    )
    written_df = write_shards(name_collision_df, str(tmp_path / "shards"), 4)
    assert_contiguous_slots(written_df)
    assert collect_sorted_rows(
        written_df, "doc_id", "text", "_range"
    ) == collect_sorted_rows(name_collision_df, "doc_id", "text", "_range")


def test_handles_empty_input_and_rejects_invalid_shard_count(spark, tmp_path):
    assert (
        collect_sorted_rows(
            write_shards(documents(spark, []), str(tmp_path / "shards"), 4)
        )
        == []
    )
    with pytest.raises(ValueError, match="positive"):
        shard_for_key("doc_id", 0)
