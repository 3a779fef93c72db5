"""Shard assignment with jump consistent hashing.

Based on Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). A row's
shard depends only on its key and the shard count, with no hash ring to maintain. Growing from ``n``
to ``n + 1`` shards moves about ``1 / (n + 1)`` of the rows, all of them into the new shard.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, shiftright, xxhash64

from hearthline.functions.names import quoted, unique_column_name
from hearthline.llm.frames import look_up

# The multiplier of the paper's linear congruential generator.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)
_RANGES_PER_TASK = 16


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit key to a shard id from 0 to ``num_shards - 1``."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_idx = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_idx):
        state = state * _LCG_MULTIPLIER + np.uint64(1)
        next_shard = (shard_ids[active_idx] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = next_shard < num_shards
        active_idx = active_idx[in_range]
        state = state[in_range]
        shard_ids[active_idx] = next_shard[in_range]
    return shard_ids


def shard_for_key(key_column: str, num_shards: int) -> Column:
    """Return the shard id for a key of any type, cast to string. All null keys share one shard."""
    if not 0 < num_shards < 2**31:
        raise ValueError(
            f"The number of shards must be a positive 32-bit number, not {num_shards}"
        )

    @arrow_udf("int")
    def jump_shard(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return jump_shard(xxhash64(col(quoted(key_column)).cast("string")))


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key_column: str = "doc_id",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the id, so reading a shard in slot order gives a pseudorandom
    order for training. No single task has to number a whole shard, even with skewed keys: each task
    numbers a few ranges of that hash, offset by the row count of the preceding ranges.

    Null keys and ids are treated as ordinary values. Rows with the same id in a shard get
    consecutive slots in arbitrary order. Empty input produces empty output. Texts are not read.

    Args:
        docs: Input rows. Must be deterministic, because keys and ids are scanned twice.
        num_shards: The number of shards.
        key_column: The shard key. Rows with the same key go to the same shard.
        id_column: The column that identifies each row.
    """
    shard_col, range_col, offset_col = (
        unique_column_name(prefix, docs)
        for prefix in ("_shard", "_range", "_first_slot")
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Sharding by id is balanced. Any other key may be skewed, putting most rows in one shard.
    effective_shards = (
        num_shards if key_column == id_column else min(num_shards, _RANGES_PER_TASK)
    )
    range_bits = max(
        1, math.ceil(math.log2(_RANGES_PER_TASK * num_partitions / effective_shards))
    )
    slot_hash = xxhash64(lit("slot"), col(quoted(id_column)).cast("string"))
    hash_range = shiftright(slot_hash, 64 - range_bits)
    sharded_df = docs.withColumn(shard_col, shard_for_key(key_column, num_shards))

    cumulative_window = Window.partitionBy(shard_col).orderBy(range_col)
    counts_df = sharded_df.groupBy(shard_col, hash_range.alias(range_col)).count()
    offsets_df = counts_df.withColumn(
        offset_col, F.sum("count").over(cumulative_window) - col("count")
    ).drop("count")
    row_number = F.row_number().over(
        Window.partitionBy(shard_col, range_col).orderBy(slot_hash, quoted(id_column))
    )
    return (
        look_up(
            sharded_df.withColumn(range_col, hash_range),
            offsets_df,
            [shard_col, range_col],
            "left",
        )
        # The hash and its range derive from the id, so recompute them instead of shuffling them.
        .repartition(shard_col, hash_range)
        .withColumn(range_col, hash_range)
        .withColumns(
            {"shard": col(shard_col), "slot": col(offset_col) + row_number - 1}
        )
        .drop(shard_col, range_col, offset_col)
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    key_column: str = "doc_id",
    id_column: str = "doc_id",
) -> DataFrame:
    """Write the ``assign_shards`` output to a new directory, partitioned by shard, and read it back."""
    sharded_df = assign_shards(docs, num_shards, key_column, id_column)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def find_rows_to_reshard(
    sharded_df: DataFrame, num_shards: int, key_column: str = "doc_id"
) -> DataFrame:
    """Return the rows whose ``shard`` changes with ``num_shards`` shards, adding their ``new_shard``."""
    return sharded_df.withColumn(
        "new_shard", shard_for_key(key_column, num_shards)
    ).filter("new_shard != shard")
