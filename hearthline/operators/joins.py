"""Many-to-one joins that tolerate skewed join keys."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from hearthline.functions.names import quoted, unique_column_name
from hearthline.workspace import Materialized, checkpoint

MAX_BROADCAST_BYTES = 64 << 20

# A key is hot if it has more rows than one task should process. Hot keys are detected by sampling.
_ROWS_PER_TASK = 1_000_000
_SAMPLED_ROWS_PER_TASK = 100
_MAX_HOT_KEYS = 10_000

# Roughly the number of rows Spark buffers per window partition before using a spillable buffer.
_ROWS_PER_WINDOW = 4000

_UNHASHABLE_TYPE_PATTERN = re.compile("map<|variant")


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame | Materialized,
    on: Sequence[str],
    how: str = "left",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join facts to a lookup table of unknown size that has one or a few rows per key.

    The lookup is materialized once and measured. A small one is broadcast to avoid shuffling the
    facts; a larger one falls back to ``salted_join``.
    """
    materialized = lookup if isinstance(lookup, Materialized) else checkpoint(lookup)
    if materialized.memory_bytes <= max_broadcast_bytes:
        return facts.join(broadcast(materialized.frame), list(on), how)
    return salted_join(facts, materialized.frame, on, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    rows_per_task: int = _ROWS_PER_TASK,
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting hot keys to spread them across tasks.

    Only the lookup rows of hot keys are replicated. The sample that detects those keys affects
    load balancing, never the result.
    """
    keys = list(on)
    tasks_col, salt_col = (
        unique_column_name(prefix, facts, lookup) for prefix in ("_tasks", "_salt")
    )
    hot_keys = broadcast(_find_hot_keys(facts, keys, rows_per_task, tasks_col).frame)
    num_salts = coalesce(tasks_col, lit(1))
    # Hashing the values spreads rows from the same partition, and hashing the partition ID spreads
    # duplicate rows. The salt is stable across task retries. Rows with a null key can take any salt.
    hashable_cols = [
        quoted(name)
        for name, dtype in facts.dtypes
        if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
    ]
    row_hash = F.hash(spark_partition_id(), *hashable_cols)
    has_null_key = expr(" OR ".join(f"{quoted(key)} IS NULL" for key in keys))
    salted_facts = (
        facts.join(hot_keys, keys, "left")
        .withColumn(
            salt_col,
            when(has_null_key, row_hash)
            .when(num_salts > 1, pmod(row_hash, num_salts))
            .otherwise(0),
        )
        .drop(tasks_col)
    )
    salted_lookup = (
        lookup.join(hot_keys, keys, "left")
        .withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
        .drop(tasks_col)
    )
    return salted_facts.join(salted_lookup.hint("merge"), [*keys, salt_col], how).drop(
        salt_col
    )


def add_group_aggregates(
    rows: DataFrame,
    key: str,
    rows_per_window: int = _ROWS_PER_WINDOW,
    **aggregates: Column,
) -> DataFrame:
    """Add per-key aggregates to each row. The key must not be null.

    Aggregating and joining back shuffles twice when most keys are rare, whereas a window shuffles
    once but sends all rows of a hot key to one task. So a bounded number of the hottest keys are
    aggregated and broadcast back, and only the remaining keys use a window.
    """
    aliased_aggs = [agg.alias(name) for name, agg in aggregates.items()]
    window_aggs = {
        name: agg.over(Window.partitionBy(key)) for name, agg in aggregates.items()
    }
    hot_keys = _find_hot_keys(
        rows, [key], rows_per_window, unique_column_name("_tasks", rows)
    )
    if not hot_keys.rows:
        return rows.withColumns(window_aggs)
    hot_rows = rows.join(broadcast(hot_keys.frame), key, "left_semi")
    hot_aggregates = broadcast(
        checkpoint(hot_rows.groupBy(key).agg(*aliased_aggs)).frame
    )
    non_hot_rows = rows.join(hot_aggregates, key, "left_anti").withColumns(window_aggs)
    combined = non_hot_rows.unionByName(rows.join(hot_aggregates, key))
    return combined.select(*map(quoted, rows.columns), *aggregates)


def _find_hot_keys(
    rows: DataFrame, keys: list[str], rows_per_task: int, tasks_col: str
) -> Materialized:
    """Find the hottest keys by sampling, with each key's estimated task count in ``tasks_col``."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    return checkpoint(
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(ceil(count("*") / (fraction * rows_per_task)).cast("int").alias(tasks_col))
        .filter(col(tasks_col) > 1)
        .orderBy(desc(tasks_col))
        .limit(_MAX_HOT_KEYS)
    )
