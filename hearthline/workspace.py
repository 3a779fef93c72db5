"""Materialize intermediate results to shared storage so that they survive executor loss.

Everything is written under the shared directory configured by ``spark.checkpoint.dir``. A
scratch table is deleted when it is released or, at the latest, when the application exits.
"""

import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from hearthline.sources.filesystem import locate

SCRATCH_DIR_ENV_VAR = "HEARTHLINE_SCRATCH_DIR"

_ROW_OVERHEAD_BYTES = 32
_SLOT_BYTES = 8


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting the checkpoint directory if unset.

    It must be configured on a cluster. A local session falls back to the environment variable
    ``HEARTHLINE_SCRATCH_DIR``, then to a subdirectory of its warehouse.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        folder = os.environ.get(SCRATCH_DIR_ENV_VAR) or f"{warehouse}/scratch"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/hearthline/{prefix}-{uuid.uuid4().hex}"


class ScratchFolder:
    """A temporary directory that is deleted on ``release`` or when the application exits."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = new_scratch_path(spark, prefix)
        self._filesystem, self._made = locate(spark, self.path)
        self._filesystem.mkdirs(self._made)
        self._filesystem.deleteOnExit(self._made)

    def release(self) -> None:
        """Delete the directory and its contents."""
        self._filesystem.delete(self._made, True)
        self._filesystem.cancelDeleteOnExit(self._made)


@dataclass(frozen=True)
class Materialized:
    """A DataFrame with truncated lineage, plus its row count, estimated size and observed metrics.

    When used as a context manager, it is released on exit.
    """

    frame: DataFrame
    rows: int
    memory_bytes: int
    metrics: dict[str, Any]
    folder: ScratchFolder | None = None

    def release(self) -> None:
        """Delete the scratch table once no plan will read it again. Spark cleans up checkpoints."""
        if self.folder:
            self.folder.release()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()


def checkpoint(df: DataFrame, **metrics: Column) -> Materialized:
    """Write a DataFrame to a reliable checkpoint, computing aggregate metrics in the same pass."""
    get_shared_folder(df.sparkSession)
    return _materialize(df, lambda observed_df: observed_df.checkpoint(), metrics)


def materialize_to_parquet(
    df: DataFrame, prefix: str, **metrics: Column
) -> Materialized:
    """Like ``checkpoint``, but write to a Parquet scratch table.

    Prefer this for large results that are scanned often, and for iterative joins: a table has
    accurate size statistics, whereas a checkpoint inherits an estimate that every join multiplies.
    """
    spark = df.sparkSession
    folder = ScratchFolder(spark, prefix)

    def write_and_read(observed_df: DataFrame) -> DataFrame:
        observed_df.write.mode("append").parquet(folder.path)
        return spark.read.schema(df.schema).parquet(folder.path)

    return replace(_materialize(df, write_and_read, metrics), folder=folder)


@contextmanager
def kept_on_executors(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a narrow, repeatedly scanned DataFrame to executor disk until the context exits.

    The first action populates the cache, which need not fit in memory. Lineage is preserved, so
    the partitions of a lost executor are recomputed.
    """
    try:
        yield df.persist(StorageLevel.DISK_ONLY)
    finally:
        df.unpersist()


def run_with_metrics(
    df: DataFrame, action: Callable[[DataFrame], Any], **metrics: Column
) -> tuple[Any, dict[str, Any]]:
    """Run ``action`` on ``df`` and return its result and the metrics observed in the same pass.

    The metrics include the row count as ``rows``.
    """
    observation = Observation()
    agg_exprs = [
        metric.alias(name) for name, metric in {"rows": count("*"), **metrics}.items()
    ]
    result = action(df.observe(observation, *agg_exprs))
    return result, observation.get


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle task slots."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _materialize(
    df: DataFrame, action: Callable[[DataFrame], DataFrame], metrics: dict[str, Column]
) -> Materialized:
    row_size_sql = f"{_ROW_OVERHEAD_BYTES}L + {_fields_size_sql('', df.schema)}"
    result_df, metric_values = run_with_metrics(
        df, action, bytes=expr(f"coalesce(sum({row_size_sql}), 0)"), **metrics
    )
    return Materialized(
        result_df,
        metric_values["rows"],
        metric_values["bytes"],
        {name: metric_values[name] for name in metrics},
    )


def _fields_size_sql(prefix: str, fields: StructType) -> str:
    return " + ".join(
        _value_size_sql(f"{prefix}`{field.name.replace('`', '``')}`", field.dataType)
        for field in fields
    )


def _value_size_sql(value: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates a value's in-memory size in bytes."""
    match data_type:
        case StringType() | BinaryType():
            payload_size = f"octet_length({value})"
        case StructType():
            payload_size = _fields_size_sql(f"{value}.", data_type)
        case ArrayType(
            elementType=StringType() | BinaryType() | StructType() | ArrayType()
        ):
            element_size = _value_size_sql("element", data_type.elementType)
            payload_size = (
                f"aggregate({value}, 0L, (total, element) -> total + {element_size})"
            )
        case ArrayType():
            payload_size = f"{_SLOT_BYTES}L * array_size({value})"
        case _:
            return f"{_SLOT_BYTES}L"
    return f"{_SLOT_BYTES}L + coalesce({payload_size}, 0)"
