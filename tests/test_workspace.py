from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from hearthline.workspace import (
    checkpoint,
    run_concurrently,
    get_shared_folder,
    materialize_to_parquet,
)


def test_intermediate_results_are_written_to_configured_folder(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or get_shared_folder(
        spark
    )
    assert all(
        shared_dir in path
        for path in materialize_to_parquet(spark.range(3), "numbers").frame.inputFiles()
    )
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_materialized_table_reports_size_and_is_deleted_on_exit(spark):
    with materialize_to_parquet(
        spark.range(10).selectExpr("sequence(1, 500) AS numbers"), "lists"
    ) as table:
        folder = Path(urlparse(table.folder.path).path)
        assert folder.is_dir() and 40_000 < table.memory_bytes < 41_000
    assert not folder.exists() and folder.parent.is_dir()


def test_checkpoint_reports_row_count_metrics_and_size(spark):
    checkpointed = checkpoint(
        spark.range(10).selectExpr("id", "repeat('x', 1000) AS text"), top=F.max("id")
    )
    assert (checkpointed.rows, checkpointed.metrics) == (10, {"top": 9})
    assert 10_000 < checkpointed.memory_bytes < 11_000
    assert checkpoint(spark.range(0)).rows == 0


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_checkpoint_dir_raises(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(5).count) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
