"""Test stream recovery with shuffled input batches and a crash between batch write and commit."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hearthline.queries import streams
from hearthline.queries.catalog import get_all_queries, load_expected_sql
from hearthline.sources.csv_files import stream_csv_files
from hearthline.sources.tables import stream_table
from hearthline.streaming.ingest import ingest_sale_files
from hearthline.streaming.sinks import StreamJob
from tests.support import assert_matches_sql

STREAMING_QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if query.__module__ == streams.__name__
}
INCREMENTAL_TABLES = ("sold_history", "listing_history", "feed_pages", "extract_files")
STATIC_TABLES = ("mortgage_rates", "area_centers")


def write_landing_batch(data_dir, landing, batch_id):
    for name in INCREMENTAL_TABLES:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        indices = np.array_split(np.random.default_rng(0).permutation(len(table)), 2)[
            batch_id
        ]
        (landing / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(indices), landing / f"{name}.parquet/{batch_id}.parquet"
        )


def delete_checkpoint_commits(output):
    """Delete checkpoint commit files to simulate a crash just before the first batch commits."""
    commits = list(output.glob("*/checkpoints/*/commits/*"))
    assert commits
    for commit in commits:
        commit.unlink()


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_restart_does_not_lose_or_duplicate_rows(spark, data_dir, tmp_path, name):
    landing = tmp_path / "tables"
    output = tmp_path / "output"
    write_landing_batch(data_dir, landing, 0)
    for table in STATIC_TABLES:
        (landing / f"{table}.parquet").write_bytes(
            Path(data_dir, f"{table}.parquet").read_bytes()
        )
    STREAMING_QUERIES[name](spark, str(landing), str(output))

    delete_checkpoint_commits(output)
    write_landing_batch(data_dir, landing, 1)
    result = STREAMING_QUERIES[name](spark, str(landing), str(output))

    assert_matches_sql(result, build_expected_sql(name, landing), data_dir)


def build_expected_sql(name, landing):
    sql = load_expected_sql()[name]
    if name != "stream_outlier_alerts":
        return sql
    # Outlier fences are fixed on the first run, when only the first batch had arrived.
    first_batch_path = f"'{landing}/sold_history.parquet/0.parquet'"
    ctes, _, alerts_sql = sql.rpartition("\nSELECT")
    fences_sql = f"({ctes.replace('sold_history', first_batch_path)} FROM fences)"
    return f"{ctes} SELECT {alerts_sql.replace('JOIN fences', f'JOIN {fences_sql}')}"


def test_ledger_is_empty_before_first_file_arrives(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    file_stream = stream_csv_files(spark, f"{tmp_path}/landing", "*.csv")
    ledger = (
        ingest_sale_files(StreamJob(spark, str(tmp_path)), file_stream)
        .wait()
        .read("ledger")
    )
    assert ledger.select("file_name", "record_count").isEmpty()


def test_query_failure_stops_all_job_queries(spark, data_dir, tmp_path):
    job = StreamJob(spark, str(tmp_path), interval="1 second")
    centers = stream_table(spark, data_dir, "area_centers")
    job.append("healthy", centers)
    job.append("failing", centers.selectExpr("1 / (center_id - center_id) AS broken"))
    with pytest.raises(StreamingQueryException):
        job.wait()
    assert not spark.streams.active


def test_state_store_config_does_not_leak_into_session(spark, tmp_path):
    original_conf = spark.conf.getAll
    with StreamJob(spark, str(tmp_path)).state_on_disk():
        assert "RocksDB" in spark.conf.get(
            "spark.sql.streaming.stateStore.providerClass"
        )
    assert spark.conf.getAll == original_conf


def test_state_store_uses_configured_partition_count(spark, data_dir, tmp_path):
    job = StreamJob(spark, str(tmp_path), state_partitions=3)
    counts = stream_table(spark, data_dir, "area_centers").groupBy("center_id").count()
    job.upsert("counts", counts, ["center_id"])
    job.wait()
    assert len(list(tmp_path.glob("checkpoints/counts/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
