from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from hearthline.errors import InputError, MissingInputError
from hearthline.sources import filesystem
from hearthline.sources.keyed_table import KeyedTable
from hearthline.sources.literals import create_literal_df
from tests.support import collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "a.table"), ("key",), max_change_sets=3)


def upsert(table, delivery, **values):
    return table.upsert(
        create_literal_df(table.spark, values.items(), "key string, value int"),
        delivery,
    )


def test_latest_upsert_wins_before_and_after_compaction(table):
    expected = {}
    for i, updates in enumerate(
        [{"a": 9, "b": 9}, {"a": 5}, {"a": None, "c": 1}, {"b": 2}, {}]
    ):
        upsert(table, f"delivery-{i}", **updates)
        expected |= updates
        assert dict(collect_sorted_rows(table.read())) == expected
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_upsert_is_idempotent_per_delivery(table):
    assert upsert(table, "first", a=1)
    assert upsert(table, "second", a=2)
    assert not upsert(table, "first", a=1)
    assert collect_sorted_rows(table.read()) == [("a", 2)]
    assert table.deliveries() == ["first", "second"]


def test_failed_upsert_leaves_table_readable_and_can_be_retried(spark, table):
    upsert(table, "first", a=1)
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(1).selectExpr("'a' AS key", "int(1 / id) AS value"), "second"
        )
    snapshot_df = table.read()

    assert upsert(table, "second", a=2)
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_upsert_does_not_scan_version_history(table, monkeypatch):
    upsert(table, "first", a=1)
    versions_dir = Path(table.folder, "_versions")
    for version in range(2, 3001):
        (versions_dir / f"{version:08d}").write_text(
            (versions_dir / "00000001").read_text()
        )
    monkeypatch.setattr(filesystem, "locate", Mock(wraps=filesystem.locate))

    upsert(table, "second", a=2)

    assert filesystem.locate.call_count < 70
    assert table.current_folders() == ["00000001.full.first", "00003001.changes.second"]


def test_raises_on_missing_table_or_invalid_delivery_id(table):
    with pytest.raises(MissingInputError):
        table.read()
    with pytest.raises(InputError, match="delivery"):
        upsert(table, "../elsewhere", a=1)
