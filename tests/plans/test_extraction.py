import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from hearthline.errors import IncompleteMonthError, InputError, UnreadablePagesError
from hearthline.plans.extraction import (
    backfill_extracts,
    extract_month,
    get_extract_store,
)
from hearthline.schemas import LISTING, SOLD
from hearthline.sources import filesystem
from tests.support import (
    FEED_SALE,
    body,
    get_modification_times,
    pages,
    collect_sorted_rows,
    sales,
)

MARCH_SALE = FEED_SALE | {"ListingKey": 2, "CloseDate": "2026-03-01"}
# Synthetic test data: a truncated response body.
TRUNCATED_BODY = body(FEED_SALE)[:-9]


@pytest.fixture
def stored(spark, tmp_path):
    """Return an extract store with one sale in February and one in March."""
    for month in ("2026-02", "2026-03"):
        extract_month(
            pages(spark, body(FEED_SALE, MARCH_SALE)), SOLD, month, str(tmp_path)
        )
    return get_extract_store(spark, str(tmp_path), SOLD)


def listing_keys_by_month(store):
    return collect_sorted_rows(store.read(), "extract_month", "listingkey")


def test_rerun_overwrites_only_target_partition(spark, tmp_path, stored):
    march_mtimes = get_modification_times(tmp_path / "sold/extract_month=2026-03")
    refetched_df = pages(
        spark, body(*[FEED_SALE | {"ListingKey": 7}] * 2), TRUNCATED_BODY
    )

    result = extract_month(refetched_df, SOLD, "2026-02", str(tmp_path))

    assert result.report == {"records_exported": 2, "pages_quarantined": 1}
    assert listing_keys_by_month(stored) == [
        ("2026-02", 7),
        ("2026-02", 7),
        ("2026-03", 2),
    ]
    assert (
        get_modification_times(tmp_path / "sold/extract_month=2026-03") == march_mtimes
    )
    result = spark.read.parquet(f"{tmp_path}/quarantine/sold-2026-02")
    assert collect_sorted_rows(result, "body") == [(TRUNCATED_BODY,)]
    [csv_path] = (tmp_path / "sold/extract_month=2026-02").glob("*.csv")
    assert csv_path.read_text().splitlines()[0] == ",".join(SOLD.fields)


def test_empty_rerun_clears_target_partition(spark, tmp_path, stored):
    assert extract_month(pages(spark), SOLD, "2026-02", str(tmp_path)).table.isEmpty()
    assert listing_keys_by_month(stored) == [("2026-03", 2)]


def test_failures_leave_existing_partition_unchanged(spark, tmp_path, stored):
    with pytest.raises(UnreadablePagesError, match="1 unreadable"):
        extract_month(
            pages(spark, TRUNCATED_BODY),
            SOLD,
            "2026-02",
            str(tmp_path),
            fail_on_unreadable=True,
        )
    with pytest.raises(InputError, match="yyyy-MM"):
        extract_month(pages(spark), SOLD, "2026-2", str(tmp_path))
    with pytest.raises(PySparkException):
        failing_df = (
            sales(spark, {})
            .repartition(2)
            .withColumn("city", expr("string(1 / (listingkey - 1))"))
        )
        stored.replace_month("2026-02", failing_df)
    assert listing_keys_by_month(stored) == [("2026-02", 1), ("2026-03", 2)]


def test_interrupted_backfill_is_detected_on_read_and_resumes(
    spark, tmp_path, monkeypatch
):
    pages_df = pages(
        spark,
        body(FEED_SALE, FEED_SALE, MARCH_SALE, {"MlsStatus": "Closed"}),
        TRUNCATED_BODY,
    )
    original_mark = filesystem.mark

    def interrupt_on_listing_marker(session, folder, *args):
        if "/listing/" in folder:
            raise InterruptedError
        original_mark(session, folder, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "mark", interrupt_on_listing_marker)
        backfill_extracts(pages_df, str(tmp_path), run_id="nightly")
    with pytest.raises(IncompleteMonthError, match="2026-01"):
        get_extract_store(spark, str(tmp_path), LISTING).read()
    sold_mtimes = get_modification_times(tmp_path / "sold")

    assert collect_sorted_rows(
        backfill_extracts(pages_df, str(tmp_path), run_id="nightly")
    ) == [
        ("listing", "2026-01", 3, 2, None),
        ("sold", "2026-02", 2, 1, 1_500_000),
        ("sold", "2026-03", 1, 1, 750_000),
    ]
    assert get_modification_times(tmp_path / "sold") == sold_mtimes


def test_backfill_of_empty_feed_returns_no_rows(spark, tmp_path):
    assert backfill_extracts(pages(spark), str(tmp_path)).isEmpty()
