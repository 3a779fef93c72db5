"""Jobs that build monthly extracts from stored feed pages.

An extract directory contains ``sold/`` and ``listing/``, each a ``MonthPartitionedStore``, and
``quarantine/``, which holds the pages that each job could not parse.
"""

import uuid
from datetime import date, timedelta
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession

from hearthline.audits.history import control_totals, report_by_kind
from hearthline.errors import InputError, UnreadablePagesError
from hearthline.functions.months import month_key
from hearthline.operators.selection import is_dated_between, is_of_kind
from hearthline.plans.jobs import JobResult, ResumableRun, publish_report
from hearthline.schemas import RECORD_KINDS, RecordKind
from hearthline.sources.feed import (
    select_feed_records,
    parse_feed_pages,
    unreadable_pages,
)
from hearthline.sources.month_store import MonthPartitionedStore
from hearthline.workspace import (
    run_with_metrics,
    run_concurrently,
    materialize_to_parquet,
)


def get_extract_store(
    spark: SparkSession, output_dir: str, kind: RecordKind, file_format: str = "csv"
) -> MonthPartitionedStore:
    """Return the store for one record kind in an extract directory."""
    return MonthPartitionedStore(spark, f"{output_dir}/{kind.name}", kind, file_format)


def quarantine_pages(sifted: DataFrame, folder: str, fail: bool = False) -> int:
    """Write the unreadable pages found by ``parse_feed_pages`` and return their count.

    Raises:
        UnreadablePagesError: If any page is unreadable and ``fail`` is set.
    """
    _, metrics = run_with_metrics(
        unreadable_pages(sifted), lambda df: df.write.mode("overwrite").parquet(folder)
    )
    if fail and metrics["rows"]:
        raise UnreadablePagesError(f"{metrics['rows']} unreadable pages; see {folder}")
    return metrics["rows"]


def is_in_extract_month(kind: RecordKind, month: str) -> Column:
    """Return a predicate for records that belong in the extract for ``month`` (``yyyy-MM``)."""
    try:
        start = date.fromisoformat(f"{month}-01")
    except ValueError:
        raise InputError(f"A month is written yyyy-MM, not {month!r}") from None
    end = (start + timedelta(days=31)).replace(day=1)
    return is_dated_between(kind, start, end)


def assign_extract_month(sifted: DataFrame, kind: RecordKind) -> DataFrame:
    """Select the parsed records of one kind and add the ``extract_month`` partition column."""
    records_df = select_feed_records(sifted).filter(is_of_kind(kind))
    return records_df.withColumn("extract_month", month_key(kind.date_column))


def extract_month(
    pages_df: DataFrame,
    kind: RecordKind,
    month: str,
    output_dir: str,
    fail_on_unreadable: bool = False,
    file_format: str = "csv",
) -> JobResult:
    """Overwrite a single month's partition with that month's records from the feed pages.

    Pages are validated before anything is overwritten, so with ``fail_on_unreadable`` a corrupt
    download leaves the existing partition unchanged.
    """
    store = get_extract_store(pages_df.sparkSession, output_dir, kind, file_format)
    with materialize_to_parquet(
        parse_feed_pages(pages_df, kind.fields, is_in_extract_month(kind, month)),
        "feed",
    ) as parsed:
        quarantined_count = quarantine_pages(
            parsed.frame,
            f"{output_dir}/quarantine/{kind.name}-{month}",
            fail_on_unreadable,
        )
        exported_count = store.replace_month(month, select_feed_records(parsed.frame))
    return publish_report(
        store.read_month(month),
        store.month_folder(month),
        records_exported=exported_count,
        pages_quarantined=quarantined_count,
    )


def backfill_extracts(
    pages_df: DataFrame, output_dir: str, run_id: str | None = None
) -> DataFrame:
    """Write the sale and listing extracts for every month in the feed pages.

    Month partitions are fully overwritten, so rerunning after an interruption neither loses nor
    duplicates records. Pass the interrupted run's ``run_id`` to skip the kinds it completed.

    Returns:
        The ``control_totals`` per kind and month, read from the stored extracts.
    """
    spark = pages_df.sparkSession
    run = ResumableRun(spark, output_dir, run_id or uuid.uuid4().hex)
    stores = {kind: get_extract_store(spark, output_dir, kind) for kind in RECORD_KINDS}

    def backfill_kind(sifted: DataFrame, kind: RecordKind) -> DataFrame:
        run.once(
            kind.name,
            lambda _: stores[kind].write_months(assign_extract_month(sifted, kind)),
        )
        return stores[kind].read()

    with materialize_to_parquet(
        parse_feed_pages(pages_df, wanted=reduce(or_, map(is_of_kind, RECORD_KINDS))),
        "feed",
    ) as parsed:
        _, *extract_dfs = run_concurrently(
            spark,
            lambda: run.once(
                "quarantine/backfill", partial(quarantine_pages, parsed.frame)
            ),
            *(partial(backfill_kind, parsed.frame, kind) for kind in RECORD_KINDS),
        )
    return report_by_kind(dict(zip(RECORD_KINDS, extract_dfs)), control_totals)
