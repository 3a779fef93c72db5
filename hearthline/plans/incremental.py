"""Tables that are updated incrementally with each batch instead of being fully recomputed."""

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, to_date, when

from hearthline.operators.features import engineer
from hearthline.operators.market import COUNTY_MONTH_KEYS
from hearthline.operators.quality import clean_residential_sales
from hearthline.operators.selection import has_status, filter_not_null
from hearthline.operators.versions import get_latest_per_key
from hearthline.plans.extraction import quarantine_pages
from hearthline.schemas import SOLD
from hearthline.sources.feed import select_feed_records, parse_feed_pages
from hearthline.sources.keyed_table import KeyedTable
from hearthline.workspace import materialize_to_parquet

_RECENCY_ORDER = ["seen_at", "closedate", "closeprice"]

# Store sums and counts because they are additive, unlike means.
_MONTHLY_AGGREGATES = {
    "sale_count": "count(*)",
    "price_sum": "sum(closeprice)",
    "price_count": "count(closeprice)",
    "unit_price_sum": "sum(price_per_sqft)",
    "unit_price_count": "count(price_per_sqft)",
    # Checksum for change detection. It is exact, unlike the floating-point price sums.
    "digest": "sum(CAST(xxhash64(closeprice, price_per_sqft) AS decimal(28, 0)))",
}
_PARTIAL_AGGREGATE_KEYS = (*COUNTY_MONTH_KEYS, "extracted_on")


@dataclass(frozen=True)
class CurrentSales:
    """Table of the latest version of each listing, with all sale fields and ``seen_at``.

    Ties on ``seen_at`` are broken by the later close date, then the higher price. Records with a
    null listing key cannot be merged and are written to ``<folder>/keyless``; unreadable pages go
    to ``<folder>/quarantine``. A batch whose ID has already been merged is skipped. The ID defaults
    to a content fingerprint, so only batches with identical rows are skipped.
    """

    spark: SparkSession
    folder: str

    @property
    def table(self) -> KeyedTable:
        """The underlying table, keyed by ``listingkey``."""
        return KeyedTable(self.spark, f"{self.folder}/current", ("listingkey",))

    def merge_history(self, history_df: DataFrame, batch_id: str | None = None) -> None:
        """Upsert the combined extracts, using ``extracted_at`` as ``seen_at``."""
        versions_df = history_df.selectExpr(*SOLD.fields, "extracted_at AS seen_at")
        batch_id = batch_id or _compute_batch_fingerprint(
            "history", versions_df.select("listingkey", *_RECENCY_ORDER)
        )
        if not self.table.has_delivery(batch_id):
            self._merge(versions_df, batch_id)

    def merge_pages(self, pages_df: DataFrame, batch_id: str | None = None) -> None:
        """Upsert the closed records from feed pages, using ``fetched_at`` as ``seen_at``."""
        batch_id = batch_id or _compute_batch_fingerprint(
            "pages", pages_df.select("page_id", "fetched_at")
        )
        if self.table.has_delivery(batch_id):
            return
        closings_df = parse_feed_pages(
            pages_df, wanted=has_status(SOLD.status), keep=["fetched_at"]
        )
        with materialize_to_parquet(closings_df, "feed") as parsed:
            quarantine_pages(
                parsed.frame, f"{self.folder}/quarantine/delivery={batch_id}"
            )
            records_df = select_feed_records(parsed.frame)
            self._merge(
                records_df.selectExpr(*SOLD.fields, "fetched_at AS seen_at"), batch_id
            )

    def _merge(self, versions_df: DataFrame, batch_id: str) -> None:
        changes_df = get_latest_per_key(
            filter_not_null(versions_df, "listingkey"), ["listingkey"], _RECENCY_ORDER
        )
        if self.table.exists():
            recency_sql = f"struct({', '.join(_RECENCY_ORDER)})"
            existing_df = self.table.read().selectExpr(
                "listingkey", f"{recency_sql} AS stored"
            )
            changes_df = changes_df.join(existing_df, "listingkey", "left")
            changes_df = changes_df.filter(
                f"stored IS NULL OR {recency_sql} > stored"
            ).drop("stored")
        null_key_df = versions_df.filter("listingkey IS NULL")
        null_key_df.write.mode("overwrite").parquet(
            f"{self.folder}/keyless/delivery={batch_id}"
        )
        self.table.upsert(changes_df, batch_id)


def _compute_batch_fingerprint(source: str, df: DataFrame) -> str:
    # Sum the row hashes instead of XORing them so that duplicate rows do not cancel out.
    digest_sql = "md5(string(sum(CAST(xxhash64(*) AS decimal(28, 0)))))"
    return df.selectExpr(f"concat_ws('-', '{source}', count(*), {digest_sql})").first()[
        0
    ]


def classify_merge_outcomes(history_df: DataFrame, merged_df: DataFrame) -> DataFrame:
    """Label each closing as ``inserted``, ``updated`` or ``unchanged`` relative to the history."""
    versions_df = history_df.selectExpr(
        "listingkey", "extracted_at AS seen_at", "closedate", "closeprice"
    )
    baseline_df = get_latest_per_key(
        filter_not_null(versions_df, "listingkey"), ["listingkey"], _RECENCY_ORDER
    )
    closing_sql = "struct(closedate, closeprice)"
    outcome_sql = f"""CASE WHEN earlier IS NULL THEN 'inserted'
                       WHEN earlier = {closing_sql} THEN 'unchanged' ELSE 'updated' END"""
    prior_closings_df = baseline_df.selectExpr(
        "listingkey", f"{closing_sql} AS earlier"
    )
    return merged_df.join(prior_closings_df, "listingkey", "left").selectExpr(
        "listingkey", "closedate", "closeprice", f"{outcome_sql} AS outcome"
    )


@dataclass(frozen=True)
class CountyMonthSummary:
    """Incrementally maintained sale counts and mean prices per county and month.

    Partial aggregates are stored per county, month and extraction date. A refresh replaces whole
    extraction dates, so repeated or overlapping refreshes never double-count.
    """

    spark: SparkSession
    folder: str

    @property
    def table(self) -> KeyedTable:
        """The table of partial aggregates."""
        return KeyedTable(self.spark, f"{self.folder}/totals", _PARTIAL_AGGREGATE_KEYS)

    @property
    def coverage(self) -> KeyedTable:
        """The table tracking how many history rows have been processed per extraction date."""
        return KeyedTable(self.spark, f"{self.folder}/coverage", ("extracted_on",))

    def refresh(self, history_df: DataFrame, since: str) -> bool:
        """Aggregate sales extracted on or after ``since`` (UTC); return whether anything changed.

        Late-arriving sales are included regardless of their month. For earlier extraction dates,
        only the extraction timestamp is read, and a date is recomputed only if its row count
        differs from ``coverage``. This handles the initial load and backfills any gap since the
        last refresh.
        """
        start_date = date.fromisoformat(since)
        dated_df = history_df.withColumn("extracted_on", to_date("extracted_at"))
        daily_counts_df = dated_df.groupBy("extracted_on").agg(
            count("*").alias("row_count")
        )
        with materialize_to_parquet(
            _compute_upsert_rows(daily_counts_df, self.coverage, "row_count"), "days"
        ) as coverage_changes:
            # Safe to collect: at most one row per calendar day.
            stale_dates = [row.extracted_on for row in coverage_changes.frame.collect()]
            backfill_dates = [day for day in stale_dates if day < start_date]
            predicates = (
                [col("extracted_on").isin(backfill_dates)] if backfill_dates else []
            )
            predicates.append(col("extracted_on") >= start_date)
            changed_flags = [
                self._replace_days(dated_df, predicate) for predicate in predicates
            ]
            if stale_dates:
                self.coverage.upsert(coverage_changes.frame, uuid.uuid4().hex)
        return any(changed_flags)

    def read(self, since: str) -> DataFrame:
        """Read the summary. ``added_count`` counts the sales extracted on or after ``since``."""
        is_added = col("extracted_on") >= date.fromisoformat(since)
        return (
            self.table.read()
            .filter("sale_count > 0")
            .groupBy(*COUNTY_MONTH_KEYS)
            .agg(
                expr("sum(sale_count) AS sale_count"),
                F.sum(when(is_added, col("sale_count")).otherwise(0)).alias(
                    "added_count"
                ),
                expr("try_divide(sum(price_sum), sum(price_count)) AS mean_closeprice"),
                expr(
                    "try_divide(sum(unit_price_sum), sum(unit_price_count)) AS mean_price_per_sqft"
                ),
            )
        )

    def _replace_days(self, dated_df: DataFrame, predicate: Column) -> bool:
        totals_df = (
            filter_not_null(
                engineer(clean_residential_sales(dated_df.filter(predicate))),
                *COUNTY_MONTH_KEYS,
            )
            .groupBy(*_PARTIAL_AGGREGATE_KEYS)
            .agg(
                *(
                    expr(f"{agg_sql} AS {name}")
                    for name, agg_sql in _MONTHLY_AGGREGATES.items()
                )
            )
        )
        with materialize_to_parquet(
            _compute_upsert_rows(totals_df, self.table, "digest", predicate), "totals"
        ) as changes:
            if changes.rows or not self.table.exists():
                self.table.upsert(changes.frame, uuid.uuid4().hex)
            return changes.rows > 0


def _compute_upsert_rows(
    source_df: DataFrame,
    table: KeyedTable,
    compare_column: str,
    predicate: Column | None = None,
) -> DataFrame:
    """Return the upserts that sync the table rows matching ``predicate`` with ``source_df``.

    Changes are detected on ``compare_column``. Keys missing from the source get null values.
    """
    if not table.exists():
        return source_df
    existing_df = table.read() if predicate is None else table.read().filter(predicate)
    joined_df = source_df.join(
        existing_df.selectExpr(*table.keys, f"{compare_column} AS stored"),
        [*table.keys],
        "full",
    )
    return joined_df.filter(f"{compare_column} IS DISTINCT FROM stored").drop("stored")
