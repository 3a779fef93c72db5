"""Track listings across streams of snapshots and closings that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, expr

from hearthline.operators.selection import filter_by_property_type, filter_not_null
from hearthline.streaming.copies import deduplicate_stream
from hearthline.streaming.sinks import StreamJob


def track_latest_listings(job: StreamJob, snapshots: DataFrame) -> StreamJob:
    """Upsert each listing's latest snapshot and first and last seen dates into ``listings``."""
    latest_df = (
        filter_not_null(snapshots, "listingkey")
        .groupBy("listingkey")
        .agg(
            expr(
                "max(struct(extracted_at, mlsstatus, listprice, closeprice)) AS latest"
            ),
            expr("date(min(extracted_at)) AS first_seen"),
        )
        .selectExpr(
            "listingkey",
            "latest.mlsstatus",
            "latest.listprice",
            "latest.closeprice",
            "first_seen",
            "date(latest.extracted_at) AS last_seen",
        )
    )
    with job.state_on_disk():
        job.upsert("listings", latest_df, ["listingkey"])
    return job


def match_closings(
    job: StreamJob, snapshots: DataFrame, sales: DataFrame, max_days: int = 365
) -> StreamJob:
    """Join residential listings to closings within ``max_days`` and append them to ``matches``.

    Both sides are first deduplicated by key and date, so each match is emitted once and the join
    fan-out for a key is bounded by its number of distinct dates.
    """

    def select_distinct_dates(history_df: DataFrame, date_column: str) -> DataFrame:
        valid_df = filter_not_null(
            filter_by_property_type(history_df), "listingkey", date_column
        )
        return deduplicate_stream(valid_df.select("listingkey", date_column))

    matches_df = (
        select_distinct_dates(snapshots, "listingcontractdate")
        .join(select_distinct_dates(sales, "closedate"), "listingkey")
        .withColumn("days_to_close", datediff("closedate", "listingcontractdate"))
        .filter(f"days_to_close >= 0 AND days_to_close <= {max_days}")
    )
    with job.state_on_disk():
        job.append("matches", matches_df)
    return job
