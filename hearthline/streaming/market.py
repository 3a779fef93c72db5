"""Market aggregates that are updated incrementally as sales arrive.

Sales can arrive months late and must count in their closing month, so these jobs set no watermark.
"""

from pyspark.sql import DataFrame

from hearthline.operators.features import engineer
from hearthline.operators.market import COUNTY_MONTH_KEYS, compute_county_month_means
from hearthline.operators.quality import clean_residential_sales
from hearthline.operators.selection import filter_not_null
from hearthline.operators.spatial import (
    PANEL_KEYS,
    assign_neighborhoods,
    build_neighborhood_price_panel,
    add_price_momentum,
)
from hearthline.sources.keyed_table import KeyedTable
from hearthline.streaming.copies import deduplicate_stream
from hearthline.streaming.sinks import StreamJob
from hearthline.workspace import checkpoint

# Rows that match on these columns are duplicates of the same sale.
SALE_DEDUP_KEYS = [
    "listingkey",
    "countyorparish",
    "closedate",
    "closeprice",
    "livingarea",
]


def track_county_months(job: StreamJob, sales: DataFrame) -> StreamJob:
    """Upsert counts and mean prices of deduplicated sales into ``county_months``."""
    valid_df = filter_not_null(
        engineer(clean_residential_sales(sales)), *COUNTY_MONTH_KEYS
    )
    deduped_df = deduplicate_stream(
        valid_df.select(*SALE_DEDUP_KEYS, "yrmo", "price_per_sqft")
    )
    with job.state_on_disk():
        job.upsert(
            "county_months", compute_county_month_means(deduped_df), COUNTY_MONTH_KEYS
        )
    return job


def track_momentum(job: StreamJob, sales: DataFrame, centers: DataFrame) -> StreamJob:
    """Upsert each neighborhood's monthly price level and its lagged value into ``panel``."""
    levels_df = build_neighborhood_price_panel(
        assign_neighborhoods(engineer(clean_residential_sales(sales)), centers)
    )
    panel_schema = levels_df.selectExpr(
        "*", "double(NULL) AS price_momentum_lag1"
    ).schema
    job.upsert("panel", levels_df, PANEL_KEYS, _recompute_lags, panel_schema)
    return job


def _recompute_lags(changed: DataFrame, panel: KeyedTable, _: int) -> DataFrame:
    """Return the changed months and any existing months whose lagged value changes as a result."""
    if not panel.exists():
        return add_price_momentum(changed)
    changed = checkpoint(changed).frame
    unchanged_df = (
        panel.read()
        .join(changed, "micro_neighborhood_id", "left_semi")
        .join(changed, list(PANEL_KEYS), "left_anti")
        .selectExpr(*changed.columns, "struct(price_momentum_lag1) AS stored")
    )
    recomputed_df = add_price_momentum(
        changed.unionByName(unchanged_df, allowMissingColumns=True)
    )
    return recomputed_df.filter(
        "stored IS DISTINCT FROM struct(price_momentum_lag1)"
    ).drop("stored")
