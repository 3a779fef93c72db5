"""Streaming data quality validation and monitoring for sales."""

import json
import logging
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthline.operators.outliers import Fences, iqr_fences, build_outlier_alerts
from hearthline.operators.quality import (
    has_any_flag,
    clean_residential_sales,
    drop_quality_flags,
    add_quality_flags,
    flag_count_aggs,
)
from hearthline.operators.rates import enrich_with_rates
from hearthline.operators.selection import filter_by_property_type
from hearthline.schemas import SOLD
from hearthline.sources import filesystem
from hearthline.streaming.sinks import StreamJob


def route_sales(job: StreamJob, sales: DataFrame, rates: DataFrame) -> StreamJob:
    """Append enriched residential sales to ``clean``, or with their flags to ``quarantine``."""
    flagged_df = add_quality_flags(enrich_with_rates(sales, rates, SOLD))
    job.append("clean", drop_quality_flags(flagged_df.filter(~has_any_flag())))
    job.append("quarantine", flagged_df.filter(has_any_flag()))
    return job


def count_daily_flags(job: StreamJob, sales: DataFrame) -> StreamJob:
    """Upsert residential sale counts per quality flag and extraction day into ``daily_flags``.

    The state is one row per day, so no watermark is needed and late rows are always counted.
    """
    daily_counts_df = (
        add_quality_flags(filter_by_property_type(sales))
        .groupBy(expr("date(extracted_at) AS extract_day"))
        .agg(expr("count(*) AS row_count"), *flag_count_aggs().values())
    )
    job.upsert("daily_flags", daily_counts_df, ["extract_day"])
    return job


def emit_outlier_alerts(
    job: StreamJob, sales: DataFrame, baseline_sales: DataFrame
) -> StreamJob:
    """Append a row to ``alerts`` for each value of a clean sale that is outside fixed IQR fences.

    The fences are fitted on the clean rows of ``baseline_sales`` when the job first starts, and
    persisted so that restarts use the same thresholds. The baseline row count is persisted too,
    and a restart logs a warning if it has changed.
    """
    fences_dir = f"{job.output_dir}/fences"
    baseline_rows = baseline_sales.count()
    if not filesystem.exists(job.spark, f"{fences_dir}/{filesystem.COMPLETION_MARKER}"):
        fitted_fences = {
            name: asdict(fence)
            for name, fence in iqr_fences(
                clean_residential_sales(baseline_sales)
            ).items()
        }
        content = json.dumps(
            {"baseline_rows": baseline_rows, "fences": fitted_fences}, indent=2
        )
        filesystem.write_text(job.spark, f"{fences_dir}/fences.json", content)
        filesystem.mark(job.spark, fences_dir)
    saved_baseline = json.loads(
        filesystem.read_text(job.spark, f"{fences_dir}/fences.json")
    )
    if saved_baseline["baseline_rows"] != baseline_rows:
        logging.getLogger(__name__).warning(
            "The fences in %s rest on %d earlier rows, of which there are now %d",
            fences_dir,
            saved_baseline["baseline_rows"],
            baseline_rows,
        )
    fences = {
        name: Fences(**values) for name, values in saved_baseline["fences"].items()
    }
    job.append(
        "alerts",
        build_outlier_alerts(
            clean_residential_sales(sales), fences, keep=["listingkey", "closedate"]
        ),
    )
    return job
