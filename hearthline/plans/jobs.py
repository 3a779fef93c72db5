"""Shared batch job utilities: results, reports and resumable runs."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hearthline.sources import filesystem

REPORT_FILE = "_REPORT.json"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's output table and its reported metrics."""

    table: DataFrame
    report: dict[str, Any]


def publish_report(output_df: DataFrame, folder: str, **report: Any) -> JobResult:
    """Log a job's report and write it as JSON to the output folder."""
    report_json = json.dumps(report, indent=2, default=str)
    filesystem.write_text(
        output_df.sparkSession, f"{folder}/{REPORT_FILE}", report_json
    )
    logger.info("%s: %s", folder, report)
    return JobResult(output_df, report)


def collect_report_rows(summary_df: DataFrame) -> list[dict[str, Any]]:
    """Collect a small, fixed-size summary as dicts that ``publish_report`` can serialize."""
    return [row.asDict() for row in summary_df.collect()]


@dataclass(frozen=True)
class ResumableRun:
    """Writes a run ID marker to each completed output folder so that a restart can skip it."""

    spark: SparkSession
    output_dir: str
    run_id: str

    def once(self, name: str, write_fn: Callable[[str], Any]) -> str:
        """Call ``write_fn`` on subfolder ``name`` unless this run completed it; return its path."""
        folder = f"{self.output_dir}/{name}"
        marker = f"_FINISHED_{self.run_id}"
        if filesystem.exists(self.spark, f"{folder}/{marker}"):
            logger.info("%s: already finished", folder)
        else:
            write_fn(folder)
            filesystem.mark(self.spark, folder, marker)
        return folder
