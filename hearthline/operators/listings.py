"""Listing lifecycles and status history, reconstructed from extracted snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    least,
    lit,
    product,
    unix_date,
)

from hearthline.functions.months import month_end_date, month_key, month_number
from hearthline.operators.joins import join_lookup
from hearthline.operators.quantiles import summarize_with_medians
from hearthline.operators.selection import filter_not_null
from hearthline.operators.versions import get_latest_per_key
from hearthline.workspace import checkpoint, materialize_to_parquet

ACTIVE_STATUS = "Active"

# The date a listing went under contract, or else became inactive, or else was last observed.
END_DATE_SQL = "coalesce(contracted_on, inactive_since, last_seen_on)"


def build_listing_lifecycles(snapshots: DataFrame) -> DataFrame:
    """Return one row per listing with the earliest date any snapshot reports for each milestone.

    The columns are ``countyorparish``, ``listed_on``, ``contracted_on``, ``inactive_since`` and
    ``last_seen_on``.
    """
    inactive_date = (
        f"IF(mlsstatus != '{ACTIVE_STATUS}', contractstatuschangedate, NULL)"
    )
    return (
        filter_not_null(snapshots, "listingkey")
        .groupBy("listingkey")
        .agg(
            expr("min(countyorparish) AS countyorparish"),
            expr("min(listingcontractdate) AS listed_on"),
            expr("min(purchasecontractdate) AS contracted_on"),
            expr(f"min({inactive_date}) AS inactive_since"),
            expr("date(max(extracted_at)) AS last_seen_on"),
        )
    )


def compute_cohort_conversion(snapshots: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute closings (total and within 90 days) and median days to close per monthly cohort."""
    lifecycles = filter_not_null(build_listing_lifecycles(snapshots), "listed_on")
    closings = filter_not_null(
        sales.select("listingkey", "closedate"), "listingkey", "closedate"
    )
    first_close_date = "min(IF(closedate >= listed_on, closedate, NULL))"
    durations = (
        lifecycles.join(closings.distinct(), "listingkey", "left")
        .groupBy("listingkey", "listed_on")
        .agg(expr(f"datediff({first_close_date}, listed_on) AS days_to_close"))
        .select(month_key("listed_on").alias("year_month"), "days_to_close")
    )
    return summarize_with_medians(
        materialize_to_parquet(durations, "days-to-close").frame,
        by=["year_month"],
        aggregates=[
            expr("count(*) AS listing_count"),
            expr("count(days_to_close) AS closed_count"),
            expr("count_if(days_to_close <= 90) AS closed_in_90_days"),
            expr("count(days_to_close) / count(*) AS closed_share"),
        ],
        median_of=["days_to_close"],
    )


def compute_month_end_inventory(
    snapshots: DataFrame, observed: DataFrame | None = None
) -> DataFrame:
    """Compute the number of active listings and their mean age in days, per county and month end.

    A listing leaves the market when an offer is accepted or, failing that, when it becomes
    inactive. Each listing contributes a +1 and a -1 event, and running sums of these give every
    month's inventory, so the cost does not depend on how long listings stay active.

    Args:
        snapshots: The snapshots of the listings to count.
        observed: The rows whose latest ``extracted_at`` sets the report cutoff. Defaults to
            ``snapshots``.
    """
    # The cutoff is the first month that had not ended as of the last extraction date.
    day_after_extraction = expr("date(max(extracted_at)) + 1")
    cutoff_month = (
        (snapshots if observed is None else observed)
        .agg(month_number(day_after_extraction))
        .first()[0]
    )
    off_market_date = coalesce("contracted_on", "inactive_since")
    active_intervals = (
        filter_not_null(
            build_listing_lifecycles(snapshots), "countyorparish", "listed_on"
        )
        .select(
            "countyorparish",
            unix_date("listed_on").alias("start_day"),
            month_number("listed_on").alias("arrival"),
            least(month_number(off_market_date), lit(cutoff_month)).alias("departure"),
        )
        .filter("arrival < departure")
    )
    monthly_deltas = (
        active_intervals.selectExpr(
            "countyorparish",
            "start_day",
            "stack(2, arrival, 1, departure, -1) AS (month, sign)",
        )
        .groupBy("countyorparish", "month")
        .agg(expr("sum(sign) AS listings"), expr("sum(sign * start_day) AS start_days"))
    )
    county_window = "OVER (PARTITION BY countyorparish ORDER BY month)"
    running_totals = monthly_deltas.selectExpr(
        "countyorparish",
        "month",
        f"lead(month) {county_window} AS next_change",
        f"sum(listings) {county_window} AS active_listings",
        f"sum(start_days) {county_window} AS start_days",
    )
    return (
        running_totals.filter("active_listings > 0")
        .withColumn("month", expr("explode(sequence(month, next_change - 1))"))
        .withColumn("month_end", month_end_date(col("month")))
        .selectExpr(
            "countyorparish",
            "month_end",
            "active_listings",
            "(unix_date(month_end) * active_listings - start_days) / active_listings"
            " AS mean_age_days",
        )
    )


def compute_time_to_contract_curve(snapshots: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of days to contract for each listing year.

    A listing that was withdrawn, or is still on the market, is right-censored on the date it
    became inactive or was last observed.
    """
    event_counts = (
        build_listing_lifecycles(snapshots)
        .selectExpr(
            "year(listed_on) AS listing_year",
            f"datediff({END_DATE_SQL}, listed_on) AS duration_days",
            "contracted_on",
        )
        .filter("duration_days >= 0")
        .groupBy("listing_year", "duration_days")
        .agg(expr("count(*) AS ended"), expr("count(contracted_on) AS contract_count"))
    )
    year_window = Window.partitionBy("listing_year")
    survival_factor = expr("1 - contract_count / at_risk")
    return (
        event_counts.withColumn(
            "at_risk", F.sum("ended").over(year_window.orderBy(desc("duration_days")))
        )
        .filter("contract_count > 0")
        .withColumn(
            "waiting_share",
            product(survival_factor).over(year_window.orderBy("duration_days")),
        )
        .select(
            "listing_year",
            "duration_days",
            "at_risk",
            "contract_count",
            "waiting_share",
        )
    )


def build_status_periods(snapshots: DataFrame) -> DataFrame:
    """Build each listing's numbered periods of unchanged status and list price (SCD Type 2).

    A window partitioned only by listing would send all its snapshots to one task. So runs are
    found within each week first, and only a week's first and last runs, which may span a week
    boundary, go through the per-listing window that merges and numbers them.
    """
    is_inner = "run_no > 1 AND NOT is_last"
    runs = checkpoint(
        build_weekly_status_runs(snapshots), inner=expr(f"count_if({is_inner})")
    )
    boundary_runs = _add_period_numbers(runs.frame.filter(f"NOT ({is_inner})"))
    period_key = ["listingkey", "period_no", "state.mlsstatus", "state.listprice"]
    periods = boundary_runs.groupBy(*period_key).agg(
        expr("min(day) AS valid_from"),
        expr("IF(count(next_day) = count(*), max(next_day), NULL) AS valid_to"),
        expr("sum(snapshots) AS snapshot_count"),
    )
    if not runs.metrics["inner"]:
        return periods

    # A run between the first and last of its week is a complete period; it only needs a number.
    week_key = ["listingkey", "week"]
    offsets = boundary_runs.filter("run_no > 2").selectExpr(
        *week_key, "period_no - run_no AS periods_before"
    )
    inner_periods = join_lookup(
        runs.frame.filter(is_inner), offsets, week_key
    ).selectExpr(
        "listingkey",
        "int(periods_before + run_no) AS period_no",
        "state.*",
        "day AS valid_from",
        "next_day AS valid_to",
        "snapshots AS snapshot_count",
    )
    return periods.unionByName(inner_periods)


def _add_period_numbers(boundary_runs: DataFrame) -> DataFrame:
    """Add each run's ``period_no``, and fill in ``next_day`` for each week's last run."""
    listing_window = "OVER (PARTITION BY listingkey ORDER BY week, run_no)"
    # A week's first run may continue the previous period; every other run starts a new one.
    period_increment = f"IF(run_no = 1, int(state IS DISTINCT FROM lag(state) {listing_window}), run_no - 1)"
    window_columns = {
        "advance": expr(period_increment),
        "next_day": expr(f"IF(is_last, lead(day) {listing_window}, next_day)"),
    }
    return boundary_runs.withColumns(window_columns).selectExpr(
        "*", f"int(sum(advance) {listing_window}) AS period_no"
    )


def build_weekly_status_runs(snapshots: DataFrame) -> DataFrame:
    """Group consecutive snapshots with the same ``state`` into runs, numbered per listing and week.

    ``day`` is the run's start date, and ``next_day`` is that of the next run in the same week.
    """
    snapshot_key = ["listingkey", "extracted_at"]
    state_cols = ["mlsstatus", "listprice"]
    week_window = "OVER (PARTITION BY listingkey, week ORDER BY extracted_at)"
    next_day = "lead(day) OVER (PARTITION BY listingkey, week ORDER BY run_no)"
    return (
        get_latest_per_key(
            filter_not_null(snapshots, "listingkey").select(*snapshot_key, *state_cols),
            snapshot_key,
            state_cols,
        )
        .selectExpr(
            *snapshot_key,
            "unix_date(date(extracted_at)) DIV 7 AS week",
            "struct(mlsstatus, listprice) AS state",
        )
        .selectExpr(
            "*", f"int(state IS DISTINCT FROM lag(state) {week_window}) AS starts_run"
        )
        .selectExpr("*", f"sum(starts_run) {week_window} AS run_no")
        .groupBy("listingkey", "week", "run_no", "state")
        .agg(expr("count(*) AS snapshots"), expr("date(min(extracted_at)) AS day"))
        .selectExpr("*", f"{next_day} AS next_day")
        .selectExpr("*", "next_day IS NULL AS is_last")
    )
