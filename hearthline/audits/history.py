"""Data quality checks for unioned monthly extracts with ``extract_month`` and ``extracted_at``."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, theta_sketch_agg, theta_sketch_estimate

from hearthline.functions.months import month_key, month_number
from hearthline.functions.parsing import is_missing
from hearthline.operators.coercion import union_history
from hearthline.operators.joins import join_lookup
from hearthline.operators.selection import RESIDENTIAL, filter_not_null
from hearthline.schemas import RecordKind
from hearthline.workspace import checkpoint

Report = Callable[[DataFrame, RecordKind], DataFrame]


def report_by_kind(
    histories: Mapping[RecordKind, DataFrame], report_fn: Report
) -> DataFrame:
    """Run a report on each history table and union the results, adding a ``kind`` column."""
    return union_history(
        report_fn(history, kind).selectExpr(f"'{kind.name}' AS kind", "*")
        for kind, history in histories.items()
    )


def record_counts(history: DataFrame) -> DataFrame:
    """Return a single row with the total and residential record counts."""
    return history.selectExpr(
        "count(*) AS row_count",
        f"count_if(propertytype = '{RESIDENTIAL}') AS residential_count",
    )


def control_totals(history: DataFrame, kind: RecordKind) -> DataFrame:
    """Return monthly record counts, distinct listing counts and price sums to reconcile loads."""
    return history.groupBy("extract_month").agg(
        F.expr("count(*) AS record_count"),
        F.expr("count(DISTINCT listingkey) AS distinct_keys"),
        F.expr(f"sum({kind.price_column}) AS price_sum"),
    )


def misfiled_months(history: DataFrame, kind: RecordKind) -> DataFrame:
    """Return undated and out-of-month record counts and the maximum extraction lag per month."""
    date_col = kind.date_column
    lag_months = month_number(F.expr("date(extracted_at)")) - month_number(date_col)
    return history.groupBy("extract_month").agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"count_if({date_col} IS NULL) AS undated_count"),
        count_if(month_key(date_col) != col("extract_month")).alias("misfiled_count"),
        F.max(lag_months).alias("max_delay_months"),
    )


def missing_values(history: DataFrame, kind: RecordKind) -> DataFrame:
    """Return each field's null count, missing-token count and combined missing rate."""

    def profile_fields(
        names: list[str], token_count_sql: Callable[[str], str]
    ) -> DataFrame:
        counts_sql = ", ".join(
            f"struct('{name}' AS field_name, count({name}) AS filled,"
            f" {token_count_sql(name)} AS token_count)"
            for name in names
        )
        totals_df = history.selectExpr(
            "count(*) AS row_count", f"array({counts_sql}) AS fields"
        )
        return totals_df.selectExpr("row_count", "inline(fields)")

    # Two scans over disjoint columns read no more data than one, and each stays narrow enough for
    # whole-stage code generation.
    string_fields = [
        name for name, data_type in kind.fields.items() if data_type == "string"
    ]
    non_string_fields = [name for name in kind.fields if name not in string_fields]
    return (
        profile_fields(string_fields, lambda name: f"count_if({is_missing(name)})")
        .unionByName(profile_fields(non_string_fields, lambda _: "0L"))
        .selectExpr(
            "field_name",
            "row_count",
            "row_count - filled AS null_count",
            "token_count",
            "try_divide(row_count - filled + token_count, row_count) AS missing_share",
        )
    )


def find_duplicate_keys(history: DataFrame, kind: RecordKind) -> DataFrame:
    """Return duplicate listing keys with their distinct version counts and changed fields.

    Duplicates are detected by scanning two columns, so only their rows are compared in full.
    """
    keyed_df = filter_not_null(history, "listingkey")
    duplicates_df = (
        keyed_df.groupBy("listingkey")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT extract_month) AS month_count"),
        )
        .filter("row_count > 1")
    )
    fields = sorted(kind.fields)
    # Adding zero normalizes -0.0 to 0.0, so equal values cast to the same string.
    value_exprs = (
        f"{name} + 0" if kind.fields[name] == "double" else name for name in fields
    )
    string_exprs = (f"string({expr})" for expr in value_exprs)
    versions_df = checkpoint(
        join_lookup(keyed_df, duplicates_df, ["listingkey"], "inner")
        .selectExpr(
            *duplicates_df.columns,
            f"to_json(array({', '.join(string_exprs)})) AS version",
        )
        .distinct()
    ).frame

    # A field varies across a listing's versions if and only if one differs from the first version.
    first_versions_df = versions_df.groupBy("listingkey").agg(
        F.expr("count(*) AS version_count"), F.expr("min(version) AS first_version")
    )
    diff_flags = """zip_with(
        from_json(version, 'array<string>'),
        from_json(first_version, 'array<string>'),
        (text, first_text) -> text IS DISTINCT FROM first_text
    )"""
    group_cols = ["listingkey", "row_count", "version_count", "month_count"]
    changed_fields = (
        f"filter(array{tuple(fields)}, (name, position) -> differs[position])"
    )
    return (
        join_lookup(versions_df, first_versions_df, ["listingkey"], "inner")
        .selectExpr(
            *group_cols, f"IF(version = first_version, NULL, {diff_flags}) AS differs"
        )
        .selectExpr(*group_cols, f"explode_outer({changed_fields}) AS field")
        .groupBy(*group_cols)
        .agg(
            F.expr("array_join(sort_array(collect_set(field)), ',') AS changed_fields")
        )
    )


def distinct_counts_by_county(
    history: DataFrame, log2_sketch_size: int = 14
) -> DataFrame:
    """Return row counts and approximate distinct listing, address and agent counts per county.

    A theta sketch keeps a fixed number of the smallest hashes, so duplicates and row order do not
    affect it. Counts are exact up to its size; beyond that, the standard error is 0.8% by default.
    """

    def estimate_distinct_count(name: str) -> Column:
        # Hash values first because sketches ignore empty strings.
        value_hash = F.expr(f"IF({name} IS NULL, NULL, xxhash64({name}))")
        return theta_sketch_estimate(theta_sketch_agg(value_hash, log2_sketch_size))

    return (
        filter_not_null(history, "countyorparish")
        .groupBy("countyorparish")
        .agg(
            F.expr("count(*) AS row_count"),
            estimate_distinct_count("listingkey").alias("listing_count"),
            estimate_distinct_count("unparsedaddress").alias("address_count"),
            estimate_distinct_count("listagentfullname").alias("agent_count"),
        )
    )
