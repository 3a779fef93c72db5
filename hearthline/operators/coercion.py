"""Coerce loosely typed records to their declared schema."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthline.functions.parsing import is_missing, parse_as
from hearthline.schemas import SALE_FIELDS

# Date and numeric columns that the cleaning step coerces before validation.
DATE_COLUMNS = (
    "closedate",
    "purchasecontractdate",
    "listingcontractdate",
    "contractstatuschangedate",
)
NUMBER_COLUMNS = (
    "closeprice",
    "livingarea",
    "daysonmarket",
    "bedroomstotal",
    "bathroomstotalinteger",
)


def conform_to_schema(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Select the declared fields in order and cast them to their declared types.

    Column matching is case-insensitive. Missing fields become null and extra columns are dropped.
    """
    dtypes = _column_types(df)

    def field_sql(name: str, target_type: str) -> str:
        if name not in dtypes:
            return f"CAST(NULL AS {target_type})"
        return _coercion_sql(name, dtypes[name], target_type)

    return df.selectExpr(
        *(f"{field_sql(name, dtype)} AS {name}" for name, dtype in fields.items())
    )


def coerce_numbers(df: DataFrame, columns: Iterable[str] = NUMBER_COLUMNS) -> DataFrame:
    """Cast columns to double, skipping missing ones. Unparseable strings and NaN become null."""
    dtypes = _column_types(df)
    return df.withColumns(
        {
            name: expr(_coercion_sql(name, dtypes[name], "double"))
            for name in columns
            if name in dtypes
        }
    )


def coerce_dates(
    df: DataFrame, columns: Iterable[str] = DATE_COLUMNS, strict: bool = False
) -> DataFrame:
    """Cast columns to date, skipping missing ones.

    Unparseable strings become null. If ``strict`` is set, they instead fail the job with an error
    that includes the column name and value.
    """
    dtypes = _column_types(df)
    date_exprs = {}
    for name in dtypes.keys() & columns:
        date_sql = _coercion_sql(name, dtypes[name], "date")
        if strict and dtypes[name] == "string":
            error_sql = f"raise_error(concat('Unreadable date in {name}: ', {name}))"
            date_sql = (
                f"coalesce({date_sql}, IF(NOT {is_missing(name)}, {error_sql}, NULL))"
            )
        date_exprs[name] = expr(date_sql)
    return df.withColumns(date_exprs)


def coerce_string_columns(df: DataFrame) -> DataFrame:
    """Coerce string columns that ``SALE_FIELDS`` declares as date or double."""
    string_cols = [
        name for name, data_type in _column_types(df).items() if data_type == "string"
    ]
    if date_cols := [name for name in string_cols if SALE_FIELDS.get(name) == "date"]:
        df = coerce_dates(df, date_cols)
    if numeric_cols := [
        name for name in string_cols if SALE_FIELDS.get(name) == "double"
    ]:
        df = coerce_numbers(df, numeric_cols)
    return df


def union_history(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _column_types(df: DataFrame) -> dict[str, str]:
    return {name.lower(): data_type for name, data_type in df.dtypes}


def _coercion_sql(name: str, source_type: str, target_type: str) -> str:
    if source_type == "string" and target_type != "string":
        return parse_as(name, target_type)
    cast_sql = f"try_cast({name} AS {target_type})"
    return f"nanvl({cast_sql}, NULL)" if target_type == "double" else cast_sql
