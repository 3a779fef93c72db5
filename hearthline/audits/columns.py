"""Column-level profiling for tables of any schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthline.functions.names import quoted
from hearthline.sources.literals import create_literal_df


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, exact row, non-null and distinct counts, and min and max.

    A column with no non-null values has type ``empty``. Min and max are null unless it is numeric.
    """
    cell_exprs = (
        _numeric_extreme_sql(quoted(name), data_type) for name, data_type in df.dtypes
    )
    stats_df = (
        df.selectExpr(f"posexplode(array({', '.join(cell_exprs)})) AS (position, cell)")
        .groupBy("position", "cell.value", "cell.number")
        .count()
        .groupBy("position")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(count) FILTER (WHERE value IS NOT NULL) AS value_count"),
            expr("count(value) AS distinct_count"),
            expr("min(number) AS min_number"),
            expr("max(number) AS max_number"),
        )
    )
    fields_df = create_literal_df(
        df.sparkSession,
        (
            (position, name, data_type.replace("bigint", "integer"))
            for position, (name, data_type) in enumerate(df.dtypes)
        ),
        "position int, field_name string, inferred_type string",
    )
    return (
        fields_df.join(stats_df, "position", "left")
        .withColumn(
            "inferred_type", expr("IF(value_count > 0, inferred_type, 'empty')")
        )
        .fillna(0, ["row_count", "value_count", "distinct_count"])
        .drop("position")
    )


def _numeric_extreme_sql(column: str, data_type: str) -> str:
    if data_type not in ("bigint", "double"):
        return f"struct(string({column}) AS value, double(NULL) AS number)"
    # Normalize -0.0, which equals 0.0 but casts to a different string.
    return f"struct(IF({column} = 0, '0', string({column})) AS value, double({column}) AS number)"
