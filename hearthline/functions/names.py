"""Helpers for quoting column names and avoiding name collisions."""

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling embedded dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name
