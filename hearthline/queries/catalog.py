"""Registry of queries by name, with DuckDB reference SQL for most of them."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from hearthline.queries import (
    analysis,
    health,
    ingestion,
    lifecycles,
    markets,
    places,
    pricing,
    screening,
    streams,
)

QUERY_MODULES = (
    ingestion,
    analysis,
    screening,
    places,
    markets,
    lifecycles,
    pricing,
    health,
    streams,
)

_SHARED_SQL_DIR = resources.files(__package__) / "shared_sql"


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of ``QUERY_MODULES`` by name, in definition order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def load_expected_sql() -> dict[str, str]:
    """Load the single-node reference SQL for each query with a deterministic result.

    Each SQL file is stored next to its query and reads the same tables; the tests compare their
    results. A ``{{name}}`` placeholder expands to the fragment in ``shared_sql/<name>.sql``.
    """
    sql_files = {
        name: resources.files(query.__module__) / f"{name}.sql"
        for name, query in get_all_queries().items()
    }
    return {
        name: _expand_sql_includes(file.read_text())
        for name, file in sql_files.items()
        if file.is_file()
    }


def _expand_sql_includes(sql: str) -> str:
    def load_fragment(match: re.Match) -> str:
        return _expand_sql_includes((_SHARED_SQL_DIR / f"{match[1]}.sql").read_text())

    return re.sub(r"\{\{(\w+)\}\}", load_fragment, sql)
