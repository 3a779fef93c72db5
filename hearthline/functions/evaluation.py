"""Helpers to avoid re-evaluating expensive expressions and to ship code to executors."""

import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import array, inline


def expand_struct_once(struct: Column) -> Column:
    """Expand a struct's fields into columns, evaluating the struct once per row.

    Predicate pushdown copies a derived column's entire expression into any filter on that column.
    Spark cannot push such a filter through a generator, even one that yields a single row.
    """
    return inline(array(struct))


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
