"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any writes go to scratch space.
The companion ``*_sql`` modules define the expected results in DuckDB SQL for the tests.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "recommendations",
    "steps",
    "upkeep",
    "delivered_scores",
    "likeness",
    "graphs",
    "reporting",
    "backtests",
    "learned",
    "streams",
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in _QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
