"""Predefined queries over a data directory. Every public query function takes `(spark, sf_dir)`.

Queries that can be expressed in SQL have a reference DuckDB statement named after the function, and the tests
compare their results. Queries that write output use a new scratch directory; use the functions in `jobs`, `sinks`
and `streaming` to write to a specific directory.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_query_registry() -> dict[str, Query]:
    """Return all queries in this package, keyed by function name."""
    modules = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }
