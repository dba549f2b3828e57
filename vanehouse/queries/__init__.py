"""Predefined queries over a dataset directory, laid out as described in ``sources.dataset``.

Each query takes a SparkSession and that directory, and returns a DataFrame. The dataset is never
modified: queries that run a job use a working copy in the session's shared directory. Each module
has a companion ``_sql`` module with equivalent DuckDB SQL, and the tests compare their results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries
