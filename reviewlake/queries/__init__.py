"""Entry points that expose every job as a function of ``(spark, data_dir)``.

``data_dir`` contains one ``<table>.parquet`` per input table and is never modified: jobs that write
get a new lake under the session's shared directory. Where a result is expressible in SQL, a
``*_SQL`` constant next to the function holds the DuckDB equivalent, and the tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions from all modules in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{m.name}")
        for m in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
