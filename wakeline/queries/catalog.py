"""Catalog of query functions, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wakeline.queries import feed, learning, loading, steps, stored, traffic


def discover_queries(
    *extra_modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the public ``(spark, folder)`` functions in the query modules and ``extra_modules``."""
    return {
        name: function
        for module in (loading, feed, stored, traffic, learning, steps, *extra_modules)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }
