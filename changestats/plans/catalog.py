"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from changestats.plans import (
    consumers,
    documents,
    editors,
    feed,
    logs,
    pages,
    payloads,
    search,
    statistics,
    trends,
)

_QUERY_MODULES = (
    feed,
    statistics,
    documents,
    payloads,
    search,
    logs,
    consumers,
    trends,
    editors,
    pages,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by function name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
