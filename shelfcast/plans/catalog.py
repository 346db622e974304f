"""Catalog of built-in queries that the CLI looks up by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans import (
    alerts,
    dashboard,
    features,
    forecasting,
    ingestion,
    live,
    patterns,
    preparation,
    stock,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingestion,
    preparation,
    features,
    patterns,
    forecasting,
    alerts,
    stock,
    dashboard,
    live,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
