"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hardwood.queries import analytics, audits, dashboard, lake, live, models

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query packages, keyed by name."""
    return {
        name: query
        for package in (lake, audits, dashboard, live, analytics, models)
        for name, query in inspect.getmembers(package, inspect.isfunction)
        if query.__module__ == package.__name__ and not name.startswith("_")
    }
