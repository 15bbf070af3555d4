"""Catalog of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scorewatch.plans import (
    accuracy,
    drift,
    features,
    monitoring,
    preparation,
    releases,
    scoring,
    streams,
    tracking,
    training,
)

QUERY_MODULES = (
    preparation,
    features,
    training,
    tracking,
    scoring,
    monitoring,
    drift,
    accuracy,
    releases,
    streams,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
