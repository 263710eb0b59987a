"""Catalog of predefined queries, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platterwatch.plans import (
    analysis,
    features,
    follow_up,
    labels,
    registry,
    resampling,
    scoring,
    site_files,
    streams,
    telemetry,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    site_files,
    telemetry,
    labels,
    registry,
    features,
    resampling,
    training,
    scoring,
    streams,
    follow_up,
    analysis,
)


def get_all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
