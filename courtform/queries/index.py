"""Query lookup by name for the CLI."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from courtform.queries import (
    daily,
    extraction,
    features,
    loading,
    modelling,
    profiling,
    publishing,
    scoring,
    streams,
)

_QUERY_MODULES = (
    daily,
    extraction,
    features,
    loading,
    modelling,
    profiling,
    publishing,
    scoring,
    streams,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
