"""Registry for looking up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdfast.queries import (
    campaigns,
    evaluation,
    exploration,
    features,
    importances,
    modelling,
    requests,
    streams,
)

_MODULES = (
    campaigns,
    evaluation,
    exploration,
    features,
    importances,
    modelling,
    requests,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Collect the public functions in the query modules that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
