"""Query discovery by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from petalvault.queries import (
    charts,
    downloads,
    drills,
    etl,
    landing,
    measurements,
    other_schemas,
    stores,
    topic,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    etl,
    drills,
    downloads,
    landing,
    stores,
    charts,
    measurements,
    topic,
    other_schemas,
)


def discover_queries() -> dict[str, Query]:
    """Return the public query functions that require exactly ``(spark, data_dir)``, by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _get_required_parameters(function) == ["spark", "data_dir"]
    }


def _get_required_parameters(function: Callable[..., object]) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
