"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattloom.queries import (
    coverage,
    features,
    forecasts,
    gaps,
    meters,
    streams,
    usage,
    weather,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (meters, weather, coverage, gaps, features, usage, forecasts, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
