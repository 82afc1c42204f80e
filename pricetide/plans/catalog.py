"""Discovery of named queries for the CLI."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pricetide.plans import (
    deliveries,
    estimates,
    forecasts,
    indicators,
    prices,
    reports,
    signals,
    storage,
    streams,
    upkeep,
)

_TOPIC_MODULES = (
    deliveries,
    storage,
    prices,
    indicators,
    signals,
    forecasts,
    reports,
    upkeep,
    streams,
    estimates,
)


class Query(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name, with their reference SQL if any."""
    return {
        name: Query(
            function,
            inspect.getdoc(function).splitlines()[0],
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in _TOPIC_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
