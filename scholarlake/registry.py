"""Registry of named queries: the public functions in each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "reports",
    "plans",
    "operators",
    "audits",
    "analytics",
    "networks",
    "learning",
)


def named_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a session and a data directory (see `Lake`)."""
    return queries_in(f"scholarlake.{package}.queries" for package in _PACKAGES)


def queries_in(module_names: Iterable[str]) -> dict[str, Query]:
    return {
        name: function
        for module in map(import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
