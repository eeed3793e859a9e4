"""Query discovery for the CLI and tests."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "millgain.jobs",
    "millgain.plans",
    "millgain.streaming",
    "millgain.models",
)


def available_queries() -> dict[str, Query]:
    """Return all ``(spark, data_dir)`` functions defined in ``QUERY_PACKAGES``, keyed by name."""
    queries = {}
    for package in map(importlib.import_module, QUERY_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                is_module_function = (
                    inspect.isfunction(member) and member.__module__ == module.name
                )
                if is_module_function and list(inspect.signature(member).parameters)[
                    :2
                ] == ["spark", "data_dir"]:
                    queries[name] = member
    return queries
