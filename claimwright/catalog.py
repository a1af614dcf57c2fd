"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "layers",
    "plans",
    "quality",
    "coverage",
    "fraud",
    "reporting",
    "streaming",
    "network",
    "sketches",
    "models",
)


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the public functions of an area's `queries` module, in definition order."""
    module = import_module(f"claimwright.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a SparkSession and a directory of input tables."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
