"""Named queries. Each takes a SparkSession and a directory containing the standard tables and returns a DataFrame.

A query module's companion `*_sql` module provides reference implementations in plain DuckDB SQL. The tests
compare their results.
"""

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "ingest",
    "cleaning",
    "description",
    "inference",
    "model",
    "dynamics",
    "warehouse",
    "lineage",
    "streams",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the `AREAS` modules, keyed by name."""
    modules = [import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if getattr(member, "__module__", None) == module.__name__
        and not name.startswith("_")
    }
