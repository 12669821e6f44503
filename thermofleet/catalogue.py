"""Catalogue of predefined queries and their reference SQL definitions.

Each topic's ``queries`` module runs its jobs on a data directory. Its ``sql`` directory defines
the expected results in DuckDB SQL that is not designed to scale; the tests compare each query
against its definition.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "ingest",
    "history",
    "fleet",
    "alarms",
    "quality",
    "signals",
    "usage",
    "streaming",
    "models",
)


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    modules = [import_module(f"thermofleet.{topic}.queries") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definition(query: Query) -> str | None:
    """Return the query's reference SQL over the input tables, or ``None`` if it has none."""
    package = query.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return with_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as ``main_units``, to a SQL statement."""
    ctes = (files("thermofleet") / "sql" / "shared_terms.sql").read_text("utf-8")
    return f"{ctes}\nSELECT * FROM (\n{statement})"
