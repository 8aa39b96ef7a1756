"""Discovery of named queries and their equivalent SQL."""

from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("plans", "jobs", "streaming", "models", "sources", "operators")


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"claimspark.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_equivalent_sql(query: Query) -> str | None:
    """Load the query's equivalent DuckDB SQL from its package's ``sql`` directory.

    Return None for queries with no SQL equivalent, such as random sampling and fitted models.
    """
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text() if sql_file.is_file() else None
