"""Registry of snapshot queries and the reference SQL that defines their expected results.

If a query's result can be expressed in plain SQL, its package has a ``sql/<name>.sql`` file, written in DuckDB's
dialect against the snapshot tables. The SQL favours clarity, using brute force where that is simplest, and
the tests compare each query with it. A ``-- uses: a, b AS t`` line prepends other SQL files as the common
table expressions ``a`` and ``t``. A CTE named after a snapshot table shadows that table from then on.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "analytics", "quality", "models", "streaming")
_USES_DIRECTIVE = "-- uses:"


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"airstrata.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_sql_files() -> dict[str, Traversable]:
    return {
        file.name.removesuffix(".sql"): file
        for package in _PACKAGES
        for file in (files("airstrata") / package / "sql").iterdir()
    }


def load_expected_sql(name: str) -> str:
    """Load the named SQL file as a single self-contained statement."""
    return prepend_sql_dependencies(
        discover_sql_files()[name].read_text(encoding="utf-8")
    )


def prepend_sql_dependencies(sql: str) -> str:
    """Prepend the files named in the statement's ``-- uses:`` directives as CTEs."""
    dependencies = [
        entry.split()
        for line in sql.splitlines()
        if line.startswith(_USES_DIRECTIVE)
        for entry in line.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    ctes = ",\n".join(
        f"{tokens[-1]} AS (\n{load_expected_sql(tokens[0])})" for tokens in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n" if dependencies else sql
