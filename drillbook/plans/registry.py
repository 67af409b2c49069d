"""Discovery of the named queries and their SQL definitions."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from graphlib import TopologicalSorter
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame

from drillbook import plans


def _import_subpackages() -> list[ModuleType]:
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return [import_module(module.name) for module in modules if module.ispkg]


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for package in _import_subpackages()
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Return the equivalent DuckDB statement over the input tables for each query that has one.

    The statements are written for clarity, not for speed.
    """
    return {
        name: load_sql_statement(name)
        for name in named_queries()
        if name in _read_sql_files()
    }


def load_sql_statement(name: str) -> str:
    """Build one statement from ``<name>.sql``, with its transitive ``-- uses: a, b`` dependencies as CTEs."""
    sql_by_name = _read_sql_files()
    dependencies, pending = {}, [name]
    while pending:
        cte = pending.pop()
        uses_match = re.search(r"^-- uses: (.+)$", sql_by_name[cte], re.MULTILINE)
        dependencies[cte] = uses_match[1].split(", ") if uses_match else []
        pending += dependencies[cte]
    ctes = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _import_subpackages()
        for file in resources.files(package).iterdir()
        if file.name.endswith(".sql")
    }
