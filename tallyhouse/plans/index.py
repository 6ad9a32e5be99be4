"""Registry of the named queries and their equivalent SQL statements."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

from tallyhouse.plans import (
    behaviour,
    breakdowns,
    checks,
    cleansing_rules,
    estimates,
    loads,
    overview,
    streams,
    tables,
    time_series,
)
from tallyhouse.schemas import BRONZE

QUERY_MODULES = (
    loads,
    cleansing_rules,
    tables,
    checks,
    overview,
    breakdowns,
    time_series,
    behaviour,
    estimates,
    streams,
)
SQL_FOLDER = Path(__file__).with_name("sql")


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by function name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_statements() -> dict[str, str]:
    """Return the equivalent self-contained DuckDB statement for each query that has one."""
    files = _read_sql_files()
    statements = {
        name: inline_views(files[name]) for name in get_named_queries() if name in files
    }
    return statements | {
        "warehouse_refresh": rewrite_for_delivery(statements["warehouse_refresh"])
    }


def inline_views(statement: str) -> str:
    """Prepend a CTE for each SQL file that the statement references as a view."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql_files()[name]})"
        for name in _resolve_view_dependencies(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def rewrite_for_delivery(statement: str) -> str:
    """Rewrite a self-contained statement to read a delivery's bronze rows instead of extracts."""
    ctes = (
        f"{feed} AS ({inline_views(_read_sql_files()[f'bronze_{feed}'])})"
        for feed in BRONZE
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})"


def _resolve_view_dependencies(statement: str) -> dict[str, None]:
    """Return a statement's direct and transitive SQL file dependencies in topological order."""
    dependencies: dict[str, None] = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
        if name in _read_sql_files():
            dependencies |= _resolve_view_dependencies(_read_sql_files()[name]) | {
                name: None
            }
    return dependencies


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in SQL_FOLDER.rglob("*.sql")
    }
