"""Registry of named jobs and their reference SQL queries.

A named job is a public function ``job(spark, data_dir, ...)`` in ``plans`` or ``streaming``. Most jobs have a
reference query at ``sql/<job>.sql`` in their package. The queries use DuckDB's dialect and are written for
clarity rather than scale; the tests validate the Spark jobs against them.
"""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from tallyhouse import plans, streaming


@cache
def named_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all named jobs, in module order."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, obj in vars(import_module(module.name)).items():
                is_candidate = (
                    inspect.isfunction(obj)
                    and obj.__module__ == module.name
                    and not name.startswith("_")
                )
                if is_candidate and list(inspect.signature(obj).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = obj
    return jobs


def has_sql_query(name: str) -> bool:
    return name in _find_sql_files()


def build_sql_query(name: str) -> str:
    """Build a self-contained SQL statement for the named query.

    Dependencies listed in a ``-- uses:`` line, as ``file`` or ``file as alias``, are inlined as CTEs.
    """
    ctes = ",\n".join(
        f"{alias} AS (\n{_read_sql_file(file)})"
        for alias, file in _resolve_dependencies(name).items()
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_read_sql_file(name)})"
        if ctes
        else _read_sql_file(name)
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _read_sql_file(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return a SQL file's transitive dependencies in topological order, keyed by alias."""
    dependencies: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", _read_sql_file(name), re.MULTILINE):
        for entry in line.split(", "):
            file, _, alias = entry.partition(" as ")
            dependencies |= _resolve_dependencies(file) | {alias or file: file}
    return dependencies
