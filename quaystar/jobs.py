"""Job registry. A job is a function that takes a session and a data location and returns a DataFrame."""

from __future__ import annotations

import importlib
import os
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quaystar.settings import Settings

# Either full settings or a directory containing all inputs.
DataLocation = str | os.PathLike | Settings
Job = Callable[[SparkSession, DataLocation], DataFrame]

_JOB_PACKAGES = ("quaystar.plans", "quaystar.streaming")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a job under its own name and return it unchanged."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name, sorted by module."""
    for package in _JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items(), key=lambda entry: entry[1].__module__))


@cache
def _sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def get_reference_sql(name: str) -> str | None:
    """Return a job's equivalent DuckDB query over the input tables, or None if it has no SQL equivalent.

    Queries are stored in the ``sql`` directory next to each job. Dependencies declared in a
    ``-- uses:`` line are included as common table expressions.
    """
    if name not in _sql_files():
        return None
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _sql_files()[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"(?m)^-- uses: (.+)$", sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
