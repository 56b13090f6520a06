"""Registry of the library's runnable queries and their SQL definitions, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

_ROOT = Path(__file__).parent
_PACKAGES = ("plans", "jobs", "streaming", "models")
_PREFIX = "run_"
_TYPED_INPUTS_PATH = _ROOT / "sources" / "typed_inputs.sql"


@cache
def runners() -> dict[str, Callable[..., DataFrame]]:
    """Discover all ``run_<name>(spark, data_dir)`` functions and return them keyed by query name."""
    runners_by_name = {}
    for package in (importlib.import_module(f"linetally.{name}") for name in _PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if name.startswith(_PREFIX) and function.__module__ == module_info.name:
                    runners_by_name[name.removeprefix(_PREFIX)] = function
    return runners_by_name


def sql_definitions() -> dict[str, str]:
    """Return the reference DuckDB SQL for each query expressible in SQL, over views named after the input tables.

    These are written for clarity, not for scale; the tests validate the Spark jobs against them.
    """
    return {name: read_sql(name) for name in _sql_files() if name in runners()}


def read_sql(name: str) -> str:
    """Read the library's ``<name>.sql`` file and return the complete statement, including the typed input views."""
    return with_typed_inputs(_sql_files()[name].read_text(encoding="utf-8"))


def with_typed_inputs(sql: str) -> str:
    """Prefix a query with the typed input views shared by all SQL definitions."""
    return f"{_TYPED_INPUTS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{sql}\n)"


@cache
def _sql_files() -> dict[str, Path]:
    return {
        path.stem: path
        for package in _PACKAGES
        for path in sorted((_ROOT / package).rglob("*.sql"))
    }
