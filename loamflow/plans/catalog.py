"""Discover the jobs in this package's modules and index them by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec
from types import ModuleType

from pyspark.sql import DataFrame

from loamflow import plans

Job = Callable[..., DataFrame]


def find_module_jobs(module: ModuleType, *leading_params: str) -> dict[str, Job]:
    """Return the public functions defined in ``module`` whose signatures start with ``leading_params``."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        if tuple(inspect.signature(member).parameters)[: len(leading_params)]
        == leading_params
    }


def _discover_jobs(*leading_params: str) -> dict[str, Job]:
    modules = [
        import_module(entry.name)
        for entry in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: job
        for module in modules
        for name, job in find_module_jobs(module, *leading_params).items()
    }


def jobs() -> dict[str, Job]:
    """Return the jobs that read tables from a deployment's data directory."""
    return _discover_jobs("spark", "data_dir")


def get_commands() -> dict[str, Job]:
    """Return everything in ``jobs``, plus the jobs that take CSV file paths instead of a data directory."""
    return _discover_jobs("spark")


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for the job with default options, or None if it has no SQL equivalent."""
    sql_module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(sql_module_name), job.__name__.upper(), None)
        if find_spec(sql_module_name)
        else None
    )
