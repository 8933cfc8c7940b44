"""Discover jobs by name for the CLI and schedulers."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from mealgrid import plans, streaming

Job = Callable[..., DataFrame]

# Input parameter suffixes. Most jobs read the tables directory; the rest read exported or delivered files.
TABLES, ANY_FOLDER = "data_dir", "_dir"


def find_jobs(source: str = TABLES) -> dict[str, Job]:
    """Return the jobs of all modules in ``plans`` and ``streaming``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= find_module_jobs(import_module(module_info.name), source)
    return jobs


def find_module_jobs(module: ModuleType, source: str = TABLES) -> dict[str, Job]:
    """Return public functions defined in ``module`` that take ``spark``, then a parameter ending in ``source``."""
    return {
        name: member
        for name, member in vars(module).items()
        if _is_job(member, source)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _is_job(member: object, source: str) -> bool:
    param_names = (
        list(inspect.signature(member).parameters) if inspect.isfunction(member) else []
    )
    return (
        len(param_names) > 1
        and param_names[0] == "spark"
        and param_names[1].endswith(source)
    )
