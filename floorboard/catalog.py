"""Job registry. A job is a ``run_<name>(spark, data_dir, ...)`` function in this package."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame

from floorboard import plans, streaming

JobFunction = Callable[..., DataFrame]

_JOB_PREFIX = "run_"


@cache
def jobs() -> dict[str, JobFunction]:
    """Return all batch and streaming jobs by name, ordered by their defining module."""
    registry = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            registry |= discover_jobs(importlib.import_module(module_info.name))
    return registry


def discover_jobs(module: ModuleType) -> dict[str, JobFunction]:
    """Return the jobs defined in a module, excluding imported ones."""
    return {
        name.removeprefix(_JOB_PREFIX): function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name.startswith(_JOB_PREFIX) and function.__module__ == module.__name__
    }


def get_job_description(job: JobFunction) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
