"""Registry of jobs that can be run by name."""

import importlib
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

JOB_PACKAGES = ("patronage.plans", "patronage.streaming")
_JOBS: dict[str, Callable[..., DataFrame]] = {}


def job[**P](function: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Register a function that takes a SparkSession, paths and parameters as a job entry point."""
    _JOBS[function.__name__] = function
    return function


def discover_jobs(
    modules: Sequence[str] = JOB_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Import the given modules or packages and return their registered jobs, keyed by name."""
    for parent in map(importlib.import_module, modules):
        for module in pkgutil.iter_modules(
            getattr(parent, "__path__", ()), f"{parent.__name__}."
        ):
            importlib.import_module(module.name)
    return {
        name: _JOBS[name]
        for name in sorted(_JOBS)
        if _JOBS[name].__module__.startswith(tuple(modules))
    }
