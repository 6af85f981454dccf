"""Discovery of batch and streaming jobs."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from grainmill import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(name: str, function: Callable) -> bool:
    return not name.startswith("_") and list(inspect.signature(function).parameters)[
        :2
    ] == ["spark", "data_dir"]


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public functions whose first two parameters are `spark` and `data_dir`."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and _is_job(name, job)
    }


def all_jobs() -> dict[str, Job]:
    """Return all jobs in the `plans` and `streaming` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= discover_jobs(import_module(module_info.name))
    return jobs
