"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from stocktrace import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of each ``plans`` subpackage's ``jobs`` module, keyed by name."""
    packages = (
        info.name for info in pkgutil.iter_modules(plans.__path__) if info.ispkg
    )
    modules = (
        import_module(f"{plans.__name__}.{package}.jobs") for package in packages
    )
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
