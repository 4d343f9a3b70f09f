"""Job discovery. A job is a public function whose required parameters are ``spark`` and ``data_dir``."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = (
    "profiling",
    "quality",
    "loading",
    "deliveries",
    "reports",
    "learning",
    "streaming",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name. Each can be called as ``job(spark, data_dir)``."""
    jobs = {}
    for package in (import_module(f"tallystar.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), _is_job
            ):
                if function.__module__ == module_info.name:
                    jobs[name] = function
    return jobs


def _is_job(candidate: object) -> bool:
    if not inspect.isfunction(candidate) or candidate.__name__.startswith("_"):
        return False
    parameters = inspect.signature(candidate).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]
