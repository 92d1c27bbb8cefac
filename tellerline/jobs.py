"""Discovery of the jobs that run on a directory of bank tables."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from tellerline import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``plans`` and ``streaming`` that take ``(spark, source, ...)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if not name.startswith("_") and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "source"]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))
