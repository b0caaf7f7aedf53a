"""Discovery of runnable jobs and reports."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = ("plans", "streaming", "reports", "models", "steps")


def discover_runnables() -> dict[str, Callable[..., DataFrame]]:
    """Return public functions whose parameters start with `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in _iter_modules()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _iter_modules() -> Iterator[ModuleType]:
    for package in (import_module(f"footfall.{name}") for name in PACKAGES):
        for module in pkgutil.iter_modules(package.__path__):
            yield import_module(f"{package.__name__}.{module.name}")
