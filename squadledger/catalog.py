"""Batch job discovery for the CLI and schedulers."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from squadledger import plans


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions under ``plans`` that satisfy ``is_job``, keyed by name."""
    module_infos = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    modules = [importlib.import_module(module.name) for module in module_infos]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and is_job(function)
    }


def get_job_options(job: Callable) -> dict[str, int]:
    """Return a job's integer options and their default values."""
    parameters = inspect.signature(job).parameters.values()
    return {
        option.name: option.default
        for option in parameters
        if isinstance(option.default, int)
    }


def writes_output(job: Callable) -> bool:
    """Return whether a job accepts ``output_dir``, meaning it writes its own tables or files."""
    return "output_dir" in inspect.signature(job).parameters


def is_job(function: Callable) -> bool:
    """Return whether a function is public and requires exactly ``spark`` and ``tables_dir``."""
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "tables_dir"] and not function.__name__.startswith("_")
