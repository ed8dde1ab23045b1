"""Catalog of jobs that run on a data directory: every ``run_<name>`` function in the packages below."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "jobtide.plans",
    "jobtide.streaming",
    "jobtide.recommend",
    "jobtide.models",
    "jobtide.resolution",
)


def jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name."""
    modules = [
        importlib.import_module(f"{package}.{module.name}")
        for package in _PACKAGES
        for module in pkgutil.iter_modules(importlib.import_module(package).__path__)
    ]
    members = [member for module in modules for member in vars(module).items()]
    return {
        name.removeprefix("run_"): job
        for name, job in members
        if name.startswith("run_")
    }
