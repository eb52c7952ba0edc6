"""Registry of the built-in jobs by name, used by the CLI."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

AREAS = (
    "ingest",
    "quality",
    "features",
    "training",
    "evaluation",
    "reporting",
    "upkeep",
    "streams",
)


def discover_jobs(area: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in an area's ``jobs`` module that take ``(spark, data_dir)``."""
    module = importlib.import_module(f"txnrisk.plans.{area}.jobs")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs from all areas, keyed by name."""
    return {name: job for area in AREAS for name, job in discover_jobs(area).items()}
