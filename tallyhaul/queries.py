"""Query discovery. Each query takes a session and the source data directory, and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_PACKAGES = ("tallyhaul.plans", "tallyhaul.streaming", "tallyhaul.models")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the job package functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    queries = {}
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            queries.update(
                inspect.getmembers(
                    importlib.import_module(module.name), _is_ready_query
                )
            )
    return queries


def _is_ready_query(member: object) -> bool:
    return inspect.isfunction(member) and list(inspect.signature(member).parameters)[
        :2
    ] == ["spark", "data_dir"]
