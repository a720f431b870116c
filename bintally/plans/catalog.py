"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from bintally.plans import (
    campaign,
    checks,
    findings,
    handling,
    incremental,
    loads,
    predictions,
    progress,
    reports,
    steps,
    stock,
    tasks,
    timeline,
    upkeep,
)

_MODULES = (
    campaign,
    incremental,
    reports,
    tasks,
    loads,
    upkeep,
    checks,
    progress,
    findings,
    stock,
    timeline,
    handling,
    predictions,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
