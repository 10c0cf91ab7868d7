"""Catalog of the predefined jobs, keyed by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gasalloc.plans import (
    allocation,
    corrections,
    estimates,
    learning,
    meters,
    quality,
    reading,
    registry,
    runs,
    streams,
    volumes,
    weather,
)

_MODULES = (
    runs,
    allocation,
    reading,
    weather,
    quality,
    volumes,
    meters,
    registry,
    corrections,
    streams,
    estimates,
    learning,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
