"""Registry of the entry points that run on a directory of input tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgermend import models, plans, reports, streaming

EntryPoint = Callable[[SparkSession, str], DataFrame]


def entry_points() -> dict[str, EntryPoint]:
    """Return the job packages' public functions that take `(spark, data_dir)`, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, reports, models, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
