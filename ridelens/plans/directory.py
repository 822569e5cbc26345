"""Registry of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from ridelens.plans import (
    history,
    messages,
    metrics,
    models,
    reports,
    routes,
    store,
    streams,
)


def public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules``, keyed by name. Imported functions are excluded."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all named queries, keyed by name."""
    return public_functions(
        metrics, history, routes, messages, store, streams, reports, models
    )
