"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from airlag.plans import (
    comparisons,
    features,
    linear,
    live,
    preparation,
    profiling,
    quality,
    stored_models,
    trees,
)

_DATA_TOPICS = (preparation, features, quality, profiling)
_MODEL_TOPICS = (linear, trees, comparisons, stored_models, live)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_DATA_TOPICS, *_MODEL_TOPICS)
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
    if not name.startswith("_")
}


def get_equivalent_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for the named query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
