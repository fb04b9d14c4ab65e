"""Helpers for embedding model parameters as literals in a query plan."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: Any, ddl: str) -> Column:
    """Build a literal of type `ddl` from a nested list or dict, sent to the JVM in one call."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def double_array_sql(values: Sequence[float]) -> str:
    """Return SQL for a full-precision double array that is constant-folded into one literal."""
    return f"from_json('{json.dumps(list(map(float, values)))}', 'array<double>')"


def double_sql(value: float) -> str:
    """Return SQL for a full-precision double literal."""
    return f"double('{float(value)!r}')"
