"""Helpers for inspecting how MLlib training data is partitioned, without training any trees."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import pytest
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Row
from pyspark.sql import functions as F

from airlag.models import trees

ROWS_PER_TASK = 20


def capture_fit_rows(train_fn: Callable[[], object]) -> list[list[Row]]:
    """Capture the input rows of each `fit` call, with their partition ID in `task`.

    The per-task memory budget is patched to hold at most `ROWS_PER_TASK` rows.
    """
    fit_inputs = []

    def fake_fit(estimator, df):
        fit_inputs.append(df.withColumn("task", F.spark_partition_id()).collect())
        raise RuntimeError("stopped before the fit")

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(
            trees, "_MAX_BYTES_PER_TASK", 350 * ROWS_PER_TASK, raising=False
        )
        for estimator_class in (GBTRegressor, RandomForestRegressor):
            monkeypatch.setattr(estimator_class, "fit", fake_fit)
        with pytest.raises(Exception, match="stopped before the fit"):
            train_fn()
    return fit_inputs


def max_rows_per_task(train_fn: Callable[[], object]) -> int:
    """Return the row count of the largest partition across all `fit` calls."""
    return max(
        max(Counter(row.task for row in rows).values())
        for rows in capture_fit_rows(train_fn)
    )
