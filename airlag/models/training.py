"""Train the three candidate models on the same split, evaluate them and load saved models."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.concurrency import run_concurrently
from airlag.functions.metrics import prediction_error, rmse
from airlag.functions.values import quoted
from airlag.models.linear import LinearModel, tune_linear
from airlag.models.trees import ENSEMBLE_KINDS, TreeModel, TreeTrainer
from airlag.operators.encoding import TreeFeatures
from airlag.operators.modelling import ModellingTable
from airlag.sources.store import TableStore

LINEAR = "linear_regression"
FOREST = "random_forest"
BOOSTED = "boosted_trees"
MODEL_NAMES = (LINEAR, FOREST, BOOSTED)
TREE_MODEL_NAMES = (FOREST, BOOSTED)

Model = LinearModel | TreeModel


class Trainer:
    """Trains models by name on a materialized table. Thread-safe."""

    def __init__(self, table: ModellingTable) -> None:
        self._table = table
        self._trees: TreeTrainer | None = None
        self._lock = Lock()

    def train(self, name: str) -> Model:
        if name not in MODEL_NAMES:
            raise ValueError(f"model must be one of {MODEL_NAMES}, not {name!r}")
        if name == LINEAR:
            return tune_linear(self._table)
        with self._lock:
            self._trees = self._trees or TreeTrainer(self._table)
        return self._trees.forest() if name == FOREST else self._trees.boosted()


def train_models(
    table: ModellingTable, names: Sequence[str] = MODEL_NAMES
) -> dict[str, Model]:
    """Train the named models concurrently on the training set of a materialized table."""
    return run_concurrently(table.spark, Trainer(table).train, names)


def add_model_predictions(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add one prediction column per model, named after the model."""
    for name, model in models.items():
        df = model.score(df, name)
    return df


def compute_model_rmse(
    df: DataFrame, models: Mapping[str, Model], label: str
) -> dict[str, float | None]:
    """Compute each model's RMSE in a single pass. Values are None if the input is empty."""
    errors = (rmse(prediction_error(name, label)).alias(name) for name in models)
    return add_model_predictions(df, models).agg(*errors).first().asDict()


def select_best_model(errors: Mapping[str, float | None]) -> str:
    """Return the name of the model with the lowest error, taking the first on a tie."""
    return min(
        errors, key=lambda name: math.inf if errors[name] is None else errors[name]
    )


@dataclass(frozen=True)
class Baselines:
    """Training and test row counts, and the baseline errors to compare models against.

    `stddev` is the label's sample standard deviation over both sets, and `naive_rmse` is the test
    error of always predicting the training mean.
    """

    train_rows: int
    test_rows: int
    stddev: float | None
    train_stddev: float | None
    naive_rmse: float | None


def baselines(table: ModellingTable) -> Baselines:
    label = quoted(table.settings.label)
    train, test = (
        f"if(split_name = '{name}', {label}, NULL)" for name in ("train", "test")
    )
    stats_df = table.rows.agg(
        F.expr(f"count({train})"),
        F.expr(f"count({test})"),
        F.stddev_samp(label),
        F.expr(f"stddev_pop({train})"),
        F.expr(f"hypot(stddev_pop({test}), avg({test}) - avg({train}))"),
    )
    return Baselines(*stats_df.first())


def load_model(store: TableStore, metadata: Mapping[str, Any]) -> Model:
    """Load a model from the store using the `metadata` returned by its `save` method."""
    fields = dict(metadata)
    kind = fields.pop("kind")
    if kind not in ENSEMBLE_KINDS:
        return LinearModel(**fields)
    ensemble = ENSEMBLE_KINDS[kind].load(store.path(fields["path"]))
    return TreeModel(TreeFeatures(**fields["features"]), ensemble)
