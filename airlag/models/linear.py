"""The linear delay model and cross-validation of its regularisation penalty."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from statistics import fmean
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlag.functions.constants import double_sql
from airlag.functions.values import quoted
from airlag.models.elastic_net import LinearFit, fit_elastic_net
from airlag.operators.encoding import LinearFeatures, lookup_sql
from airlag.operators.modelling import ModellingTable
from airlag.operators.moments import (
    EMPTY_MOMENTS,
    Moments,
    compute_grouped_moments,
    merge_moments,
)
from airlag.settings import Settings
from airlag.sources.store import TableStore

_TEST_CELL = -1


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept, a weight per continuous column and an effect per category.

    `effects` maps a column to (integer-valued category, effect) pairs. Other values contribute 0.
    """

    intercept: float
    weights: Mapping[str, float]
    effects: Mapping[str, Sequence[tuple[float, float]]] = field(default_factory=dict)
    penalty: float | None = None

    @classmethod
    def from_fit(
        cls, fit: LinearFit, features: LinearFeatures, penalty: float
    ) -> LinearModel:
        weights, effects = {}, {}
        for (name, category), weight in zip(
            features.slots, fit.weights.tolist(), strict=True
        ):
            if category is None:
                weights[name] = weight
            elif weight:
                effects.setdefault(name, []).append((float(category), weight))
        return cls(fit.intercept, weights, effects, penalty)

    def prediction_sql(self) -> str:
        terms = [
            f"{double_sql(weight)} * {quoted(name)}"
            for name, weight in self.weights.items()
        ]
        for name, pairs in self.effects.items():
            effect_map = dict(pairs)
            lookup = [
                effect_map.get(category, 0.0)
                for category in range(int(max(effect_map)) + 2)
            ]
            terms.append(lookup_sql(lookup, name))
        return " + ".join([double_sql(self.intercept), *terms])

    def score(self, rows: DataFrame, output: str = "prediction") -> DataFrame:
        return rows.withColumn(output, F.expr(self.prediction_sql()))

    def save(self, store: TableStore) -> dict[str, Any]:
        """Return the entire model as a JSON-serialisable dict. No files are written."""
        return {"kind": "linear", **asdict(self)}


def linear_features(table: ModellingTable) -> LinearFeatures:
    return LinearFeatures(
        table.settings.target.continuous_features, table.indicator_widths
    )


def linear_moments(
    df: DataFrame, group: Column, label: str, features: LinearFeatures
) -> Mapping[int, Moments]:
    """Compute the label and feature moments for each group, as input to `fit_elastic_net`."""
    return compute_grouped_moments(
        df, group, [label, *features.continuous], features.indicator_widths
    )


@dataclass(frozen=True)
class SplitMoments:
    """The moments of each training fold and of the test set."""

    folds: tuple[Moments, ...]
    test: Moments

    @classmethod
    def collect(
        cls, df: DataFrame, features: LinearFeatures, settings: Settings
    ) -> SplitMoments:
        group = F.coalesce("fold", F.lit(_TEST_CELL))
        moments_by_group = linear_moments(df, group, settings.label, features)
        folds = tuple(
            moments_by_group.get(fold, EMPTY_MOMENTS) for fold in range(settings.folds)
        )
        return cls(folds, moments_by_group.get(_TEST_CELL, EMPTY_MOMENTS))

    @property
    def train(self) -> Moments:
        return merge_moments(self.folds)

    def without_fold(self, fold: int) -> Moments:
        return merge_moments(self.folds[:fold] + self.folds[fold + 1 :])


@dataclass(frozen=True)
class TuningCandidate:
    """A penalty and mix with per-fold errors (None if the training or validation set is empty)."""

    penalty: float
    mix: float
    fold_errors: tuple[float | None, ...]

    @property
    def mean_error(self) -> float | None:
        valid_errors = [error for error in self.fold_errors if error is not None]
        return fmean(valid_errors) if valid_errors else None


def cross_validate(
    moments: SplitMoments, penalty: float, mix: float, max_iterations: int
) -> TuningCandidate:
    """Run k-fold cross-validation over the training folds for one penalty and mix."""

    def evaluate(fold: int) -> float | None:
        train_moments = moments.without_fold(fold)
        if not train_moments.count:
            return None
        fit = fit_elastic_net(
            train_moments, penalty, mix, max_iterations=max_iterations
        )
        return fit.rmse(moments.folds[fold])

    return TuningCandidate(
        penalty, mix, tuple(evaluate(fold) for fold in range(len(moments.folds)))
    )


def select_best_candidate(candidates: Sequence[TuningCandidate]) -> TuningCandidate:
    """Select by lowest mean error, breaking ties by smaller penalty and then by larger mix."""
    return min(candidates, key=lambda c: (c.mean_error or 0.0, c.penalty, -c.mix))


def tune_linear(table: ModellingTable) -> LinearModel:
    """Select the penalty by cross-validation, then refit on all training folds."""
    settings = table.settings
    features = linear_features(table)
    moments = SplitMoments.collect(table.train, features, settings)
    best = select_best_candidate(
        [
            cross_validate(moments, penalty, settings.mix, settings.max_iterations)
            for penalty in settings.penalties
        ]
    )
    fit = fit_elastic_net(
        moments.train, best.penalty, best.mix, None, settings.max_iterations
    )
    return LinearModel.from_fit(fit, features, best.penalty)
