"""Experiments on the linear model. Each aggregates the flights once and reuses it for all fits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.columns import SCHEDULED_TIME_FIELDS, COORDINATE_COLUMNS
from airlag.models.elastic_net import LASSO, RIDGE, fit_elastic_net, fit_mean
from airlag.models.linear import (
    SplitMoments,
    select_best_candidate,
    cross_validate,
    linear_features,
    linear_moments,
)
from airlag.operators.modelling import ModellingTable
from airlag.operators.moments import EMPTY_MOMENTS, Moments, merge_moments
from airlag.operators.split import key_bucket
from airlag.sources.local import create_local_dataframe

FEATURE_GROUPS = {
    "none": (),
    "depdelay": ("depdelay",),
    "taxiout": ("taxiout",),
    "ground": ("depdelay", "taxiout"),
    "clocks": SCHEDULED_TIME_FIELDS,
    "length": ("crselapsedtime", "distance"),
    "coordinates": COORDINATE_COLUMNS,
    "calendar": ("dayofweek", "month"),
    "carrier": ("uniquecarrierint",),
}


def _collect_split_moments(table: ModellingTable) -> SplitMoments:
    return SplitMoments.collect(table.rows, linear_features(table), table.settings)


def _compute_test_rmse(
    train: Moments,
    test: Moments,
    penalty: float,
    mix: float,
    slots: Sequence[int] | None = None,
) -> float | None:
    return (
        fit_elastic_net(train, penalty, mix, slots).rmse(test) if train.count else None
    )


def compute_regularization_path(
    table: ModellingTable, penalties: Sequence[float], mix: float
) -> DataFrame:
    """Return the weights fitted on the training set for each penalty. Slot -1 is the intercept."""
    features = linear_features(table)
    train = merge_moments(
        linear_moments(table.train, F.lit(0), table.settings.label, features).values()
    )
    fits = {
        penalty: fit_elastic_net(train, penalty, mix)
        for penalty in penalties
        if train.count
    }
    rows = [
        (penalty, slot, *named_weight)
        for penalty, fit in fits.items()
        for slot, named_weight in enumerate(
            fit.named(features.names(table.carriers)), start=-1
        )
    ]
    schema = "reg_param double, slot int, feature string, weight double"
    return create_local_dataframe(table.spark, rows, schema)


def fold_errors(table: ModellingTable) -> DataFrame:
    """Return the validation RMSE for each candidate penalty and fold, flagging the best penalty."""
    settings = table.settings
    moments = SplitMoments.collect(table.train, linear_features(table), settings)
    candidates = [
        cross_validate(moments, penalty, settings.mix, settings.max_iterations)
        for penalty in settings.penalties
    ]
    best = select_best_candidate(candidates)
    fold_sizes = [
        (moments.train.count - fold.count, fold.count) for fold in moments.folds
    ]
    rows = [
        (
            candidate.penalty,
            fold,
            *fold_sizes[fold],
            error,
            candidate.mean_error,
            candidate is best,
        )
        for candidate in candidates
        for fold, error in enumerate(candidate.fold_errors)
    ]
    schema = (
        "reg_param double, fold int, fit_rows bigint, validation_rows bigint, rmse double,"
        " mean_rmse double, chosen boolean"
    )
    return create_local_dataframe(table.spark, rows, schema)


def tune_elastic_net(
    table: ModellingTable, mixes: Sequence[float] = (RIDGE, 0.5, LASSO)
) -> DataFrame:
    """Cross-validate every (mix, penalty) pair and evaluate only the best on the test set."""
    settings = table.settings
    moments = _collect_split_moments(table)
    candidates = [
        cross_validate(moments, penalty, mix, settings.max_iterations)
        for mix in mixes
        for penalty in settings.penalties
    ]
    best = select_best_candidate(candidates)
    test_errors = {
        best: _compute_test_rmse(moments.train, moments.test, best.penalty, best.mix)
    }
    rows = [
        (
            candidate.mix,
            candidate.penalty,
            candidate.mean_error,
            candidate is best,
            test_errors.get(candidate),
        )
        for candidate in candidates
    ]
    schema = (
        "mix double, reg_param double, cv_rmse double, chosen boolean, test_rmse double"
    )
    return create_local_dataframe(table.spark, rows, schema)


def ablate_groups(
    table: ModellingTable,
    groups: Mapping[str, Sequence[str]] = FEATURE_GROUPS,
    penalty: float = 0.1,
    mix: float = LASSO,
) -> DataFrame:
    """Return the test RMSE with each feature group excluded from the model in turn."""
    features = linear_features(table)
    moments = _collect_split_moments(table)
    remaining_slots = {
        name: features.slots_without(columns) for name, columns in groups.items()
    }
    rows = [
        (
            name,
            len(slots),
            _compute_test_rmse(moments.train, moments.test, penalty, mix, slots),
        )
        for name, slots in remaining_slots.items()
    ]
    return create_local_dataframe(
        table.spark, rows, "left_out string, feature_count int, test_rmse double"
    )


def backtest_years(
    table: ModellingTable, penalty: float = 1.0, mix: float = RIDGE
) -> DataFrame:
    """Evaluate each year with a model fitted on all prior years, ignoring the train/test split."""
    group_key = F.col("flight_year")
    moments_by_year = linear_moments(
        table.rows, group_key, table.settings.label, linear_features(table)
    )
    rows, train = [], EMPTY_MOMENTS
    for year in sorted(moments_by_year):
        test = moments_by_year[year]
        if train.count:
            fit = fit_elastic_net(train, penalty, mix)
            metrics = fit.rmse(test), fit.bias(test), fit_mean(train).rmse(test)
            rows.append((year, train.count, test.count, *metrics))
        train += test
    schema = (
        "flight_year int, train_rows bigint, test_rows bigint, rmse double, bias double,"
        " naive_rmse double"
    )
    return create_local_dataframe(table.spark, rows, schema)


def compute_learning_curve(
    table: ModellingTable,
    percents: Sequence[int] = (10, 20, 50, 100),
    penalty: float = 1.0,
    mix: float = RIDGE,
) -> DataFrame:
    """Return the training and test RMSE for nested training subsets of increasing size."""
    settings = table.settings
    cutoffs = sorted({*percents, 100})
    # Group each row by the index of the first cutoff that includes it; test rows get len(cutoffs).
    cutoff_indicators = (
        f"int(100 * split_bucket >= {settings.train_percent * cutoff})"
        for cutoff in cutoffs
    )
    group_key = F.expr(" + ".join(cutoff_indicators))
    group_moments = linear_moments(
        table.rows, group_key, settings.label, linear_features(table)
    )
    test = group_moments.get(len(cutoffs), EMPTY_MOMENTS)
    rows = []
    for percent in percents:
        train = merge_moments(
            moments
            for index, moments in group_moments.items()
            if index <= cutoffs.index(percent)
        )
        errors = (
            _compute_test_rmse(train, eval_set, penalty, mix)
            for eval_set in (train, test)
        )
        rows.append((percent, train.count, *errors))
    schema = "train_percent int, train_rows bigint, train_rmse double, test_rmse double"
    return create_local_dataframe(table.spark, rows, schema)


def compute_errors_by_split_seed(
    table: ModellingTable,
    seeds: Sequence[int] = (1, 2, 3, 4, 5),
    penalty: float = 0.1,
    mix: float = LASSO,
) -> DataFrame:
    """Return the test RMSE for each train/test split seed.

    Rows are grouped by a bitmask with one bit per seed. Use only a few seeds, since each one
    doubles the number of groups.
    """
    settings = table.settings
    train_mask = sum(
        (key_bucket(seed) < settings.train_percent).cast("int") * (1 << bit)
        for bit, seed in enumerate(seeds)
    )
    moments_by_mask = linear_moments(
        table.rows, train_mask, settings.label, linear_features(table)
    )
    rows = []
    for bit, seed in enumerate(seeds):
        train = merge_moments(
            moments for mask, moments in moments_by_mask.items() if mask >> bit & 1
        )
        test = merge_moments(
            moments for mask, moments in moments_by_mask.items() if not mask >> bit & 1
        )
        naive_rmse = fit_mean(train).rmse(test) if train.count else None
        test_rmse = _compute_test_rmse(train, test, penalty, mix)
        rows.append((seed, train.count, test.count, test_rmse, naive_rmse))
    schema = "split_seed int, train_rows bigint, test_rows bigint, test_rmse double, naive_rmse double"
    return create_local_dataframe(table.spark, rows, schema)
