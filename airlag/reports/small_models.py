"""Linear models on a few continuous features. Inputs are clean flights with a train/test split."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.models.elastic_net import LASSO, RIDGE, fit_elastic_net
from airlag.models.linear import SplitMoments
from airlag.operators.encoding import LinearFeatures
from airlag.operators.moments import Moments
from airlag.settings import STANDARD, Settings
from airlag.sources.local import create_local_dataframe

# A feature is collinear if the others leave at most this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-6
_TIE_TOLERANCE = 1e-9


def screen_features(split_df: DataFrame, settings: Settings = STANDARD) -> DataFrame:
    """Fit a univariate lasso for each continuous feature and penalty, and report its test RMSE."""
    features = LinearFeatures(settings.target.continuous_features)
    moments = SplitMoments.collect(split_df, features, settings)

    def fit_univariate(slot: int, penalty: float) -> tuple[float | None, ...]:
        if not moments.train.count:
            return None, None, None
        fit = fit_elastic_net(moments.train, penalty, LASSO, slots=[slot])
        return fit.weights[slot], fit.intercept, fit.rmse(moments.test)

    rows = [
        (name, penalty, *fit_univariate(slot, penalty))
        for slot, name in enumerate(features.continuous)
        for penalty in settings.penalties
    ]
    schema = "feature string, reg_param double, slope double, intercept double, test_rmse double"
    return create_local_dataframe(split_df.sparkSession, rows, schema)


def run_forward_selection(
    split_df: DataFrame, max_steps: int = 5, settings: Settings = STANDARD
) -> DataFrame:
    """Greedily add the continuous feature that most reduces the training RMSE at each step.

    Ties are broken by feature order. Constant and collinear features are skipped.
    """
    features = LinearFeatures(settings.target.continuous_features)
    moments = SplitMoments.collect(split_df, features, settings)
    train = moments.train
    selected_slots = []
    rows = []
    while train.count and len(selected_slots) < max_steps:
        fits = {
            slot: fit_elastic_net(
                train, penalty=0.0, mix=RIDGE, slots=[*selected_slots, slot]
            )
            for slot in range(len(features.slots))
            if _unexplained_variance_ratio(train, slot, selected_slots)
            > _COLLINEARITY_TOLERANCE
        }
        if not fits:
            break
        errors = {slot: fit.rmse(train) for slot, fit in fits.items()}
        best_slot = next(
            slot
            for slot in fits
            if errors[slot] <= min(errors.values()) * (1 + _TIE_TOLERANCE)
        )
        selected_slots.append(best_slot)
        test_rmse = fits[best_slot].rmse(moments.test)
        rows.append(
            (
                len(selected_slots),
                features.continuous[best_slot],
                errors[best_slot],
                test_rmse,
            )
        )
    schema = "round_no int, feature string, train_rmse double, test_rmse double"
    return create_local_dataframe(split_df.sparkSession, rows, schema)


def _unexplained_variance_ratio(
    moments: Moments, slot: int, other_slots: Sequence[int]
) -> float:
    """Return the fraction of a feature's variance not explained by the other features."""
    indices = np.array([slot, *other_slots]) + 1
    stddevs = moments.stddev[indices]
    if not stddevs[0]:
        return 0.0
    correlation = moments.covariance[np.ix_(indices, indices)] / np.outer(
        stddevs, stddevs
    )
    cross_correlation = correlation[0, 1:]
    return 1 - cross_correlation @ np.linalg.solve(
        correlation[1:, 1:], cross_correlation
    )


def regress_per_group(
    split_df: DataFrame,
    group_column: str = "origin",
    features: tuple[str, str] = ("depdelay", "taxiout"),
    label: str = "arrdelay",
    min_rows: int = 30,
) -> DataFrame:
    """Fit a two-feature least-squares regression for each group and report its test RMSE.

    The coefficients and RMSE are computed in closed form from the train and test means and
    covariances. These use map-side partial aggregation, so large groups do not cause skew.
    """
    a, b = features
    moments = F.expr(f"""struct(
            count(*) AS n, avg({a}) AS a, avg({b}) AS b, avg({label}) AS y,
            var_pop({a}) AS aa, var_pop({b}) AS bb, var_pop({label}) AS yy,
            covar_pop({a}, {b}) AS ab, covar_pop({a}, {label}) AS ya, covar_pop({b}, {label}) AS yb,
            min({a}) < max({a}) AND min({b}) < max({b}) AS both_vary
        ) AS moments""")
    moments_df = (
        split_df.groupBy(group_column, "split_name")
        .agg(moments)
        .groupBy(group_column)
        .pivot("split_name", ["train", "test"])
        .agg(F.first("moments"))
    )
    determinant = "train.aa * train.bb - train.ab * train.ab"
    is_solvable = (
        f"train.n >= {min_rows} AND train.both_vary"
        f" AND {determinant} >= {_COLLINEARITY_TOLERANCE} * train.aa * train.bb"
    )
    fitted_df = moments_df.withColumn(
        "divisor", F.expr(f"if({is_solvable}, {determinant}, NULL)")
    ).selectExpr(
        "*",
        "try_divide(train.bb * train.ya - train.ab * train.yb, divisor) AS wa",
        "try_divide(train.aa * train.yb - train.ab * train.ya, divisor) AS wb",
    )
    bias = "train.y - test.y + wa * (test.a - train.a) + wb * (test.b - train.b)"
    variance = (
        "test.yy + wa * wa * test.aa + wb * wb * test.bb"
        " + 2 * (wa * wb * test.ab - wa * test.ya - wb * test.yb)"
    )
    return fitted_df.selectExpr(
        group_column,
        "coalesce(train.n, 0) AS train_rows",
        "coalesce(test.n, 0) AS test_rows",
        "train.y - wa * train.a - wb * train.b AS intercept",
        f"wa AS {a}_weight",
        f"wb AS {b}_weight",
        f"sqrt(pow({bias}, 2) + greatest({variance}, 0)) AS test_rmse",
    )
