"""Tests for the linear models and their experiments against brute-force and MLlib references."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pytest import approx
from airlag.models import linear
from airlag.models.elastic_net import fit_elastic_net
from airlag.operators.moments import (
    Moments,
    compute_grouped_moments,
    compute_moments,
    merge_moments,
)
from airlag.plans.catalog import QUERIES
from airlag.plans.inputs import load_indexed_history, load_stored_models
from airlag.sources.local import create_local_dataframe
from tests.support.compare import assert_same_rows
from tests.support.flights import append_parquet_files, make_flight
from tests.support.regression import md5_buckets

PENALTIES = (0.1, 1.0, 10.0)
INDICATOR_SLOTS = {
    "dayofweek": range(10, 17),
    "month": range(17, 29),
    "uniquecarrier": range(29, 999),
}


@pytest.fixture
def run(spark, awkward_dir):
    return lambda name: QUERIES[name](spark, awkward_dir).collect()


def extract_weights(rows):
    return np.array([row.weight for row in sorted(rows, key=lambda row: row.slot)])


@pytest.mark.parametrize("categories", [0, 1, 2, 3])
def test_moments_match_one_hot_encoded_reference(spark, categories):
    rng = np.random.default_rng(categories)
    values = np.column_stack([rng.normal(3, 2, (300, 2)), rng.integers(0, 5, (300, 4))])
    df = create_local_dataframe(
        spark, values.tolist(), ", ".join(f"{name} double" for name in "xyabck")
    )
    widths = [4, 2, 7][:categories]
    grouped_moments = compute_grouped_moments(
        df, F.col("k").cast("int"), ["x", "y"], dict(zip("abc", widths))
    )

    indicators = (
        values[:, [2 + i]] == np.arange(width) for i, width in enumerate(widths)
    )
    encoded = np.column_stack([values[:, :2], *indicators])
    for moments, subset in (
        (grouped_moments[1], encoded[values[:, 5] == 1]),
        (merge_moments(grouped_moments.values()), encoded),
    ):
        assert moments.count == len(subset)
        assert moments.mean == approx(subset.mean(axis=0))
        num_cov_rows = 2 + sum(widths[:-1])
        assert moments.covariance == approx(
            np.cov(subset.T, bias=True)[:num_cov_rows], abs=1e-12
        )
        assert moments.stddev == approx(subset.std(axis=0), abs=1e-12)
        for weights in rng.normal(size=(20, encoded.shape[1])):
            assert moments.variance_of(weights) == approx(
                np.var(subset @ weights), rel=1e-12
            )


def test_stddev_is_stable_for_large_offsets_and_zero_for_constants(spark):
    df = spark.range(20_000).selectExpr(
        "1e12 + id % 2 AS far", "0.1D AS constant", "id"
    )
    moments = merge_moments(
        compute_grouped_moments(df, F.expr("int(id % 3)"), ["far", "constant"]).values()
    )
    assert moments.stddev[0] == approx(0.5, rel=1e-6)
    assert moments.stddev[1] == 0


@pytest.mark.parametrize("mix", [0.0, 0.4, 1.0])
def test_elastic_net_matches_mllib(spark, mix):
    feature_exprs = (
        "sin(id) AS a",
        "40 * cos(id * 3) + 9 * sin(id) AS b",
        "double(id % 2) AS c",
    )
    df = spark.range(400).selectExpr(
        *feature_exprs, "5 + 8 * a - 0.1 * b + sin(b) AS y"
    )
    fit = fit_elastic_net(compute_moments(df, ["y", "a", "b", "c"]), 0.5, mix)
    estimator = LinearRegression(
        labelCol="y", regParam=0.5, elasticNetParam=mix, tol=1e-12
    )
    mllib_model = estimator.fit(
        df.withColumn("features", array_to_vector(F.array("a", "b", "c")))
    )
    assert [fit.intercept, *fit.weights] == approx(
        [mllib_model.intercept, *mllib_model.coefficients], abs=1e-5
    )


@pytest.mark.parametrize(
    "rows", [12, 400], ids=["fewer rows than features", "many rows"]
)
@pytest.mark.parametrize("outlier", [0, 1e7])
@pytest.mark.parametrize(
    "kept", [3, 23], ids=["indicators apart", "all variables alike"]
)
def test_lasso_is_optimal_with_collinear_features(rows, outlier, kept):
    rng = np.random.default_rng(rows)
    time = rng.uniform(0, 6e8, rows)
    category = rng.integers(0, 20, (rows, 1))
    x = np.column_stack(
        [time, time + rng.normal(0, 2e4, rows), category == np.arange(20)]
    )
    y = (
        1e-8 * time
        + category[:, 0]
        + rng.normal(0, 5, rows)
        + outlier * (np.arange(rows) == 0)
    )
    data = np.column_stack([y, x])
    moments = Moments(rows, data.mean(axis=0), np.cov(data.T, bias=True)[:kept] * rows)
    fit = fit_elastic_net(moments, penalty=0.1, mix=1.0)

    # KKT conditions: |gradient| <= penalty for every feature, with equality for nonzero weights.
    non_constant = x.std(axis=0) > 0
    standardized = (x - x.mean(axis=0))[:, non_constant] / x.std(axis=0)[non_constant]
    neg_gradient = standardized.T @ (y - fit.intercept - x @ fit.weights) / rows
    signs = np.sign(fit.weights[non_constant])
    tolerance = (
        1e-10 + 8 * np.finfo(float).eps * np.abs(fit.weights * x.std(axis=0)).sum()
    )
    assert np.abs(neg_gradient).max() <= 0.1 + tolerance
    assert neg_gradient[signs != 0] == approx(0.1 * signs[signs != 0], abs=tolerance)


def test_published_weights_reproduce_trained_model_predictions(
    spark, awkward_dir, tmp_path
):
    QUERIES["publish_lasso_weights"](spark, awkward_dir, str(tmp_path))
    metrics_df = QUERIES["stored_model_metrics"](
        spark, awkward_dir, weights=str(tmp_path)
    )
    assert [row.model_name for row in metrics_df.collect()] == ["tuned_lasso"]
    published_models = load_stored_models(spark, awkward_dir, str(tmp_path))
    rescored_df = published_models.score(load_indexed_history(spark, awkward_dir).test)
    expected_df = QUERIES["tuned_lasso_predictions"](spark, awkward_dir).drop(
        "reg_param"
    )
    assert_same_rows(rescored_df.select(*expected_df.columns), expected_df)


def test_selection_stops_when_only_constant_or_redundant_features_are_left(
    spark, tables, tmp_path
):
    flights = [
        make_flight(n, depdelay=str(n), taxiout=str(2 * n + 1), arrdelay=str(n + n % 3))
        for n in range(60)
    ]
    data_dir = append_parquet_files(
        tmp_path, {"flights": flights, "airports": tables["airports"]}
    )
    rows = QUERIES["forward_feature_selection"](spark, data_dir).collect()
    assert [row.feature for row in rows] == ["depdelay"]


@pytest.mark.parametrize("count", [0, 40], ids=["no flights", "constant label"])
def test_ridge_handles_empty_input_and_constant_label(spark, tables, tmp_path, count):
    flights = [record | {"arrdelay": "0.3"} for record in tables["flights"][:count]]
    data_dir = append_parquet_files(
        tmp_path, {"flights": flights, "airports": tables["airports"]}
    )
    weights = extract_weights(QUERIES["ridge_weights"](spark, data_dir).collect())
    assert weights[:1] == approx([0.3] if count else [])
    assert not weights[1:].any()


def test_held_out_labels_do_not_leak_into_training(
    spark, tables, awkward_dir, tmp_path
):
    test_mask = (
        md5_buckets([record["flight_id"] for record in tables["flights"]], 42) >= 70
    )
    flights = [
        (
            record | {"arrdelay": "999"}
            if is_test and record["flight_id"] < 1800
            else record
        )
        for record, is_test in zip(tables["flights"], test_mask)
    ]
    modified_dir = append_parquet_files(
        tmp_path, {"flights": flights, "airports": tables["airports"]}
    )
    original_model = linear.tune_linear(load_indexed_history(spark, awkward_dir))
    retrained_model = linear.tune_linear(load_indexed_history(spark, modified_dir))
    assert retrained_model.penalty == original_model.penalty
    assert retrained_model.weights == approx(original_model.weights)
