"""Queries that fit, tune and analyze the linear model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.columns import CONTINUOUS_FEATURES
from airlag.models.elastic_net import LASSO, RIDGE
from airlag.models.fallback import predict_with_fallbacks
from airlag.models.linear import tune_linear
from airlag.models.weight_table import model_to_weight_rows
from airlag.operators.preparation import deduplicate_departures
from airlag.operators.split import hash_split
from airlag.plans import sql
from airlag.plans.inputs import load_clean_history, load_indexed_history
from airlag.reports import linear_studies, small_models
from airlag.settings import STANDARD
from airlag.sources.scratch import create_scratch_folder
from airlag.sources.store import store_table
from airlag.sources.tables import read_table


def tuned_lasso_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the lasso penalty by cross-validation and score the test set."""
    table = load_indexed_history(spark, data_dir)
    model = tune_linear(table)
    penalty = F.lit(model.penalty).alias("reg_param")
    return model.score(table.test).select(
        "flight_id", "arrdelay", "prediction", penalty
    )


def publish_lasso_weights(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the tuned lasso to `model_weights`; scoring queries accept the folder as `weights`."""
    table = load_indexed_history(spark, data_dir)
    weight_rows = model_to_weight_rows(
        spark, "tuned_lasso", tune_linear(table), table.carriers
    )
    return store_table(
        weight_rows, folder or create_scratch_folder(spark), "model_weights"
    )


def fallback_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every departed flight, using fallback models when features are missing."""
    departures = deduplicate_departures(read_table(spark, data_dir, "departures"))
    airports = read_table(spark, data_dir, "airports")
    return predict_with_fallbacks(
        departures, airports, load_indexed_history(spark, data_dir)
    )


def lasso_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lasso weights at each penalty to show which features are selected."""
    table = load_indexed_history(spark, data_dir)
    return linear_studies.compute_regularization_path(table, STANDARD.penalties, LASSO)


def ridge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's weight in a ridge regression of arrival delay with penalty 1."""
    table = load_indexed_history(spark, data_dir)
    return linear_studies.compute_regularization_path(table, [1.0], RIDGE).drop(
        "reg_param"
    )


def penalty_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation error per lasso penalty and fold, and identify the best penalty."""
    return linear_studies.fold_errors(load_indexed_history(spark, data_dir))


def elastic_net_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation error for each elastic net mixing ratio and penalty."""
    return linear_studies.tune_elastic_net(load_indexed_history(spark, data_dir))


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lasso's test error with each feature group removed in turn."""
    return linear_studies.ablate_groups(load_indexed_history(spark, data_dir))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model on each year after training on all earlier years."""
    return linear_studies.backtest_years(load_indexed_history(spark, data_dir))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors for increasing fractions of the training set to show if more data helps."""
    return linear_studies.compute_learning_curve(load_indexed_history(spark, data_dir))


def repeated_split_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the test error varies across five train/test split seeds."""
    return linear_studies.compute_errors_by_split_seed(
        load_indexed_history(spark, data_dir)
    )


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a small linear model with five steps of forward feature selection."""
    return small_models.run_forward_selection(
        hash_split(load_clean_history(spark, data_dir))
    )


def single_feature_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a univariate lasso per continuous feature, showing which penalty eliminates it."""
    return small_models.screen_features(hash_split(load_clean_history(spark, data_dir)))


SINGLE_FEATURE_LASSO_SQL = f"""
WITH points AS MATERIALIZED (
    SELECT trains, arrdelay, feature, value
    FROM {sql.SPLIT} UNPIVOT (value FOR feature IN ({", ".join(CONTINUOUS_FEATURES)}))
),
fitted AS (
    SELECT feature, avg(value) AS mean_value, avg(arrdelay) AS mean_delay, stddev_pop(value) AS s,
           covar_pop(value, arrdelay) / nullif(s, 0) AS z
    FROM points WHERE trains GROUP BY feature
),
lines AS (
    SELECT feature, reg_param,
           if(s = 0, 0, sign(z) * greatest(abs(z) - reg_param, 0) / s) AS slope,
           mean_delay - slope * mean_value AS intercept
    FROM (
        SELECT feature, unnest([0.1, 1, 10]::DOUBLE[]) AS reg_param
        FROM (SELECT unnest({list(CONTINUOUS_FEATURES)}) AS feature)
    ) LEFT JOIN fitted USING (feature)
)
SELECT lines.*, sqrt(avg((intercept + slope * value - arrdelay) ** 2)) AS test_rmse
FROM lines LEFT JOIN (SELECT * FROM points WHERE NOT trains) USING (feature) GROUP BY ALL
"""


def per_origin_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress arrival delay on departure delay and taxi time for each origin airport."""
    return small_models.regress_per_group(
        hash_split(load_clean_history(spark, data_dir))
    )


PER_ORIGIN_REGRESSION_SQL = f"""
WITH split AS MATERIALIZED {sql.SPLIT},
taxi_on_delay AS (
    SELECT origin, regr_slope(taxiout, depdelay) AS taxi_slope
    FROM split WHERE trains GROUP BY origin
    HAVING count(*) >= 30 AND count(DISTINCT depdelay) > 1 AND count(DISTINCT taxiout) > 1
       AND corr(depdelay, taxiout) ** 2 <= 0.999999
),
planes AS (
    SELECT origin, regr_slope(arrdelay, taxiout - taxi_slope * depdelay) AS taxiout_weight,
           regr_slope(arrdelay, depdelay) - taxiout_weight * taxi_slope AS depdelay_weight,
           avg(arrdelay) - depdelay_weight * avg(depdelay) - taxiout_weight * avg(taxiout)
               AS intercept
    FROM split JOIN taxi_on_delay USING (origin) WHERE trains GROUP BY origin, taxi_slope
)
SELECT origin, count(*) FILTER (trains) AS train_rows, count(*) FILTER (NOT trains) AS test_rows,
       intercept, depdelay_weight, taxiout_weight,
       sqrt(avg((intercept + depdelay_weight * depdelay + taxiout_weight * taxiout - arrdelay) ** 2)
            FILTER (NOT trains)) AS test_rmse
FROM split LEFT JOIN planes USING (origin) GROUP BY ALL
"""
