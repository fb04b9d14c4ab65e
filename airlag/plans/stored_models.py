"""Scoring and evaluation queries for the linear models in the `model_weights` table.

If `weights` is set, queries use the models that `publish_lasso_weights` wrote to that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlag.columns import MODELLING_COLUMNS
from airlag.jobs.scoring import score_with_weights
from airlag.operators.preparation import clean_flights, get_required_inputs
from airlag.operators.split import hash_split
from airlag.plans import sql
from airlag.plans.inputs import (
    load_clean_history,
    read_flights_and_airports,
    model_weights,
    score_history,
    load_stored_models,
)
from airlag.reports import accuracy, bootstrap
from airlag.sources.scratch import materialize, create_scratch_folder
from airlag.sources.tables import read_table


def score_departures(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    weights: str | None = None,
) -> DataFrame:
    """Score new departures with every stored model, write the predictions and read them back."""
    input_dfs = (
        read_table(spark, data_dir, name) for name in ("departures", "airports")
    )
    weights_df = model_weights(spark, data_dir, weights)
    return score_with_weights(
        *input_dfs, weights_df, folder or create_scratch_folder(spark)
    )


SCORE_DEPARTURES_SQL = f"""
SELECT flight_id, model_name, prediction FROM {sql.select_scored(sql.SCORABLE_DEPARTURES)}
"""


def stored_model_metrics(
    spark: SparkSession, data_dir: str, weights: str | None = None
) -> DataFrame:
    """Compute each stored model's error metrics and the naive baseline on the full history."""
    return accuracy.compute_overall_metrics(score_history(spark, data_dir, weights))


STORED_MODEL_METRICS_SQL = f"""
SELECT model_name, count(*) AS row_count, sqrt(avg(miss ** 2)) AS rmse, avg(abs(miss)) AS mae,
       avg(miss) AS bias, 1 - avg(miss ** 2) / nullif(var_pop(arrdelay), 0) AS r2,
       stddev_samp(arrdelay) AS baseline
FROM {sql.SCORED} GROUP BY model_name
"""


def errors_by_segment(
    spark: SparkSession, data_dir: str, weights: str | None = None
) -> DataFrame:
    """Compute each stored model's RMSE and bias by carrier, airport and period."""
    return accuracy.compute_segment_errors(score_history(spark, data_dir, weights))


ERRORS_BY_SEGMENT_SQL = f"""
SELECT model_name, segment, segment_value, count(*) AS row_count, sqrt(avg(miss ** 2)) AS rmse,
       avg(miss) AS bias
FROM (
    SELECT model_name, miss,
           unnest(['uniquecarrier', 'origin', 'dest', 'year', 'month', 'all']) AS segment,
           unnest([uniquecarrier, origin, dest, flight_year::TEXT, month::INT::TEXT, 'all'])
               AS segment_value
    FROM {sql.SCORED}
)
GROUP BY ALL
"""


def prediction_calibration(
    spark: SparkSession, data_dir: str, weights: str | None = None
) -> DataFrame:
    """Compare mean predicted and actual delay per stored model and prediction bin."""
    return accuracy.compute_calibration(score_history(spark, data_dir, weights))


PREDICTION_CALIBRATION_SQL = f"""
SELECT model_name, floor(prediction / 10) * 10 AS band_start, count(*) AS row_count,
       avg(prediction) AS mean_prediction, avg(arrdelay) AS mean_delay, sqrt(avg(miss ** 2)) AS rmse
FROM {sql.SCORED} GROUP BY ALL
"""


def worst_misses(
    spark: SparkSession, data_dir: str, weights: str | None = None
) -> DataFrame:
    """Return the ten largest absolute errors per stored model and origin airport."""
    return accuracy.find_largest_errors(score_history(spark, data_dir, weights))


WORST_MISSES_SQL = f"""
SELECT model_name, origin,
       row_number() OVER (
           PARTITION BY model_name, origin ORDER BY round(abs(miss), 6) DESC, flight_id, prediction
       )::INT AS miss_rank,
       flight_id, arrdelay, prediction, abs(miss) AS abs_error
FROM {sql.SCORED} QUALIFY miss_rank <= 10
"""


def paired_model_comparison(
    spark: SparkSession, data_dir: str, weights: str | None = None
) -> DataFrame:
    """Compare each pair of stored models using paired per-flight errors."""
    pairs_df = load_stored_models(spark, data_dir, weights).score_pairs(
        load_clean_history(spark, data_dir)
    )
    return accuracy.compute_paired_differences(pairs_df)


PAIRED_MODEL_COMPARISON_SQL = f"""
WITH scored AS MATERIALIZED {sql.SCORED}
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS row_count,
       avg(a.miss ** 2 - b.miss ** 2) AS mean_difference,
       stddev_samp(a.miss ** 2 - b.miss ** 2) / sqrt(count(*)) AS std_error,
       count(*) FILTER (abs(b.miss) - abs(a.miss) > 1e-9) AS a_wins,
       count(*) FILTER (abs(a.miss) - abs(b.miss) > 1e-9) AS b_wins
FROM scored a JOIN scored b ON a.row_no = b.row_no AND a.model_name < b.model_name GROUP BY ALL
"""


def late_flight_detection(
    spark: SparkSession, data_dir: str, weights: str | None = None
) -> DataFrame:
    """Evaluate each stored model as a classifier for arrival delays of at least 15 minutes."""
    return accuracy.evaluate_late_classification(
        score_history(spark, data_dir, weights)
    )


LATE_FLIGHT_DETECTION_SQL = f"""
WITH ranked AS (
    SELECT model_name, arrdelay >= 15 AS late, score >= 15 AS flagged,
           rank() OVER (PARTITION BY model_name ORDER BY score)
               + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS place
    FROM (SELECT *, round(prediction, 6) AS score FROM {sql.SCORED})
)
SELECT model_name,
       count(*) FILTER (flagged AND late) AS true_positives,
       count(*) FILTER (flagged AND NOT late) AS false_positives,
       count(*) FILTER (NOT flagged AND late) AS false_negatives,
       count(*) FILTER (NOT flagged AND NOT late) AS true_negatives,
       (avg(place) FILTER (late) - (count(*) FILTER (late) + 1) / 2)
           / nullif(count(*) FILTER (NOT late), 0) AS auc
FROM ranked GROUP BY model_name
"""


def prediction_intervals(
    spark: SparkSession, data_dir: str, weights: str | None = None
) -> DataFrame:
    """Compute a 90% prediction interval and its test coverage per stored model and carrier."""
    required_columns = ["split_name", *get_required_inputs(MODELLING_COLUMNS)]
    split_df = materialize(
        hash_split(load_clean_history(spark, data_dir)).select(*required_columns)
    )
    return accuracy.compute_residual_intervals(
        load_stored_models(spark, data_dir, weights).score(split_df)
    )


def rmse_bootstrap_interval(
    spark: SparkSession, data_dir: str, weights: str | None = None
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each stored model's RMSE."""
    flights_df, airports_df = read_flights_and_airports(spark, data_dir)
    clean_df = clean_flights(
        flights_df,
        bootstrap.number_duplicate_airports(airports_df),
        keep=bootstrap.PAIRING_KEY,
    )
    scored_df = load_stored_models(spark, data_dir, weights).score(clean_df)
    return bootstrap.compute_rmse_intervals(scored_df, bootstrap.PAIRING_KEY)
