"""Comparisons of the three trained models with each other and with naive baselines."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.concurrency import run_concurrently
from airlag.jobs.compare import compare_columns, compare_tables
from airlag.jobs.resumable import ResumableComparison
from airlag.jobs.scoring import deploy_best_model, score_with_live_model
from airlag.models.portable import as_pipeline
from airlag.models.training import LINEAR, train_models
from airlag.operators.joins import join_lookup
from airlag.operators.split import hash_split
from airlag.plans import sql
from airlag.plans.inputs import (
    load_clean_history,
    read_flights_and_airports,
    load_training_history,
)
from airlag.reports.accuracy import evaluate_naive_predictors
from airlag.reports.comparison import (
    SUMMARY_COLUMNS,
    compute_errors_by_carrier,
    compute_partial_dependence,
)
from airlag.settings import Settings
from airlag.sources.scratch import materialize, create_scratch_folder
from airlag.sources.tables import read_table


def departure_delay_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models on departure delay, using only features known before departure."""
    comparison = compare_tables(
        *read_flights_and_airports(spark, data_dir), Settings(label="depdelay")
    )
    return comparison.to_frame().select(*SUMMARY_COLUMNS)


def resume_model_comparison(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stop the staged comparison after the linear model, then resume from its checkpoint alone."""
    folder = folder or create_scratch_folder(spark)
    flights, airports = read_flights_and_airports(spark, data_dir)
    first_run = ResumableComparison(spark, folder).run(
        flights, airports, stop_after=LINEAR
    )
    resumed_run = ResumableComparison(spark, folder).run()
    return resumed_run.join(
        first_run.selectExpr("stage", "rmse AS first_run_rmse"), "stage", "left"
    )


def model_errors_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test errors of the three models for each carrier."""
    table = load_training_history(spark, data_dir)
    return compute_errors_by_carrier(
        table.test, train_models(table), table.settings.label
    )


def model_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's partial dependence on departure delay and on taxi time."""
    table = load_training_history(spark, data_dir)
    return compute_partial_dependence(table.test, train_models(table))


def best_model_scores_departures(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deploy the best model, reload it and score the departed flights."""
    flights, airports = read_flights_and_airports(spark, data_dir)
    folder = folder or create_scratch_folder(spark)
    deploy_best_model(flights, airports, folder)
    departures = read_table(spark, data_dir, "departures")
    return score_with_live_model(departures, airports, folder, folder)


def own_columns_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models on derived columns, predicting the delay added after gate departure."""
    flights = load_training_history(spark, data_dir).rows
    features = flights.selectExpr(
        "*", "arrdelay - depdelay AS minutes_lost", "destlong - originlong AS eastward"
    )
    centering_specs = {
        "taxi_excess": ("taxiout", "origin"),
        "slack": ("crselapsedtime", "origin", "dest"),
    }
    for name, (measure, *keys) in centering_specs.items():
        means = materialize(flights.groupBy(*keys).agg(F.avg(measure).alias(name)))
        features = join_lookup(features, means, keys).withColumn(
            name, F.col(measure) - F.col(name)
        )
    settings = Settings(
        label="minutes_lost",
        numeric=("distance", "eastward", *centering_specs),
        categories=("month", "uniquecarrierint"),
    )
    return (
        compare_columns(features, "flight_id", settings)
        .to_frame()
        .select(*SUMMARY_COLUMNS)
    )


def portable_model_predictions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score the test set with each trained model and with its saved Spark ML pipeline.

    The pipelines are written to FOLDER/MODEL, which must not exist yet.
    """
    table, folder = load_training_history(
        spark, data_dir
    ), folder or create_scratch_folder(spark)
    models = train_models(table)

    def round_trip_and_score(name: str) -> DataFrame:
        as_pipeline(models[name], table.carriers).save(f"{folder}/{name}")
        scored = (
            models[name]
            .score(table.test, "trained_prediction")
            .drop("uniquecarrierint")
        )
        rescored = PipelineModel.load(f"{folder}/{name}").transform(scored)
        return rescored.select(
            "flight_id",
            F.lit(name).alias("model"),
            "arrdelay",
            "trained_prediction",
            "prediction",
        )

    return reduce(
        DataFrame.union, run_concurrently(spark, round_trip_and_score, models).values()
    )


def naive_predictor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test errors of naive predictors, fairer baselines than the standard deviation."""
    return evaluate_naive_predictors(hash_split(load_clean_history(spark, data_dir)))


NAIVE_PREDICTOR_SCORES_SQL = f"""
WITH predicted AS (
    SELECT trains, arrdelay, depdelay, 0 AS on_time,
           avg(arrdelay) FILTER (trains) OVER () AS overall_mean,
           coalesce(avg(arrdelay) FILTER (trains) OVER (PARTITION BY uniquecarrier), overall_mean)
               AS carrier_mean,
           coalesce(avg(arrdelay) FILTER (trains) OVER (PARTITION BY origin, dest), overall_mean)
               AS route_mean
    FROM {sql.SPLIT}
)
""" + sql.expand_template(
    """
SELECT '@' AS predictor, count(*) AS test_rows, sqrt(avg((@ - arrdelay) ** 2)) AS rmse,
       avg(abs(@ - arrdelay)) AS mae
FROM predicted WHERE NOT trains
""",
    ("on_time", "depdelay", "overall_mean", "carrier_mean", "route_mean"),
    "UNION ALL",
)
