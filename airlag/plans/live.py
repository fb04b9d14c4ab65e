"""Queries that run the streaming jobs on a data folder until all available data is processed.

When rerun with the same `folder`, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlag.operators.carriers import index_carriers
from airlag.plans import sql
from airlag.plans.inputs import model_weights
from airlag.sources.scratch import create_scratch_folder
from airlag.sources.tables import read_table, stream_table
from airlag.streaming import departures, labels, retraining, running_fits


def stream_score_departures(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    weights: str | None = None,
) -> DataFrame:
    """Score each departure with the `all_inputs` model, or report why it cannot be scored."""
    job = departures.score_arriving_departures(
        stream_table(spark, data_dir, "departures"),
        read_table(spark, data_dir, "airports"),
        model_weights(spark, data_dir, weights),
        "all_inputs",
        folder or create_scratch_folder(spark),
    )
    return job.catch_up().read(departures.SCORES)


STREAM_SCORE_DEPARTURES_SQL = f"""
WITH predictions AS (
    SELECT flight_id, avg(prediction) AS prediction
    FROM {sql.select_scored(sql.SCORABLE_DEPARTURES)} WHERE model_name = 'all_inputs' GROUP BY flight_id
)
SELECT flight_id, takeoff_at,
       CASE WHEN NOT EXISTS (FROM airports WHERE iata = origin)
              OR NOT EXISTS (FROM airports WHERE iata = dest) THEN 'unlisted_airport'
            WHEN flight_id IN (SELECT flight_id FROM {sql.SCORABLE_DEPARTURES}) THEN 'scored'
            ELSE 'incomplete' END AS status,
       prediction
FROM {sql.DEPARTURES} LEFT JOIN predictions USING (flight_id)
"""


def stream_input_monitor(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report unknown carriers, unlisted airports and mean delays per sliding take-off window."""
    job = departures.monitor_inputs(
        stream_table(spark, data_dir, "departures"),
        index_carriers(read_table(spark, data_dir, "flights")),
        read_table(spark, data_dir, "airports"),
        folder or create_scratch_folder(spark),
    )
    count_columns = ("flight_count", "unknown_carrier", "unlisted_airport")
    windows = job.catch_up().read(departures.WINDOWS)
    return windows.select(
        "window_start", *count_columns, "mean_depdelay", "mean_taxiout"
    )


STREAM_INPUT_MONITOR_SQL = f"""
WITH windowed AS (
    SELECT *, to_timestamp((floor(epoch(takeoff_at) / 21600) - unnest(range(4))) * 21600)
                  AS window_start,
           NOT EXISTS (FROM airports WHERE iata = origin)
               OR NOT EXISTS (FROM airports WHERE iata = dest) AS unlisted
    FROM {sql.DEPARTURES} LEFT JOIN {sql.CARRIERS} USING (uniquecarrier)
    WHERE takeoff_at IS NOT NULL
)
SELECT window_start, count(*) AS flight_count,
       count(*) FILTER (uniquecarrierint IS NULL) AS unknown_carrier,
       count(*) FILTER (unlisted) AS unlisted_airport,
       avg({sql.parse_number("depdelay")}) AS mean_depdelay, avg({sql.parse_number("taxiout")}) AS mean_taxiout
FROM windowed GROUP BY window_start
"""


def stream_label_departures(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Label each departed flight with the delay from its latest arrival message."""
    job = labels.label_departures(
        stream_table(spark, data_dir, "departures"),
        stream_table(spark, data_dir, "arrivals"),
        folder or create_scratch_folder(spark),
    )
    departure_columns = (
        "takeoff_at",
        "uniquecarrier",
        "origin",
        "dest",
        "depdelay",
        "taxiout",
    )
    flights = labels.get_departed_flights(job.catch_up().read(labels.LIVE_FLIGHTS))
    return flights.select("flight_id", *departure_columns, "message_id", "arrdelay")


STREAM_LABEL_DEPARTURES_SQL = f"""
SELECT flight_id, takeoff_at, uniquecarrier, origin, dest, {sql.parse_number("depdelay")} AS depdelay,
       {sql.parse_number("taxiout")} AS taxiout, message_id, {sql.parse_number("arrdelay")} AS arrdelay
FROM {sql.DEPARTURES} LEFT JOIN (
    SELECT DISTINCT ON (flight_id) flight_id, message_id, arrdelay
    FROM arrivals ORDER BY flight_id, reported_at DESC, message_id DESC
) USING (flight_id)
"""


def stream_daily_model_error(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    weights: str | None = None,
) -> DataFrame:
    """Track each stored model's error by take-off day as actual arrival delays are received."""
    job = labels.track_daily_errors(
        stream_table(spark, data_dir, "departures"),
        stream_table(spark, data_dir, "arrivals"),
        read_table(spark, data_dir, "airports"),
        model_weights(spark, data_dir, weights),
        folder or create_scratch_folder(spark),
    )
    metrics = ("scored_rows", "labelled_rows", "rmse", "bias")
    return (
        job.catch_up()
        .read(labels.DAILY_ERRORS)
        .select("model_name", "takeoff_day", *metrics)
    )


STREAM_DAILY_MODEL_ERROR_SQL = f"""
SELECT model_name, make_timestamp(epoch_us(takeoff_at))::DATE AS takeoff_day,
       count(*) AS scored_rows, count(arrdelay) AS labelled_rows,
       sqrt(avg((prediction - arrdelay) ** 2)) AS rmse, avg(prediction - arrdelay) AS bias
FROM {sql.select_scored(sql.SCORABLE_DEPARTURES)}
JOIN (SELECT flight_id, arrdelay FROM ({STREAM_LABEL_DEPARTURES_SQL})) USING (flight_id)
WHERE takeoff_at IS NOT NULL GROUP BY ALL
"""


def stream_running_baseline(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update the naive baseline, overall and per carrier, as flight records arrive."""
    job = running_fits.track_baseline(
        stream_table(spark, data_dir, "flights"),
        read_table(spark, data_dir, "airports"),
        folder or create_scratch_folder(spark),
    )
    return job.catch_up().read(running_fits.BASELINES).drop("scatter")


STREAM_RUNNING_BASELINE_SQL = f"""
SELECT uniquecarrier, count(*) AS row_count, avg(arrdelay) AS mean_delay,
       stddev_samp(arrdelay) AS baseline
FROM {sql.CLEAN} GROUP BY ROLLUP (uniquecarrier) HAVING count(*) > 0
"""


def stream_refit_ridge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally refit a ridge model on all flights so far without rereading earlier batches."""
    job = running_fits.refit_ridge(
        stream_table(spark, data_dir, "flights"),
        read_table(spark, data_dir, "airports"),
        folder or create_scratch_folder(spark),
    )
    return job.catch_up().read(running_fits.WEIGHTS)


def stream_retrain_and_promote(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Retrain on live flights and return the champion/challenger evaluation results."""
    job = retraining.retrain_and_promote(
        stream_table(spark, data_dir, "departures"),
        stream_table(spark, data_dir, "arrivals"),
        read_table(spark, data_dir, "flights"),
        read_table(spark, data_dir, "airports"),
        folder or create_scratch_folder(spark),
    )
    return job.catch_up().read(retraining.CONTESTS)
