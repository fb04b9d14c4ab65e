"""Data profiling queries for the label and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlag.columns import SCHEDULED_TIME_FIELDS, CONTINUOUS_FEATURES, MODELLING_COLUMNS
from airlag.operators.preparation import (
    clean_flights,
    deduplicate_departures,
    get_scorable_flights,
)
from airlag.operators.split import hash_split, filter_train_rows
from airlag.plans import sql
from airlag.plans.inputs import (
    load_clean_history,
    read_flights_and_airports,
    load_indexed_history,
)
from airlag.reports import profiles
from airlag.settings import STANDARD
from airlag.sources.tables import read_table

DELAY_PROBABILITIES = (0.05, 0.25, 0.5, 0.75, 0.95, 0.99)

# Exclude scheduled times: new flights are later than all history, so their drift is uninformative.
DRIFT_FEATURES = tuple(
    name for name in CONTINUOUS_FEATURES if name not in SCHEDULED_TIME_FIELDS
)


def baseline_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of arrival delay, which is the baseline error."""
    return profiles.compute_label_stddev(load_clean_history(spark, data_dir))


BASELINE_STDDEV_SQL = f"""
SELECT count(*) AS row_count, stddev_samp(arrdelay) AS baseline FROM {sql.CLEAN}
"""


def delay_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline delay statistics over a cube of month, weekday and carrier."""
    categories = ("month", "dayofweek", "uniquecarrier")
    return profiles.summarize_delay_by_category(
        load_clean_history(spark, data_dir), categories
    )


DELAY_BY_CATEGORY_SQL = f"""
SELECT month, dayofweek, uniquecarrier, count(*) AS row_count, avg(arrdelay) AS mean_delay,
       stddev_samp(arrdelay) AS stddev_delay
FROM {sql.CLEAN} GROUP BY CUBE (month, dayofweek, uniquecarrier) HAVING count(*) > 0
"""


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each modelling column by train/test split to detect outliers and imbalance."""
    flights = load_indexed_history(spark, data_dir).rows
    return profiles.summarize_columns(flights, "split_name", MODELLING_COLUMNS)


FEATURE_SUMMARY_SQL = f"""
SELECT if(trains, 'train', 'test') AS split_name, column_name, count(*) AS row_count,
       avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
       min(value) AS min_value, max(value) AS max_value
FROM {sql.INDEXED} UNPIVOT (value FOR column_name IN ({sql.MODELLING_COLUMNS})) GROUP BY ALL
"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the label and continuous features to find strong predictors and collinear pairs."""
    return profiles.compute_correlations(
        load_clean_history(spark, data_dir), "arrdelay", CONTINUOUS_FEATURES
    )


FEATURE_CORRELATIONS_SQL = f"""
WITH ranked AS MATERIALIZED (
    SELECT row_no, name, value,
           rank() OVER (PARTITION BY name ORDER BY value)
               + (count(*) OVER (PARTITION BY name, value) - 1) / 2 AS place
    FROM (SELECT *, row_number() OVER () AS row_no FROM {sql.CLEAN})
    UNPIVOT (value FOR name IN (arrdelay, {", ".join(CONTINUOUS_FEATURES)}))
),
measured AS (
    SELECT a.name AS column_a, b.name AS column_b,
           nullif(corr(a.value, b.value), 'NaN') AS pearson,
           nullif(corr(a.place, b.place) FILTER ('arrdelay' IN (a.name, b.name)), 'NaN') AS spearman
    FROM ranked a JOIN ranked b ON a.row_no = b.row_no AND a.name < b.name GROUP BY ALL
),
names AS (SELECT unnest({["arrdelay", *CONTINUOUS_FEATURES]}) AS name)
SELECT *
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names a JOIN names b ON a.name < b.name)
LEFT JOIN measured USING (column_a, column_b)
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI), new departures versus history."""
    flights, airports = read_flights_and_airports(spark, data_dir)
    new_flights = get_scorable_flights(
        deduplicate_departures(read_table(spark, data_dir, "departures")), airports
    )
    return profiles.compute_population_stability(
        clean_flights(flights, airports), new_flights, DRIFT_FEATURES
    )


FEATURE_DRIFT_SQL = f"""
WITH observed AS MATERIALIZED (
    SELECT is_new, feature, value
    FROM (
        SELECT *, false AS is_new FROM {sql.CLEAN}
        UNION ALL BY NAME SELECT *, true AS is_new FROM {sql.SCORABLE_DEPARTURES}
    ) UNPIVOT (value FOR feature IN ({", ".join(DRIFT_FEATURES)}))
),
sides AS (
    SELECT feature, list(value ORDER BY value) FILTER (NOT is_new) AS sorted,
           count(*) FILTER (NOT is_new) AS history_rows, count(*) FILTER (is_new) AS new_rows,
           avg(value) FILTER (NOT is_new) AS history_mean, avg(value) FILTER (is_new) AS new_mean
    FROM observed GROUP BY feature HAVING history_rows > 0 AND new_rows > 0
),
cut AS (
    SELECT * EXCLUDE (sorted),
           list_distinct([sorted[(k * history_rows + 9) // 10] FOR k IN range(1, 10)]) AS edges
    FROM sides
),
binned AS (
    SELECT feature, is_new, len([edge FOR edge IN edges IF edge < value]) AS bin
    FROM observed JOIN cut USING (feature)
),
shares AS (
    SELECT feature, bin_count, history_mean, new_mean,
           (count(*) FILTER (NOT is_new) + 0.5) / (history_rows + 0.5 * bin_count) AS history_share,
           (count(*) FILTER (is_new) + 0.5) / (new_rows + 0.5 * bin_count) AS new_share
    FROM (SELECT *, len(edges)::INT + 1 AS bin_count, unnest(range(len(edges) + 1)) AS bin FROM cut)
    LEFT JOIN binned USING (feature, bin)
    GROUP BY feature, bin, bin_count, history_mean, new_mean, history_rows, new_rows
)
SELECT feature, bin_count, history_mean, new_mean,
       sum((new_share - history_share) * ln(new_share / history_share)) AS psi
FROM shares GROUP BY ALL
"""


def delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate delay quantiles, per carrier and overall, to show the long tail."""
    return profiles.compute_carrier_quantiles(
        load_clean_history(spark, data_dir), DELAY_PROBABILITIES
    )


def feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate equal-frequency bin edges to show how the tree models discretize each feature."""
    train = filter_train_rows(hash_split(load_clean_history(spark, data_dir)))
    return profiles.compute_bin_edges(train, CONTINUOUS_FEATURES, STANDARD.max_bins)


def code_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly distinct counts of carriers, airports, routes, flight numbers and aircraft."""
    return profiles.estimate_code_cardinality(read_table(spark, data_dir, "flights"))
