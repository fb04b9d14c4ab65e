"""Data quality checks for the raw files and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlag.columns import (
    SCHEDULED_TIME_FIELDS,
    DATE_FIELDS,
    FLIGHT_FIELDS,
    NUMERIC_FIELDS,
)
from airlag.plans import sql
from airlag.plans.inputs import load_clean_history, read_flights_and_airports
from airlag.reports import data_quality
from airlag.sources.tables import read_table


def flight_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's status, missing columns, short/long line counts and repeated headers."""
    return data_quality.check_files(read_table(spark, data_dir, "flight_lines"))


FLIGHT_FILE_CHECKS_SQL = f"""
WITH lines AS (
    SELECT *, len({sql.parse_csv_fields("line_text")}) AS fields, len(names)::INT AS header_fields,
           line_no > header_no AND {sql.trim_whitespace("line_text")} <> '' AS is_data,
           [name FOR name IN {sorted(FLIGHT_FIELDS)} IF list_position(names, name) IS NULL]
               AS missing_columns
    FROM flight_lines JOIN {sql.select_csv_headers("flight_lines")} USING (file_name)
)
SELECT file_name,
       CASE WHEN NOT suffix(file_name, '.csv') THEN 'ignored'
            WHEN len(missing_columns) > 0 THEN 'rejected' ELSE 'accepted' END AS status,
       missing_columns, header_fields,
       count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (is_data AND fields < header_fields) AS short_lines,
       count(*) FILTER (is_data AND fields > header_fields) AS long_lines,
       count(*) FILTER (is_data AND line_text = header) AS repeated_headers
FROM lines GROUP BY ALL
"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per year after each cleaning step and check if under 1% are lost to nulls."""
    return data_quality.compute_funnel_by_year(
        *read_flights_and_airports(spark, data_dir)
    )


CLEANING_FUNNEL_SQL = f"""
WITH labelled AS (SELECT * FROM flights WHERE {sql.parse_number("arrdelay")} IS NOT NULL),
from_listed AS (SELECT year, dest FROM labelled JOIN airports ON iata = origin),
steps AS (
    SELECT year, 'raw' AS step FROM flights
    UNION ALL SELECT year, 'labelled' FROM labelled
    UNION ALL SELECT year, 'origin' FROM from_listed
    UNION ALL SELECT year, 'dest' FROM from_listed JOIN airports ON iata = dest
    UNION ALL SELECT year, 'complete' FROM {sql.select_clean(keep="year")}
)
SELECT year,
       {sql.expand_template("count(*) FILTER (step = '@') AS @_rows",
                 ("raw", "labelled", "origin", "dest", "complete"))},
       (dest_rows - complete_rows) / nullif(dest_rows, 0) AS null_loss,
       100 * (dest_rows - complete_rows) < nullif(dest_rows, 0) AS within_limit
FROM steps GROUP BY year
"""


def missing_values_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable values by year and field; an all-null field drops the year."""
    return data_quality.count_missing_values(read_table(spark, data_dir, "flights"))


MISSING_VALUES_BY_YEAR_SQL = f"""
WITH judged AS (
    SELECT year, field_name, text IS NULL OR {sql.trim_whitespace("text")} IN ('', 'NA') AS missing,
           CASE WHEN field_name IN {SCHEDULED_TIME_FIELDS} THEN {sql.parse_clock_seconds("text")} IS NULL
                WHEN field_name IN {DATE_FIELDS + NUMERIC_FIELDS} THEN {sql.parse_number("text")} IS NULL
                WHEN field_name = 'cancelled' THEN {sql.parse_boolean("text")} IS NULL END AS unread
    FROM (
        SELECT year, unnest({list(FLIGHT_FIELDS)}) AS field_name,
               unnest([{", ".join(FLIGHT_FIELDS)}]) AS text
        FROM flights
    )
)
SELECT year, field_name, count(*) AS row_count, count(*) FILTER (missing) AS missing_rows,
       count(*) FILTER (unread AND NOT missing) AS unreadable_rows
FROM judged GROUP BY ALL
"""


def airport_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the airport codes for which the joins silently drop or duplicate flights."""
    return data_quality.find_airport_join_issues(
        *read_flights_and_airports(spark, data_dir)
    )


AIRPORT_JOIN_LOSSES_SQL = f"""
WITH uses AS (
    SELECT airport_role, code, count(*) AS flight_rows
    FROM (
        SELECT unnest(['origin', 'dest']) AS airport_role, unnest([origin, dest]) AS code
        FROM flights WHERE {sql.parse_number("arrdelay")} IS NOT NULL
    )
    GROUP BY ALL
),
counted AS (
    SELECT uses.*, count(iata) AS listings, count(lat + long) AS usable_listings
    FROM uses LEFT JOIN {sql.COORDINATES} ON iata = code GROUP BY ALL
)
SELECT *, CASE WHEN listings = 0 THEN 'unlisted' WHEN usable_listings = 0 THEN 'no_coordinates'
               WHEN listings > 1 THEN 'repeated' END AS problem
FROM counted WHERE problem IS NOT NULL
"""


def route_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported and great-circle distances per route to detect bad airport coordinates."""
    return data_quality.compare_route_distances(load_clean_history(spark, data_dir))


ROUTE_DISTANCE_CHECK_SQL = f"""
WITH points AS (
    SELECT origin, dest, distance,
           {sql.expand_template('''[cos(radians(@lat)) * cos(radians(@long)),
            cos(radians(@lat)) * sin(radians(@long)), sin(radians(@lat))] AS @_point''',
                     ("origin", "dest"))}
    FROM {sql.CLEAN}
)
SELECT origin, dest, count(*) AS row_count, avg(distance) AS reported_miles,
       avg(2 * 3958.8 * asin(least(list_distance(origin_point, dest_point) / 2, 1)))
           AS coordinate_miles,
       abs(reported_miles - coordinate_miles) > reported_miles / 10 AS suspect
FROM points GROUP BY origin, dest
"""


def route_schedule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each route's time zone offset and count flights whose schedule deviates from it."""
    return data_quality.compute_route_timezone_offsets(
        load_clean_history(spark, data_dir)
    )


ROUTE_SCHEDULE_CHECK_SQL = f"""
WITH shifted AS (
    SELECT *, (crsarrtime - crsdeptime) / 60 - crselapsedtime AS ahead,
           ahead - 1440 * floor((ahead + 720) / 1440) AS shift
    FROM {sql.CLEAN}
),
usual AS (
    SELECT DISTINCT ON (origin, dest) origin, dest, shift AS zone_minutes
    FROM shifted GROUP BY origin, dest, shift ORDER BY origin, dest, count(*) DESC, shift
)
SELECT origin, dest, count(*) AS row_count, zone_minutes,
       count(*) FILTER (shift <> zone_minutes) AS deviating_rows,
       count(*) FILTER (crsarrtime < crsdeptime) AS backward_rows
FROM shifted JOIN usual USING (origin, dest) GROUP BY ALL
"""


def clock_mode_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scheduled times that lenient parsing shifts or nulls, and measure the shifts."""
    return data_quality.compare_clock_parsers(read_table(spark, data_dir, "flights"))


CLOCK_MODE_DIFFERENCES_SQL = f"""
WITH readings AS (
    SELECT field_name, midnight + {sql.parse_clock_seconds("text")} AS standard,
           midnight + {sql.parse_lenient_clock_seconds("text")} AS lenient
    FROM (
        SELECT {sql.DAY_SECONDS} AS midnight, unnest({list(SCHEDULED_TIME_FIELDS)}) AS field_name,
               unnest([crsdeptime, crsarrtime]) AS text
        FROM flights
    )
)
SELECT field_name,
       CASE WHEN standard IS NULL AND lenient IS NULL THEN 'both_null'
            WHEN standard IS NULL THEN 'default_null' WHEN lenient IS NULL THEN 'lenient_null'
            WHEN standard = lenient THEN 'same' ELSE 'shifted' END AS outcome,
       count(*) AS row_count, avg(abs(lenient - standard)) AS mean_shift,
       max(abs(lenient - standard))::DOUBLE AS max_shift
FROM readings GROUP BY ALL
"""
