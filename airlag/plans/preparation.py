"""One query for each preparation step from raw flights to the modelling table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.columns import (
    AIRPORT_ROLES,
    SCHEDULED_TIME_FIELDS,
    COORDINATE_COLUMNS,
    DATE_FIELDS,
    SOURCE_FIELDS,
)
from airlag.functions import schedule
from airlag.functions.values import parse_double
from airlag.jobs import history
from airlag.operators.carriers import index_carriers
from airlag.operators.preparation import (
    drop_unlabelled,
    join_airports,
    parse_airports,
    parse_flights,
)
from airlag.operators.split import hash_split
from airlag.plans import sql
from airlag.plans.inputs import read_flights_and_airports
from airlag.sources.scratch import create_scratch_folder
from airlag.sources.tables import read_table


def labelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the flights that have an arrival delay, dropping fields known only after take-off."""
    return parse_flights(drop_unlabelled(read_table(spark, data_dir, "flights")))


LABELLED_FLIGHTS_SQL = f"""
SELECT * FROM (SELECT flight_id, {sql.TYPED_FIELDS} FROM flights) WHERE arrdelay IS NOT NULL
"""


def schedule_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert scheduled departure and arrival times to seconds since 1970 and since 1987."""
    epoch_times = read_table(spark, data_dir, "flights").select(
        "flight_id",
        *(parse_double(name).alias(name) for name in DATE_FIELDS),
        schedule.schedule_seconds("crsdeptime", since=schedule.UNIX_EPOCH).alias(
            "dep_epoch"
        ),
        schedule.schedule_seconds("crsarrtime", since=schedule.UNIX_EPOCH).alias(
            "arr_epoch"
        ),
    )
    return epoch_times.withColumns(
        {
            "crsdeptime": schedule.rebase_epoch_seconds(F.col("dep_epoch")).cast(
                "double"
            ),
            "crsarrtime": schedule.rebase_epoch_seconds(F.col("arr_epoch")).cast(
                "double"
            ),
        }
    )


SCHEDULE_SECONDS_SQL = f"""
SELECT flight_id, {sql.expand_template(sql.parse_number("@") + " AS @", DATE_FIELDS)},
       dep + 536457600 AS dep_epoch, arr + 536457600 AS arr_epoch,
       dep::DOUBLE AS crsdeptime, arr::DOUBLE AS crsarrtime
FROM (
    SELECT *, {sql.DAY_SECONDS} + {sql.parse_clock_seconds("crsdeptime")} AS dep,
              {sql.DAY_SECONDS} + {sql.parse_clock_seconds("crsarrtime")} AS arr
    FROM flights
)
"""


def schedule_seconds_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse scheduled times in lenient mode, for models that were trained with that mode."""
    time_columns = (
        schedule.schedule_seconds(name, "lenient").cast("double").alias(name)
        for name in SCHEDULED_TIME_FIELDS
    )
    return read_table(spark, data_dir, "flights").select("flight_id", *time_columns)


SCHEDULE_SECONDS_LENIENT_SQL = f"""
SELECT flight_id,
       ({sql.DAY_SECONDS} + {sql.parse_lenient_clock_seconds("crsdeptime")})::DOUBLE AS crsdeptime,
       ({sql.DAY_SECONDS} + {sql.parse_lenient_clock_seconds("crsarrtime")})::DOUBLE AS crsarrtime
FROM flights
"""


def add_airport_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add origin and destination coordinates, dropping flights with an unlisted airport."""
    flights, airports = read_flights_and_airports(spark, data_dir)
    joined = join_airports(
        flights.select("flight_id", *AIRPORT_ROLES), parse_airports(airports)
    )
    return joined.select("flight_id", *AIRPORT_ROLES, *COORDINATE_COLUMNS)


ADD_AIRPORT_COORDINATES_SQL = f"""
SELECT flight_id, origin, dest,
       o.lat AS originlat, o.long AS originlong, d.lat AS destlat, d.long AS destlong
FROM flights JOIN {sql.COORDINATES} o ON o.iata = origin JOIN {sql.COORDINATES} d ON d.iata = dest
"""


def carrier_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the carriers by their number of labelled flights."""
    return index_carriers(read_table(spark, data_dir, "flights"))


CARRIER_INDEX_SQL = f"SELECT * FROM {sql.CARRIERS}"


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flight's train/test split and validation fold by hashing only its ID."""
    return hash_split(read_table(spark, data_dir, "flights").select("flight_id"))


TRAIN_TEST_SPLIT_SQL = f"""
SELECT flight_id, {sql.bucket("42:", 100)} AS split_bucket,
       if(split_bucket < 70, 'train', 'test') AS split_name,
       if(split_bucket < 70, {sql.bucket("fold:", 3)}, NULL) AS fold
FROM flights
"""


def modelling_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the cleaned, all-numeric flights and their carrier index, then read the table back."""
    flights, airports = read_flights_and_airports(spark, data_dir)
    return history.store_modelling_table(
        flights, airports, folder or create_scratch_folder(spark)
    )


MODELLING_TABLE_SQL = f"SELECT flight_id, {sql.MODELLING_COLUMNS} FROM {sql.INDEXED}"


def merge_flight_corrections(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the flight history and apply the upserts and deletes in `flight_corrections`."""
    folder = folder or create_scratch_folder(spark)
    history.store_flights(read_table(spark, data_dir, "flights"), folder)
    return history.correct_flights(
        read_table(spark, data_dir, "flight_corrections"), folder
    )


MERGE_FLIGHT_CORRECTIONS_SQL = f"""
WITH last_changes AS (
    SELECT * FROM flight_corrections WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY issued_at DESC, change_id DESC) = 1
)
SELECT flight_id, {", ".join(SOURCE_FIELDS)} FROM flights ANTI JOIN last_changes USING (flight_id)
UNION ALL
SELECT flight_id, {", ".join(SOURCE_FIELDS)} FROM last_changes WHERE change_kind = 'upsert'
"""


def refresh_modelling_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the modelling table, then refresh it by reprocessing only the corrected flights."""
    flights, airports = read_flights_and_airports(spark, data_dir)
    folder = folder or create_scratch_folder(spark)
    history.store_modelling_table(flights, airports, folder)
    corrections = read_table(spark, data_dir, "flight_corrections")
    return history.correct_modelling_table(corrections, airports, folder)


REFRESH_MODELLING_TABLE_SQL = f"""
WITH merged AS ({MERGE_FLIGHT_CORRECTIONS_SQL}),
known AS {sql.CARRIERS},
extended AS (
    SELECT uniquecarrier, uniquecarrierint FROM known
    UNION ALL
    SELECT uniquecarrier, (SELECT count(*) FROM known) + rank() OVER (ORDER BY uniquecarrier) - 1
    FROM merged ANTI JOIN known USING (uniquecarrier)
    WHERE uniquecarrier IS NOT NULL AND {sql.parse_number("arrdelay")} IS NOT NULL
    GROUP BY uniquecarrier
)
SELECT flight_id, {sql.MODELLING_COLUMNS}
FROM {sql.select_clean("merged")} JOIN extended USING (uniquecarrier)
"""
