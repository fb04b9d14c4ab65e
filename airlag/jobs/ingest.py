"""Ingest CSV files into typed tables. Rerunning a load overwrites its tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airlag.columns import FLIGHT_FIELDS
from airlag.operators.preparation import parse_airports, parse_flights
from airlag.sources.csv_files import open_flight_files, read_airport_file
from airlag.sources.store import TableStore, store_table


def load_flights(
    spark: SparkSession, paths: str | Sequence[str], folder: str
) -> DataFrame:
    """Load accepted files into the `flights` table and record the rest in `rejected_files`."""
    files = open_flight_files(spark, paths).warn_of_rejected()
    raw_df = files.rows()
    passthrough_columns = [name for name in raw_df.columns if name not in FLIGHT_FIELDS]
    store = TableStore(spark, folder)
    flights = store.overwrite("flights", parse_flights(raw_df, passthrough_columns))
    store.overwrite("rejected_files", files.rejected)
    store.commit()
    return flights


def load_airports(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Load the code and coordinates of each row in the airport file into the `airports` table."""
    return store_table(
        parse_airports(read_airport_file(spark, path)), folder, "airports"
    )
