"""End-to-end job that prepares raw data, trains three models and compares them to the baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airlag.operators.modelling import (
    materialize_modelling_table,
    materialize_custom_table,
)
from airlag.reports.comparison import Comparison, compare_models
from airlag.settings import STANDARD, Settings
from airlag.sources.csv_files import open_flight_files, read_airport_file


def compare_tables(
    flights: DataFrame, airports: DataFrame, settings: Settings = STANDARD
) -> Comparison:
    """Prepare and split the flights once, then train and test all three models on that split."""
    return compare_models(materialize_modelling_table(flights, airports, settings))


def compare_columns(df: DataFrame, split_key: str, settings: Settings) -> Comparison:
    """Compare models on a custom table using `label`, `numeric` and `categories` in `settings`."""
    return compare_models(materialize_custom_table(df, split_key, settings))


def read_files(
    spark: SparkSession,
    flight_paths: str | Sequence[str],
    airport_path: str,
    skip_rejected: bool = False,
    exported: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Read raw flights and airports from CSV files with headers.

    A flight file missing a required column fails the job, or is skipped with a warning if
    `skip_rejected` is set. Mixing files with and without `flight_id` also fails, since they cannot
    share a train/test split. See `airlag.sources.csv_files.CsvFileSet` for `exported`.
    """
    airports = read_airport_file(spark, airport_path, exported)
    files = open_flight_files(spark, flight_paths, exported)
    files = files.warn_of_rejected() if skip_rejected else files.stop_on_rejected()
    return files.stop_on_patchy_columns().rows(), airports


def compare_files(
    spark: SparkSession,
    flight_paths: str | Sequence[str],
    airport_path: str,
    settings: Settings = STANDARD,
    skip_rejected: bool = False,
    exported: bool = False,
) -> Comparison:
    """Compare models on CSV files and print the baseline, regularization penalty and test errors.

    Flights are split by `flight_id` if the files have that column, and randomly otherwise.
    """
    inputs = read_files(spark, flight_paths, airport_path, skip_rejected, exported)
    comparison = compare_tables(*inputs, settings)
    print(comparison.to_text())
    return comparison
