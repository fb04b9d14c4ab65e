"""Ingest and clean flight CSV files as they arrive in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airlag.columns import MODELLING_COLUMNS
from airlag.operators.preparation import clean_flights, get_required_inputs
from airlag.sources.csv_files import CSV_SUFFIX, open_flight_files
from airlag.sources.filesystem import escape_glob
from airlag.sources.store import TableStore
from airlag.sources.tables import create_file_stream_reader
from airlag.streaming.job import StreamJob

PREPARED_FLIGHTS = "prepared_flights"
REJECTED_FILES = "rejected_files"

_PREPARED_COLUMNS = ("file_name", *get_required_inputs(MODELLING_COLUMNS))


def prepare_arriving_files(
    landing_folder: str, airports: DataFrame, folder: str, files_per_batch: int = 2000
) -> StreamJob:
    """Append the cleaned rows of each new ``*.csv`` file to a table, or record why it was rejected.

    Files must be fully written before they get their final name. Carrier codes are not indexed,
    because a frequency-based index would change with every file.
    """
    spark = airports.sparkSession
    # The stream only discovers new files. Their contents are read in each micro-batch, because
    # each file's header must be parsed first.
    new_files = (
        create_file_stream_reader(spark)
        .format("binaryFile")
        .schema(
            "path string, modificationTime timestamp_ltz, length bigint, content binary"
        )
        .options(pathGlobFilter=f"*{CSV_SUFFIX}", maxFilesPerTrigger=files_per_batch)
        .load(landing_folder)
        .select("path")
    )

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        paths = [escape_glob(row.path) for row in batch_df.collect()]
        files = open_flight_files(spark, paths).warn_of_rejected()
        cleaned_df = clean_flights(files.rows(), airports, keep=["file_name"])
        store.append(PREPARED_FLIGHTS, cleaned_df.select(*_PREPARED_COLUMNS))
        store.append(REJECTED_FILES, files.rejected)

    return StreamJob(new_files, folder, process_batch)
