"""Batch and streaming readers for the raw tables, each stored as NAME.parquet in a data folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from airlag.columns import FLIGHT_FIELDS, SOURCE_FIELDS

# Flight fields included in departure and arrival messages.
DEPARTURE_FIELDS = tuple(
    name
    for name in FLIGHT_FIELDS
    if name not in ("arrdelay", "cancelled", "cancellationcode")
)
ARRIVAL_FIELDS = (
    "arrtime",
    "actualelapsedtime",
    "airtime",
    "arrdelay",
    "taxiin",
    "diverted",
)

DEFAULT_BATCH_BYTES = 16 * 2**30


def _string_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"`{name}` string" for name in names)


SCHEMAS = {
    "flights": f"flight_id bigint, {_string_columns_ddl(SOURCE_FIELDS)}",
    "airports": _string_columns_ddl(
        ("iata", "airport", "city", "state", "country", "lat", "long")
    ),
    "flight_lines": "file_name string, line_no bigint, line_text string",
    "airport_lines": "line_no bigint, line_text string",
    "flight_corrections": (
        "change_id bigint, flight_id bigint, change_kind string, issued_at timestamp_ltz, "
        + _string_columns_ddl(SOURCE_FIELDS)
    ),
    "departures": (
        "flight_id bigint, takeoff_at timestamp_ltz, reported_at timestamp_ltz, "
        + _string_columns_ddl(DEPARTURE_FIELDS)
    ),
    "arrivals": (
        f"message_id bigint, flight_id bigint, reported_at timestamp_ltz, {_string_columns_ddl(ARRIVAL_FIELDS)}"
    ),
    "model_weights": "model_name string, term string, category string, weight double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table from `data_dir`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that, unlike Spark's default, does not skip old files."""
    return spark.readStream.option("maxFileAge", "36500d")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream a raw table's Parquet files, reading about `batch_bytes` per micro-batch."""
    reader = (
        create_file_stream_reader(spark)
        .schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
    )
    # Use a glob so the name can match a single file; a literal path would have to be a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
