"""Loaders that read a data folder and prepare the inputs shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlag.models.weight_table import WeightTable, read_weight_table
from airlag.operators.modelling import (
    ModellingTable,
    build_modelling_table,
    materialize_modelling_table,
)
from airlag.operators.preparation import clean_flights
from airlag.sources.store import TableStore
from airlag.sources.tables import read_table


def read_flights_and_airports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "flights"), read_table(
        spark, data_dir, "airports"
    )


def load_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned flights without indexing carriers, which avoids a pass to count them."""
    return clean_flights(*read_flights_and_airports(spark, data_dir))


def load_indexed_history(spark: SparkSession, data_dir: str) -> ModellingTable:
    return build_modelling_table(*read_flights_and_airports(spark, data_dir))


def load_training_history(spark: SparkSession, data_dir: str) -> ModellingTable:
    """Like `load_indexed_history`, but materialized because tree training makes many passes."""
    return materialize_modelling_table(*read_flights_and_airports(spark, data_dir))


def model_weights(
    spark: SparkSession, data_dir: str, weights_dir: str | None = None
) -> DataFrame:
    """Load the model weights published to `weights_dir`, or from `data_dir` if it is not given."""
    if weights_dir:
        return TableStore(spark, weights_dir).read("model_weights")
    return read_table(spark, data_dir, "model_weights")


def load_stored_models(
    spark: SparkSession, data_dir: str, weights_dir: str | None = None
) -> WeightTable:
    return read_weight_table(model_weights(spark, data_dir, weights_dir))


def score_history(
    spark: SparkSession, data_dir: str, weights_dir: str | None = None
) -> DataFrame:
    """Score the cleaned flights, returning one prediction per row and stored model."""
    return load_stored_models(spark, data_dir, weights_dir).score(
        load_clean_history(spark, data_dir)
    )
