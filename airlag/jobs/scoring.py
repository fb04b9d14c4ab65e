"""Model deployment and batch scoring of recent departures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.jobs.compare import compare_tables
from airlag.models.deployed import LIVE_MODEL, DeployedModel, load_live_model
from airlag.models.training import select_best_model
from airlag.models.weight_table import read_weight_table
from airlag.operators.preparation import deduplicate_departures, get_scorable_flights
from airlag.reports.comparison import Comparison
from airlag.settings import STANDARD, Settings
from airlag.sources.store import TableStore, store_table

PREDICTIONS_TABLE = "predictions"


def deploy_best_model(
    flights: DataFrame,
    airports: DataFrame,
    model_folder: str,
    settings: Settings = STANDARD,
) -> Comparison:
    """Compare the three models and store the one with the lowest test error as the live model."""
    comparison = compare_tables(flights, airports, settings)
    name = select_best_model(comparison.errors)
    best_model = DeployedModel(
        name, comparison.models[name], comparison.table.carriers, settings
    )
    store = TableStore(flights.sparkSession, model_folder)
    store.commit(**{LIVE_MODEL: best_model.save(store)})
    return comparison


def score_with_live_model(
    departures: DataFrame, airports: DataFrame, model_folder: str, folder: str
) -> DataFrame:
    """Score departures with the live model and store the predictions. Needs no training data."""
    model = load_live_model(TableStore(departures.sparkSession, model_folder))
    predictions = model.score(deduplicate_departures(departures), airports).select(
        "flight_id", F.lit(model.name).alias("model"), "known_carrier", "prediction"
    )
    return store_table(predictions, folder, PREDICTIONS_TABLE)


def score_with_weights(
    departures: DataFrame, airports: DataFrame, weights: DataFrame, folder: str
) -> DataFrame:
    """Score eligible departures with each model in a weight table and store the predictions."""
    flights = get_scorable_flights(deduplicate_departures(departures), airports)
    scored = read_weight_table(weights).score(flights)
    return store_table(
        scored.select("flight_id", "model_name", "prediction"),
        folder,
        PREDICTIONS_TABLE,
    )
