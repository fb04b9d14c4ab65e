"""Jobs on the departure feed. Each counts a flight once, even with late or duplicate messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.columns import ARRIVAL_DELAY
from airlag.functions.values import parse_double
from airlag.models.weight_table import WeightTable, read_weight_table
from airlag.operators.carriers import join_carrier_index
from airlag.operators.preparation import (
    drop_unused_columns,
    is_complete,
    join_airports,
    parse_numeric_inputs,
    get_required_inputs,
    parse_airports,
)
from airlag.sources.scratch import materialize
from airlag.sources.store import TableStore
from airlag.streaming.job import StreamJob

SCORES = "scores"
SEEN_FLIGHTS = "seen_flights"
WINDOWS = "windows"

_UNKNOWN_AIRPORT_CONDITION = "originlisted IS NULL OR destlisted IS NULL"
_MEASURES = ("depdelay", "taxiout")


def score_with_rejection_reasons(
    departures: DataFrame, airports: DataFrame, model: WeightTable
) -> DataFrame:
    """Return one row per flight with its prediction or the reason it could not be scored.

    `model` must contain a single model. If an airport has duplicate lookup rows, predictions are
    averaged over the joined rows with complete inputs. Duplicate messages do not affect the average.
    """
    airport_lookup = parse_airports(airports).withColumn("listed", F.lit(True))
    joined_df = join_airports(parse_numeric_inputs(departures), airport_lookup, "left")
    has_required_inputs = is_complete(get_required_inputs(ARRIVAL_DELAY.features))
    status = (
        F.when(F.expr(f"bool_or({_UNKNOWN_AIRPORT_CONDITION})"), "unlisted_airport")
        .when(F.bool_or(has_required_inputs), "scored")
        .otherwise("incomplete")
    )
    prediction = F.avg(F.when(has_required_inputs, F.col("prediction")))
    return (
        model.score(joined_df, keep_all=True)
        .groupBy("flight_id", "takeoff_at")
        .agg(status.alias("status"), prediction.alias("prediction"))
    )


def score_arriving_departures(
    departures: DataFrame,
    airports: DataFrame,
    weights: DataFrame,
    model_name: str,
    folder: str,
) -> StreamJob:
    """Append each flight's `score_with_rejection_reasons` result when its first message arrives."""
    model = read_weight_table(weights.filter(F.col("model_name") == model_name))

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        _append_new(
            store,
            SCORES,
            batch_df,
            score_with_rejection_reasons(batch_df, airports, model),
        )

    return StreamJob(
        drop_unused_columns(departures, keep=["takeoff_at"]), folder, process_batch
    )


def monitor_inputs(
    departures: DataFrame,
    carrier_index: DataFrame,
    airports: DataFrame,
    folder: str,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> StreamJob:
    """Track unknown carrier and airport counts and mean ground delays over sliding windows."""
    airport_lookup = airports.select("iata", F.lit(True).alias("listed"))

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        indexed_df = join_carrier_index(batch_df, carrier_index, "left")
        flagged_df = join_airports(indexed_df, airport_lookup, "left").select(
            "flight_id",
            "takeoff_at",
            F.expr("uniquecarrierint IS NULL AS unknown_carrier"),
            F.expr(f"{_UNKNOWN_AIRPORT_CONDITION} AS unlisted_airport"),
            *(parse_double(name).alias(name) for name in _MEASURES),
        )
        # Deduplicate the identical rows produced by duplicate messages and airport entries.
        new_flights = _append_new(store, SEEN_FLIGHTS, batch_df, flagged_df.distinct())
        totals = _aggregate_window_totals(new_flights, window_duration, slide_duration)
        if WINDOWS in store:
            totals = _merge_totals(store.read(WINDOWS).select(*totals.columns), totals)
        means = {
            f"mean_{name}": F.try_divide(f"{name}_sum", f"{name}_count")
            for name in _MEASURES
        }
        store.overwrite(WINDOWS, totals.withColumns(means))

    columns = ("flight_id", "takeoff_at", "uniquecarrier", "origin", "dest", *_MEASURES)
    return StreamJob(departures.select(*columns), folder, process_batch)


def _append_new(
    store: TableStore, table: str, batch_df: DataFrame, results: DataFrame
) -> DataFrame:
    """Insert and return the `results` for flights not yet in the table. Expects one row per flight."""
    if table not in store:
        return store.overwrite(table, results, key="flight_id")
    new_rows = materialize(
        results.join(store.matching(table, batch_df), "flight_id", "anti")
    )
    store.replace(table, new_rows, new_rows)
    return new_rows


def _aggregate_window_totals(
    flights: DataFrame, window_duration: str, slide_duration: str
) -> DataFrame:
    totals = flights.groupBy(
        F.window("takeoff_at", window_duration, slide_duration)
    ).agg(
        F.count("*").alias("flight_count"),
        *(
            F.count_if(name).alias(name)
            for name in ("unknown_carrier", "unlisted_airport")
        ),
        *(F.sum(name).alias(f"{name}_sum") for name in _MEASURES),
        *(F.count(name).alias(f"{name}_count") for name in _MEASURES),
    )
    return totals.select(
        F.col("window.start").alias("window_start"), *totals.columns[1:]
    )


def _merge_totals(stored_totals: DataFrame, batch_totals: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in batch_totals.columns[1:])
    return stored_totals.unionByName(batch_totals).groupBy("window_start").agg(*sums)
