"""Match departure and arrival messages, and track each model's error on live flights."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.functions.metrics import prediction_error
from airlag.functions.schedule import utc_date
from airlag.functions.values import parse_double
from airlag.models.weight_table import read_weight_table
from airlag.operators.joins import join_lookup
from airlag.operators.preparation import drop_unused_columns, get_scorable_flights
from airlag.sources.scratch import materialize
from airlag.sources.store import TableStore
from airlag.streaming.job import StreamJob

LIVE_FLIGHTS = "live_flights"
DAILY_ERRORS = "daily_errors"

_DAILY_KEY = ("model_name", "takeoff_day")
_SUM_COLUMNS = ("scored_rows", "labelled_rows", "errors", "squares", "turnover")
# Detect catastrophic cancellation: retracting nearly all of a sum leaves significant rounding error.
_PRECISION_LOSS_CONDITION = "isnan(squares) OR turnover > 1e6 * squares"


class FlightChanges(NamedTuple):
    """Before and after images of the live flight rows changed by a batch."""

    before: DataFrame
    after: DataFrame


def union_feeds(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Union both feeds into rows with a `flight_id` and either a `departure` or `arrival` struct."""
    departure_columns = drop_unused_columns(departures).drop("flight_id").columns
    departure_messages = departures.select(
        "flight_id", F.struct("takeoff_at", *departure_columns).alias("departure")
    )
    # Field order matters: structs compare field by field, so the maximum is the latest message.
    arrival = F.struct(
        "reported_at", "message_id", parse_double("arrdelay").alias("arrdelay")
    )
    arrival_messages = arrivals.select("flight_id", arrival.alias("arrival"))
    return departure_messages.unionByName(arrival_messages, allowMissingColumns=True)


def merge_messages(store: TableStore, batch_df: DataFrame) -> FlightChanges:
    """Upsert a batch from `union_feeds` into the live flights table, keeping one row per flight.

    An arrival received before its departure is retained indefinitely until the departure comes in.
    Duplicate and superseded messages have no effect.
    """
    updates = batch_df.groupBy("flight_id").agg(
        F.any_value("departure", ignoreNulls=True).alias("departure"),
        F.max("arrival").alias("arrival"),
    )
    if LIVE_FLIGHTS not in store:
        flights = store.overwrite(LIVE_FLIGHTS, updates, key="flight_id")
        return FlightChanges(flights.limit(0), flights)

    existing_df = store.matching(LIVE_FLIGHTS, batch_df).select(
        "flight_id", F.struct("*").alias("before")
    )
    after = F.struct(
        "flight_id",
        F.coalesce("before.departure", "departure").alias("departure"),
        F.greatest("before.arrival", "arrival").alias("arrival"),
    )
    merged_df = updates.join(existing_df, "flight_id", "left").select(
        "before", after.alias("after")
    )
    changed_df = materialize(merged_df.filter("before IS DISTINCT FROM after"))
    changes = FlightChanges(changed_df.select("before.*"), changed_df.select("after.*"))
    store.replace(LIVE_FLIGHTS, changes.after, changes.after)
    return changes


def get_departed_flights(live_flights: DataFrame) -> DataFrame:
    """Return departed flights as flattened rows, labelled from their latest arrival message."""
    flattened_df = live_flights.filter("departure IS NOT NULL").select(
        "flight_id", "departure.*", "arrival.message_id", "arrival.arrdelay"
    )
    measures = {name: parse_double(name) for name in ("depdelay", "taxiout")}
    return flattened_df.withColumns(
        {**measures, "takeoff_day": utc_date(F.col("takeoff_at"))}
    )


def label_departures(
    departures: DataFrame, arrivals: DataFrame, folder: str
) -> StreamJob:
    """Maintain the live flights table. Use `get_departed_flights` to read the labelled rows."""

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        merge_messages(store, batch_df)

    return StreamJob(union_feeds(departures, arrivals), folder, process_batch)


def track_daily_errors(
    departures: DataFrame,
    arrivals: DataFrame,
    airports: DataFrame,
    weights: DataFrame,
    folder: str,
) -> StreamJob:
    """Maintain a table of each stored model's `rmse` and `bias` by UTC take-off date.

    The table also stores the underlying sums. Each batch scores only the changed flights, adding
    their new contributions and retracting the old ones. A day is fully recomputed only if a
    retraction loses precision, for example when an extreme outlier label is withdrawn.
    """
    models = read_weight_table(weights)

    def get_signed_flights(live_flights: DataFrame, sign: int) -> DataFrame:
        flights = get_departed_flights(live_flights).filter("takeoff_day IS NOT NULL")
        return flights.withColumn("sign", F.lit(sign))

    def write_daily_errors(
        store: TableStore, flights: DataFrame, previous_sums: DataFrame | None
    ) -> DataFrame:
        scorable_df = get_scorable_flights(
            flights, airports, keep=["takeoff_day", "arrdelay", "sign"]
        )
        sign = F.col("sign").cast("long")
        error = F.coalesce(prediction_error(), F.lit(0.0))
        has_label = F.col("arrdelay").isNotNull().cast("int")
        deltas = (sign, sign * has_label, sign * error, sign * error**2, error**2)
        terms = (
            models.score(scorable_df)
            .select(*_DAILY_KEY, *deltas)
            .toDF(*_DAILY_KEY, *_SUM_COLUMNS)
        )
        if previous_sums is not None:
            terms = terms.union(previous_sums.select(*terms.columns))
        sums = terms.groupBy(*_DAILY_KEY).agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )
        metrics = {
            "rmse": F.sqrt(F.try_divide("squares", "labelled_rows")),
            "bias": F.try_divide("errors", "labelled_rows"),
        }
        return store.overwrite(DAILY_ERRORS, sums.withColumns(metrics))

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        before, after = merge_messages(store, batch_df)
        previous_sums = store.read(DAILY_ERRORS) if DAILY_ERRORS in store else None
        sums = write_daily_errors(
            store,
            get_signed_flights(after, 1).union(get_signed_flights(before, -1)),
            previous_sums,
        )
        days_to_recompute = (
            sums.filter(_PRECISION_LOSS_CONDITION).select("takeoff_day").distinct()
        )
        if not days_to_recompute.isEmpty():
            flights = join_lookup(
                get_signed_flights(store.read(LIVE_FLIGHTS), 1),
                days_to_recompute,
                ["takeoff_day"],
            )
            write_daily_errors(
                store, flights, sums.join(days_to_recompute, "takeoff_day", "anti")
            )

    return StreamJob(union_feeds(departures, arrivals), folder, process_batch)
