"""Store the flight history and its modelling table, and apply corrections incrementally.

An update rewrites only the partitions containing corrected flights and commits atomically, so it
is safe to interrupt and rerun. Each table tracks the latest change applied to each flight,
including deletes, so corrections can arrive out of order and across any number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from airlag.operators.carriers import (
    index_carriers,
    index_new_carriers,
    join_carrier_index,
)
from airlag.operators.corrections import (
    get_upsert_records,
    get_latest_changes,
    filter_unapplied_changes,
)
from airlag.operators.preparation import clean_flights
from airlag.settings import STANDARD, Settings
from airlag.sources.scratch import materialize
from airlag.sources.store import TableStore

FLIGHTS = "flights"
MODELLING_TABLE = "modelling_table"
CARRIER_INDEX = "carrier_index"


def _initialize_table(store: TableStore, table: str, df: DataFrame) -> DataFrame:
    store.notes[f"{table}_is_corrected"] = False
    return store.overwrite(table, df, key="flight_id")


def _register_new_changes(
    store: TableStore, table: str, corrections: DataFrame
) -> DataFrame:
    """Return the changes newer than those already applied per flight, and record their versions."""
    version_table = f"{table}_stamps"
    changes = get_latest_changes(corrections)
    if store.notes.get(f"{table}_is_corrected"):
        changes = materialize(
            filter_unapplied_changes(
                changes, store.matching(version_table, corrections)
            )
        )
        store.replace(version_table, changes, changes.select("flight_id", "stamp"))
    else:
        changes = materialize(changes)
        store.overwrite(
            version_table, changes.select("flight_id", "stamp"), key="flight_id"
        )
    store.notes[f"{table}_is_corrected"] = True
    return changes


def store_flights(flights: DataFrame, folder: str) -> DataFrame:
    """Store raw flights as the history that corrections will apply to."""
    store = TableStore(flights.sparkSession, folder)
    stored_df = _initialize_table(store, FLIGHTS, flights)
    store.commit()
    return stored_df


def correct_flights(corrections: DataFrame, folder: str) -> DataFrame:
    """Apply upserts and deletes to the stored history, and return it."""
    store = TableStore(corrections.sparkSession, folder)
    changes = _register_new_changes(store, FLIGHTS, corrections)
    store.replace(FLIGHTS, changes, get_upsert_records(changes))
    store.commit()
    return store.read(FLIGHTS)


def _build_modelling_rows(
    flights: DataFrame, airports: DataFrame, index: DataFrame, settings: Settings
) -> DataFrame:
    cleaned_df = clean_flights(flights, airports, settings.target, settings.clock)
    return join_carrier_index(cleaned_df, index).select(
        "flight_id", *settings.target.columns
    )


def store_modelling_table(
    flights: DataFrame, airports: DataFrame, folder: str, settings: Settings = STANDARD
) -> DataFrame:
    """Build the modelling table and store it with its carrier index and settings."""
    store = TableStore(flights.sparkSession, folder)
    index = index_carriers(flights, settings.label)
    store.overwrite(CARRIER_INDEX, index)
    stored_df = _initialize_table(
        store,
        MODELLING_TABLE,
        _build_modelling_rows(flights, airports, index, settings),
    )
    store.commit(settings=settings.to_dict())
    return stored_df


def correct_modelling_table(
    corrections: DataFrame, airports: DataFrame, folder: str
) -> DataFrame:
    """Reprocess only the corrected flights and merge them into the stored modelling table.

    Existing carriers keep their indices because trained models depend on them. New carriers are
    assigned the next available indices.
    """
    store = TableStore(corrections.sparkSession, folder)
    index = store.read(CARRIER_INDEX)
    settings = Settings(**store.notes["settings"])
    changes = _register_new_changes(store, MODELLING_TABLE, corrections)
    upserts = get_upsert_records(changes)
    store.append(CARRIER_INDEX, index_new_carriers(index, upserts, settings.label))
    modelling_df = _build_modelling_rows(
        upserts, airports, store.read(CARRIER_INDEX), settings
    )
    store.replace(MODELLING_TABLE, changes, modelling_df)
    store.commit()
    return store.read(MODELLING_TABLE)
