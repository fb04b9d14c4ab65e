"""Compact a change data capture (CDC) log to the latest change per flight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.columns import SOURCE_FIELDS


def get_latest_changes(corrections: DataFrame) -> DataFrame:
    """Return each flight's latest upsert or delete as `change`, with its ordering key as `stamp`.

    Changes are ordered by `issued_at`, then `change_id`. Partial aggregation keeps only the latest
    change per flight in each task, so a flight with many changes does not cause skew.
    """
    valid_changes = corrections.filter("change_kind IN ('upsert', 'delete')")
    ordering_key = F.struct("issued_at", "change_id")
    latest_change = F.max_by(F.struct("change_kind", *SOURCE_FIELDS), ordering_key)
    return valid_changes.groupBy("flight_id").agg(
        F.max(ordering_key).alias("stamp"), latest_change.alias("change")
    )


def filter_unapplied_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Keep the `get_latest_changes` rows newer than their flight's `applied` change, if any."""
    applied_stamps = applied.select("flight_id", F.col("stamp").alias("applied"))
    joined = changes.join(applied_stamps, "flight_id", "left")
    return joined.filter("applied IS NULL OR stamp > applied").drop("applied")


def get_upsert_records(changes: DataFrame) -> DataFrame:
    """Extract the upserted flight records from the output of `get_latest_changes`."""
    upserts = changes.filter("change.change_kind = 'upsert'")
    return upserts.select("flight_id", "change.*").drop("change_kind")
