"""Parse and clean raw flight records into complete numeric rows.

Each step accepts raw strings or the output of `parse_flights` and `parse_airports`. Column names
are case-insensitive. Flights are shuffled only if the airports table is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Container, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlag.columns import (
    AIRPORT_FIELDS,
    AIRPORT_ROLES,
    ARRIVAL_DELAY,
    SCHEDULED_TIME_FIELDS,
    COORDINATE_COLUMNS,
    DATE_FIELDS,
    FLIGHT_FIELDS,
    NUMERIC_FIELDS,
    Target,
)
from airlag.functions.schedule import flight_date, schedule_seconds
from airlag.functions.values import (
    MISSING_VALUE_MARKER,
    parse_boolean,
    parse_double,
    quoted,
)
from airlag.operators.joins import fits_broadcast, join_lookup

# Passed through with the model inputs so that reports can group by them; never used as features.
DESCRIPTIVE_COLUMNS = ("flight_year", "uniquecarrier", "origin", "dest")


def _string_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}
    return [name for name in names if dtypes.get(name) == "string"]


def select_existing_columns(df: DataFrame, names: Container[str]) -> DataFrame:
    """Select the columns whose lower-case names are in `names`, ignoring missing ones."""
    existing_columns = (name.lower() for name in df.columns)
    return df.selectExpr(*(quoted(name) for name in existing_columns if name in names))


def _parse_numeric_columns(df: DataFrame, names: Iterable[str]) -> dict[str, Column]:
    return {name: parse_double(name) for name in _string_columns(df, names)}


def _skip_marked_missing(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Prefilter missing-value markers so predicate pushdown can skip years that lack a field."""
    conditions = [
        f"{name} <> '{MISSING_VALUE_MARKER}'" for name in _string_columns(df, names)
    ]
    return df.filter(" AND ".join(conditions)) if conditions else df


def cast_numeric_fields(flights: DataFrame) -> DataFrame:
    """Cast the numeric fields present in `flights` to double."""
    return flights.withColumns(_parse_numeric_columns(flights, NUMERIC_FIELDS))


def parse_flights(raw: DataFrame, keep: Sequence[str] = ("flight_id",)) -> DataFrame:
    """Return the `keep` columns and 19 typed fields, excluding those known only after take-off."""
    selected = raw.select(*keep, *FLIGHT_FIELDS)
    return cast_numeric_fields(selected).withColumn(
        "cancelled", parse_boolean("cancelled")
    )


def parse_airports(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each airport record's unmodified code, numeric coordinates and `keep` columns."""
    return raw.select(*AIRPORT_FIELDS, *keep).withColumns(
        _parse_numeric_columns(raw, ("lat", "long"))
    )


def drop_unlabelled(flights: DataFrame, label: str = "arrdelay") -> DataFrame:
    """Parse the label as a double and drop flights where it is missing or not numeric."""
    typed = _skip_marked_missing(flights, [label]).withColumns(
        _parse_numeric_columns(flights, [label])
    )
    return typed.dropna(subset=[label])


def drop_unused_columns(
    flights: DataFrame, target: Target = ARRIVAL_DELAY, keep: Sequence[str] = ()
) -> DataFrame:
    """Select only the key, the `keep` columns and the source fields of the label and features."""
    used_columns = {
        "flight_id",
        *keep,
        *DATE_FIELDS,
        *AIRPORT_ROLES,
        *get_required_inputs(target.columns),
    }
    return select_existing_columns(flights, used_columns)


def parse_numeric_inputs(flights: DataFrame, time_format: str = "hhmm") -> DataFrame:
    """Parse the month, the measures and both scheduled times as doubles, and add `flight_year`."""
    return flights.withColumns(
        {
            **_parse_numeric_columns(
                flights,
                ("month", *(name for name in NUMERIC_FIELDS if name != "deptime")),
            ),
            **{
                name: schedule_seconds(name, time_format).cast("double")
                for name in SCHEDULED_TIME_FIELDS
            },
            "flight_year": F.year(flight_date()),
        }
    )


def join_airports(
    flights: DataFrame, airports: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each flight to its origin and destination airports by `iata` code.

    Other airport columns are prefixed by role, so `lat` becomes `originlat` and `destlat`.
    Codes must match exactly, and duplicate airport codes produce duplicate flight rows.
    """
    if can_broadcast := fits_broadcast(airports):
        # Embed the airports in the query plan to avoid rereading them on each pass over flights.
        airports = airports.sparkSession.createDataFrame(airports.toArrow())
    for role in AIRPORT_ROLES:
        names = [role if name == "iata" else role + name for name in airports.columns]
        flights = join_lookup(
            flights, airports.toDF(*names), [role], how, can_broadcast
        )
    return flights


def get_required_inputs(columns: Iterable[str]) -> list[str]:
    """Return the input columns that these modelling columns require before carrier indexing."""
    return ["uniquecarrier" if name == "uniquecarrierint" else name for name in columns]


def is_complete(names: Iterable[str]) -> Column:
    """Return a predicate that is true when all the named columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in names))


def join_airports_and_drop_incomplete(
    inputs: DataFrame, airports: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Join `parse_numeric_inputs` output to airports and drop rows missing inputs for `columns`."""
    required_columns = get_required_inputs(columns)
    extra_columns = [
        name
        for name in airports.columns
        if name not in AIRPORT_FIELDS
        and any(role + name in keep for role in AIRPORT_ROLES)
    ]
    output_columns = list(
        dict.fromkeys([*keep, *required_columns, *DESCRIPTIVE_COLUMNS])
    )
    joined = join_airports(
        select_existing_columns(inputs, output_columns),
        parse_airports(airports, extra_columns),
    )
    # A single predicate on flight and airport columns stays above the joins. Separate null filters
    # would be pushed below the projection, and every field would be parsed twice.
    return joined.dropna(subset=required_columns).selectExpr(
        *map(quoted, output_columns)
    )


def _prepare_complete_rows(
    flights: DataFrame,
    airports: DataFrame,
    columns: Sequence[str],
    time_format: str,
    keep: Sequence[str],
) -> DataFrame:
    source_columns = [
        name
        for name in columns
        if name not in ("uniquecarrierint", *COORDINATE_COLUMNS)
    ]
    inputs = parse_numeric_inputs(
        _skip_marked_missing(flights, source_columns), time_format
    )
    return join_airports_and_drop_incomplete(inputs, airports, columns, keep)


def clean_flights(
    flights: DataFrame,
    airports: DataFrame,
    target: Target = ARRIVAL_DELAY,
    time_format: str = "hhmm",
    keep: Sequence[str] = ("flight_id",),
) -> DataFrame:
    """Return flights usable for training: those with a label, known airports and all features.

    No imputation or deduplication is applied. Carriers are not indexed yet; see
    `airlag.operators.modelling` for that step. `keep` lists extra columns to pass through, either
    flight columns or role-prefixed airport columns such as `originstate`.
    """
    return _prepare_complete_rows(flights, airports, target.columns, time_format, keep)


def get_scorable_flights(
    flights: DataFrame,
    airports: DataFrame,
    target: Target = ARRIVAL_DELAY,
    time_format: str = "hhmm",
    keep: Sequence[str] = ("flight_id",),
) -> DataFrame:
    """Return flights that a model can score. Like `clean_flights`, but no label is required."""
    return _prepare_complete_rows(flights, airports, target.features, time_format, keep)


def deduplicate_departures(departures: DataFrame) -> DataFrame:
    """Return one departure message per flight, assuming that redeliveries are exact duplicates."""
    return drop_unused_columns(departures).distinct()
