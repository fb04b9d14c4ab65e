"""Flight record fields and their roles as model features or labels."""

from __future__ import annotations

from dataclasses import dataclass

# The 29 fields of an on-time performance record, in file order.
SOURCE_FIELDS = (
    "year",
    "month",
    "dayofmonth",
    "dayofweek",
    "deptime",
    "crsdeptime",
    "arrtime",
    "crsarrtime",
    "uniquecarrier",
    "flightnum",
    "tailnum",
    "actualelapsedtime",
    "crselapsedtime",
    "airtime",
    "arrdelay",
    "depdelay",
    "origin",
    "dest",
    "distance",
    "taxiin",
    "taxiout",
    "cancelled",
    "cancellationcode",
    "diverted",
    "carrierdelay",
    "weatherdelay",
    "nasdelay",
    "securitydelay",
    "lateaircraftdelay",
)

# Known only after take-off. Excluded from all models because they leak the arrival delay.
POST_TAKEOFF_FIELDS = (
    "arrtime",
    "actualelapsedtime",
    "airtime",
    "taxiin",
    "diverted",
    "carrierdelay",
    "weatherdelay",
    "nasdelay",
    "securitydelay",
    "lateaircraftdelay",
)

FLIGHT_FIELDS = tuple(name for name in SOURCE_FIELDS if name not in POST_TAKEOFF_FIELDS)
DATE_FIELDS = ("year", "month", "dayofmonth")
SCHEDULED_TIME_FIELDS = ("crsdeptime", "crsarrtime")
NUMERIC_FIELDS = (
    "dayofweek",
    "deptime",
    "crselapsedtime",
    "arrdelay",
    "depdelay",
    "distance",
    "taxiout",
)

AIRPORT_FIELDS = ("iata", "lat", "long")
AIRPORT_ROLES = ("origin", "dest")
COORDINATE_COLUMNS = ("originlat", "originlong", "destlat", "destlong")

MODELLING_COLUMNS = (
    "month",
    "dayofweek",
    "crsdeptime",
    "crsarrtime",
    "crselapsedtime",
    "arrdelay",
    "depdelay",
    "distance",
    "taxiout",
    "uniquecarrierint",
    *COORDINATE_COLUMNS,
)
CARRIER_INDEX_COLUMN = "uniquecarrierint"
CATEGORY_COLUMNS = ("dayofweek", "month", CARRIER_INDEX_COLUMN)

# Supported labels, in the order they become known during a flight.
OUTCOME_COLUMNS = ("depdelay", "taxiout", "arrdelay")


@dataclass(frozen=True)
class Target:
    """A label column and the feature columns used to predict it.

    By default the label is a flight outcome, and the features exclude it and all later outcomes.
    Setting `own_numeric` or `own_categories` defines a custom feature set and allows any label.
    """

    label: str = "arrdelay"
    own_numeric: tuple[str, ...] = ()
    own_categories: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.is_own and self.label not in OUTCOME_COLUMNS:
            raise ValueError(
                f"label must be one of {OUTCOME_COLUMNS}, not {self.label!r}"
            )
        label = self.label.lower()
        features = [name.lower() for name in self.features]
        if len(set(features)) < len(features):
            raise ValueError("a feature is named twice")
        if leaking := {label, "arrdelay", *POST_TAKEOFF_FIELDS} & set(features):
            raise ValueError(
                f"{sorted(leaking)} would give the label away and cannot be features"
            )

    @property
    def is_own(self) -> bool:
        return bool(self.own_numeric or self.own_categories)

    @property
    def columns(self) -> tuple[str, ...]:
        """The label and feature columns, in modelling table order."""
        if self.is_own:
            return self.label, *self.own_numeric, *self.own_categories
        later_outcomes = OUTCOME_COLUMNS[OUTCOME_COLUMNS.index(self.label) + 1 :]
        return tuple(name for name in MODELLING_COLUMNS if name not in later_outcomes)

    @property
    def features(self) -> tuple[str, ...]:
        columns = list(self.columns)
        columns.remove(self.label)
        return tuple(columns)

    @property
    def categories(self) -> tuple[str, ...]:
        return self.own_categories if self.is_own else CATEGORY_COLUMNS

    @property
    def continuous_features(self) -> tuple[str, ...]:
        return tuple(name for name in self.features if name not in self.categories)


ARRIVAL_DELAY = Target("arrdelay")
CONTINUOUS_FEATURES = ARRIVAL_DELAY.continuous_features
