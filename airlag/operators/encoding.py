"""Feature encodings for linear and tree models.

Both list their input columns explicitly, so keys and labels cannot leak into a feature vector.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlag.functions.constants import double_array_sql
from airlag.functions.values import quoted

# Weekdays and months are 1-based, so slot 0 is unused and the last category of each has no slot.
CALENDAR_WIDTHS = {"dayofweek": 7, "month": 12}

_ROWS_TO_RULE_OUT = 500


def indicator_slot_sql(name: str, width: int) -> str:
    """Return SQL for a category's slot in a one-hot vector, or `width` if it has no slot."""
    value = quoted(name)
    has_slot = f"{value} >= 0 AND {value} < {width} AND {value} = rint({value})"
    return f"int(if({has_slot}, {value}, {width}))"


def lookup_sql(values: Sequence[float], name: str) -> str:
    """Return SQL that looks up a value by category index, defaulting to the last value."""
    return (
        f"get({double_array_sql(values)}, {indicator_slot_sql(name, len(values) - 1)})"
    )


def one_hot(name: str, width: int) -> Column:
    """Return an array of `width` doubles where element i is 1 if the column equals i, else 0."""
    zeros = f"array_repeat(0D, {width})"
    start = f"{width + 1} - {indicator_slot_sql(name, width)}"
    return F.expr(f"slice(concat({zeros}, array(1D), {zeros}), {start}, {width})")


@dataclass(frozen=True)
class LinearFeatures:
    """Linear model feature layout: continuous features, then one-hot encoded categorical columns.

    The last category of each column has no indicator and is absorbed by the intercept.
    """

    continuous: tuple[str, ...]
    indicator_widths: Mapping[str, int] = field(default_factory=dict)

    @property
    def slots(self) -> list[tuple[str, int | None]]:
        """The (column, category) of each vector slot. Continuous features have category None."""
        widths = self.indicator_widths
        indicators = [(name, value) for name in widths for value in range(widths[name])]
        return [*((name, None) for name in self.continuous), *indicators]

    def names(self, carriers: Sequence[str]) -> list[str]:
        """Return readable feature names, such as ``taxiout`` or ``month=6``."""

        def format_name(column: str, value: int | None) -> str:
            if column == "uniquecarrierint":
                return f"uniquecarrier={carriers[value]}"
            return column if value is None else f"{column}={value}"

        return [format_name(*slot) for slot in self.slots]

    def slots_without(self, columns: Iterable[str]) -> list[int]:
        """Return the indices of the slots that are not derived from `columns`."""
        excluded = set(columns)
        return [
            slot for slot, (name, _) in enumerate(self.slots) if name not in excluded
        ]

    def array(self) -> Column:
        indicators = (
            one_hot(name, width) for name, width in self.indicator_widths.items()
        )
        return F.concat(F.array(*map(quoted, self.continuous)), *indicators)


@dataclass(frozen=True)
class TreeFeatures:
    """Tree model feature layout: one slot per column, with those in `categories` marked nominal.

    `carrier_indicators` appends a one-hot vector of that width for the carrier. The `numbered`
    columns are already index-encoded. `max_positions` caps each categorical column's cardinality.
    """

    columns: Sequence[str]
    categories: Mapping[str, Sequence[float]] = field(default_factory=dict)
    carrier_indicators: int = 0
    numbered: Sequence[str] = ()
    max_positions: int = sys.maxsize

    @property
    def names(self) -> list[str]:
        """The feature names in vector order."""
        return [
            *self.columns,
            *(f"uniquecarrierint={n}" for n in range(self.carrier_indicators)),
        ]

    def array(self) -> Column:
        """Return the feature array, encoding each category as its index among the known values."""
        values = F.expr(f"array({', '.join(map(self.recoded_sql, self.columns))})")
        if not self.carrier_indicators:
            return values
        return F.concat(values, one_hot("uniquecarrierint", self.carrier_indicators))

    def unknown_position(self, name: str) -> int:
        """Return the index for unseen values: the next free one, capped at `max_positions` - 1."""
        return min(len(self.categories[name]), self.max_positions - 1)

    def recoded_sql(self, name: str) -> str:
        if name not in self.categories:
            return quoted(name)
        known_values = self.categories[name]
        unknown_position = self.unknown_position(name)
        if name not in self.numbered:
            position = (
                f"array_position({double_array_sql(known_values)}, {quoted(name)}) - 1"
            )
            return f"double(least(pmod({position}, {len(known_values) + 1}), {unknown_position}))"
        positions = [unknown_position] * (int(max(known_values)) + 2)
        for position, value in enumerate(known_values):
            positions[int(value)] = position
        return lookup_sql(positions, name)

    def vector(self, name: str) -> Column:
        """Return `array` as an MLlib vector, with metadata that marks the categorical features."""
        nominal = [
            {"idx": slot, "name": column, "num_vals": self.unknown_position(column) + 1}
            for slot, column in enumerate(self.columns)
            if column in self.categories
        ]
        attrs_by_type = {"nominal": nominal} if nominal else {}
        attributes = {"num_attrs": len(self.names), "attrs": attrs_by_type}
        return array_to_vector(self.array()).alias(
            name, metadata={"ml_attr": attributes}
        )


def detect_categories(
    df: DataFrame, columns: Sequence[str], max_categories: int
) -> dict[str, list[float]]:
    """Return the distinct values of each column whose cardinality is at most `max_categories`.

    The result is exact, with 0 first and other values ascending. Columns that exceed the limit in
    the first rows, such as times of day, are excluded early so the full scan can skip them.
    """
    first_rows = df.select(*map(quoted, columns)).take(_ROWS_TO_RULE_OUT)
    candidates = [
        name
        for name in columns
        if len({row[name] for row in first_rows}) <= max_categories
    ]
    distinct_values: dict[str, list[float]] = {name: [] for name in candidates}
    if candidates:
        window = Window.partitionBy("name").orderBy(F.col("value") != 0, "value")
        ranked_values = (
            df.unpivot([], list(map(quoted, candidates)), "name", "value")
            .distinct()
            .withColumn("position", F.row_number().over(window))
            .filter(F.col("position") <= max_categories + 1)
        )
        for row in sorted(ranked_values.collect(), key=lambda row: row.position):
            distinct_values[row.name].append(row.value)
    return {
        name: values
        for name, values in distinct_values.items()
        if len(values) <= max_categories
    }
