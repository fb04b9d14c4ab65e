"""Build the modelling table: the cleaned, numeric dataset used to train every model."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.columns import CARRIER_INDEX_COLUMN
from airlag.functions.values import quoted
from airlag.operators.carriers import (
    carrier_codes,
    index_carriers,
    join_carrier_index,
    numbered,
)
from airlag.operators.encoding import CALENDAR_WIDTHS
from airlag.operators.joins import join_lookup
from airlag.operators.preparation import (
    DESCRIPTIVE_COLUMNS,
    clean_flights,
    drop_unlabelled,
    join_airports_and_drop_incomplete,
    parse_numeric_inputs,
    select_existing_columns,
)
from airlag.operators.split import (
    hash_split,
    filter_test_rows,
    random_split,
    filter_train_rows,
)
from airlag.settings import STANDARD, Settings
from airlag.sources.scratch import materialize

_SPLIT_COLUMNS = ("split_bucket", "split_name", "fold")


@dataclass(frozen=True)
class ModellingTable:
    """Prepared rows with a train/test split, their category indexes and the settings used."""

    rows: DataFrame
    indexes: Mapping[str, DataFrame]
    settings: Settings = STANDARD

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @cached_property
    def carriers(self) -> tuple[str, ...]:
        """The carrier codes in index order."""
        return carrier_codes(self.indexes[CARRIER_INDEX_COLUMN])

    @cached_property
    def indicator_widths(self) -> dict[str, int]:
        """The one-hot width of each categorical column in the linear model."""
        calendar_columns = (
            name for name in self.settings.target.categories if name not in self.indexes
        )
        indexed_widths = {
            name: max(index.count() - 1, 0) for name, index in self.indexes.items()
        }
        return {
            name: CALENDAR_WIDTHS[name] for name in calendar_columns
        } | indexed_widths

    @property
    def train(self) -> DataFrame:
        return filter_train_rows(self.rows)

    @property
    def test(self) -> DataFrame:
        return filter_test_rows(self.rows)


def build_modelling_table(
    flights: DataFrame, airports: DataFrame, settings: Settings = STANDARD
) -> ModellingTable:
    """Clean the flights, index carriers and split by `flight_id`, without materializing the table.

    Carriers are counted before the airport joins and the split. The count does not use label
    values, and it ensures that the test set has no unseen carriers.
    """
    index = index_carriers(flights, settings.label)
    cleaned = clean_flights(flights, airports, settings.target, settings.clock)
    rows = hash_split(join_carrier_index(cleaned, index), settings)
    return ModellingTable(rows, {CARRIER_INDEX_COLUMN: index}, settings)


def materialize_modelling_table(
    flights: DataFrame, airports: DataFrame, settings: Settings = STANDARD
) -> ModellingTable:
    """Build the table from materialized inputs, for repeated scans or flights without an ID.

    The raw flights are read once. The typed copy is reused for carrier counts and for training.
    """
    return build_table_from_inputs(
        materialize(prepare_labelled_inputs(flights, settings)), airports, settings
    )


def prepare_labelled_inputs(flights: DataFrame, settings: Settings) -> DataFrame:
    """Parse labelled flights into model inputs, split by `flight_id` if present, else randomly."""
    parsed = parse_numeric_inputs(
        drop_unlabelled(flights, settings.label), settings.clock
    )
    inputs = select_existing_columns(
        parsed, {"flight_id", *settings.target.columns, *DESCRIPTIVE_COLUMNS}
    )
    return (hash_split if "flight_id" in inputs.columns else random_split)(
        inputs, settings
    )


def build_table_from_inputs(
    inputs: DataFrame, airports: DataFrame, settings: Settings
) -> ModellingTable:
    """Build the table from materialized `prepare_labelled_inputs` output, keeping extra columns."""
    index = index_carriers(inputs, settings.label)
    cleaned = join_airports_and_drop_incomplete(
        inputs, airports, settings.target.columns, inputs.columns
    )
    return ModellingTable(
        join_carrier_index(cleaned, index), {CARRIER_INDEX_COLUMN: index}, settings
    )


def materialize_custom_table(
    df: DataFrame, key: str, settings: Settings
) -> ModellingTable:
    """Build a modelling table from any DataFrame, using the label and features in `settings`.

    Rows with a null or non-finite label or numeric feature, or a null category, are dropped. Each
    categorical column is indexed in ascending value order, and the rows are split by `key`.
    """
    target = settings.target
    if not target.is_own:
        raise ValueError("the settings name no numeric features and no categories")
    if conflicts := {key.lower(), *_SPLIT_COLUMNS} & set(
        map(str.lower, target.columns)
    ):
        raise ValueError(
            f"{sorted(conflicts)} serve the split and cannot be the label or features"
        )

    numeric_columns = [
        quoted(name) for name in (target.label, *target.continuous_features)
    ]
    categorical_columns = [quoted(name) for name in target.categories]
    typed = df.selectExpr(
        quoted(key),
        *(f"try_cast({name} AS DOUBLE) AS {name}" for name in numeric_columns),
        *categorical_columns,
    )
    for name in numeric_columns:
        typed = typed.filter(F.abs(name) < math.inf)
    materialized = materialize(
        hash_split(typed.dropna(subset=categorical_columns), settings, key)
    )

    table, indexes = materialized, {}
    for name in target.categories:
        values = materialized.select(F.col(quoted(name)).alias("_value")).distinct()
        indexes[name] = numbered(values, ["_value"], "_number")
        table = join_lookup(
            table.withColumnRenamed(name, "_value"), indexes[name], ["_value"]
        )
        table = table.drop("_value").withColumnRenamed("_number", name)
    # Sort by cardinality: the linear model's cost is linear only in the last column's categories.
    sorted_indexes = sorted(indexes.items(), key=lambda entry: entry[1].count())
    return ModellingTable(table, dict(sorted_indexes), settings)
