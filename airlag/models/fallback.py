"""Score flights with missing inputs using ridge models fitted on the available features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.models.elastic_net import RIDGE, fit_elastic_net
from airlag.models.linear import SplitMoments, linear_features
from airlag.operators.carriers import join_carrier_index
from airlag.operators.encoding import indicator_slot_sql
from airlag.operators.joins import join_lookup
from airlag.operators.modelling import ModellingTable
from airlag.operators.preparation import (
    join_airports,
    parse_numeric_inputs,
    get_required_inputs,
    parse_airports,
)
from airlag.sources.local import create_local_dataframe
from airlag.sources.scratch import materialize

_FITS_SCHEMA = "missing_features array<string>, test_rmse double, intercept double, weights array<double>"


def predict_with_fallbacks(
    flights: DataFrame, airports: DataFrame, table: ModellingTable, penalty: float = 1.0
) -> DataFrame:
    """Return `missing_features`, `prediction` and `test_rmse` per row of the flight-airport join.

    Unmatched airports have null coordinates, and carriers not in the index count as missing.
    Nothing is imputed. One model is fitted per observed set of missing inputs (at most 2^n for n
    features), all from a single pass over the table. `test_rmse` is that model's test error. The
    prediction or error is null if the table has no rows to compute it from.
    """
    settings = table.settings
    features = linear_features(table)
    columns = settings.target.features
    input_to_col = dict(sorted(zip(get_required_inputs(columns), columns)))
    missing = (F.when(F.isnull(column), name) for name, column in input_to_col.items())
    parsed_df = parse_numeric_inputs(flights, settings.clock)
    parsed_df = join_carrier_index(
        parsed_df, table.indexes[input_to_col["uniquecarrier"]], "left"
    )
    joined_df = materialize(
        join_airports(parsed_df, parse_airports(airports), "left").select(
            "flight_id",
            F.array_compact(F.array(*missing)).alias("missing_features"),
            *columns,
        )
    )
    moments = SplitMoments.collect(table.rows, features, settings)
    train = moments.train

    def fit_without(missing_inputs: list[str]) -> tuple:
        slots = features.slots_without(input_to_col[name] for name in missing_inputs)
        fit = fit_elastic_net(train, penalty, RIDGE, slots)
        return missing_inputs, fit.rmse(moments.test), fit.intercept, fit.weights

    patterns = (
        joined_df.select("missing_features").distinct().collect() if train.count else []
    )
    fits_df = create_local_dataframe(
        table.spark, [fit_without(*pattern) for pattern in patterns], _FITS_SCHEMA
    )

    terms = [
        f"weights[{i}] * coalesce({name}, 0)"
        for i, name in enumerate(features.continuous)
    ]
    offset = len(terms)
    for name, width in features.indicator_widths.items():
        slot = indicator_slot_sql(name, width)
        terms.append(f"if({slot} < {width}, weights[{offset} + {slot}], 0)")
        offset += width
    return join_lookup(joined_df, fits_df, ["missing_features"], "left").selectExpr(
        "flight_id",
        "missing_features",
        f"intercept + {' + '.join(terms)} prediction",
        "test_rmse",
    )
