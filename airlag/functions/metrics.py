"""Aggregates that measure prediction error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airlag.functions.values import quoted


def prediction_error(prediction: str = "prediction", label: str = "arrdelay") -> Column:
    """Return prediction minus label. A positive error means the delay was overestimated."""
    return F.col(prediction) - F.col(quoted(label))


def rmse(errors: Column) -> Column:
    """Return the root mean squared error."""
    return F.sqrt(F.avg(F.pow(errors, 2)))


def mae(errors: Column) -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(errors))


def round_to_six_decimals(value: Column) -> Column:
    """Round to six decimals so floating-point noise does not affect grouping or ties.

    Avoids `round`, which allocates a BigDecimal per row.
    """
    return F.rint(value * 1e6) / 1e6
