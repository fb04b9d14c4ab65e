"""Tests that the linear model's single code path handles high carrier cardinality from bad data."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pytest import approx
from airlag.plans.catalog import QUERIES
from tests.support.flights import append_parquet_files, random_flight


def make_carrier_dataset(tables, data_dir, num_carriers):
    """Write synthetic flights, about two per carrier, with a carrier-specific delay offset."""
    rng, flights = random.Random(num_carriers), []
    for flight_id in range(2 * num_carriers):
        record = random_flight(rng, flight_id)
        carrier_id = (
            flight_id if flight_id < num_carriers else rng.randrange(num_carriers)
        )
        delay = int(record["arrdelay"]) + carrier_id * 37 % 90
        flights.append(
            record | {"uniquecarrier": f"C{carrier_id}", "arrdelay": str(delay)}
        )
    return append_parquet_files(data_dir, tables | {"flights": flights})


@pytest.fixture(scope="module")
def thousands(tables, tmp_path_factory):
    return make_carrier_dataset(tables, tmp_path_factory.mktemp("thousands"), 3000)


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("elastic_net_search", "cv_rmse"),
        ("feature_group_ablation", "test_rmse"),
        ("yearly_backtest", "rmse"),
        ("repeated_split_errors", "test_rmse"),
        ("tuned_lasso_predictions", "prediction"),
    ],
)
def test_model_queries_handle_thousands_of_carriers(spark, thousands, name, column):
    values = QUERIES[name](spark, thousands).toPandas()[column]
    assert len(values) and np.isfinite(values).all()
