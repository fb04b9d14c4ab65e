"""Tests that sketch-based and bootstrap estimates match exact results within their error bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pytest import approx

from airlag.columns import CONTINUOUS_FEATURES
from airlag.plans import sql
from airlag.plans.catalog import QUERIES
from tests.support.compare import run_sql
from tests.support.flights import append_parquet_files


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_reference_rows(relation, data_dir):
    return run_sql(f"SELECT * FROM {relation}", data_dir).to_pandas()


def assert_is_quantile(estimate, values, probability):
    count = len(values)
    assert np.isclose(values, estimate, rtol=0, atol=1e-9).any()
    assert (values < estimate - 1e-9).sum() <= (probability + 0.002) * count + 1
    assert (values <= estimate + 1e-9).sum() >= (probability - 0.002) * count - 1


def test_delay_quantiles(spark, data_dir):
    flights_pdf = query_reference_rows(sql.CLEAN, data_dir)
    groups = {None: flights_pdf, **dict(list(flights_pdf.groupby("uniquecarrier")))}
    rows = QUERIES["delay_quantiles"](spark, data_dir).collect()
    assert len(rows) == 6 * len(groups)
    for row in rows:
        delays = groups[row.uniquecarrier].arrdelay.to_numpy()
        assert row.row_count == len(delays)
        assert_is_quantile(row.delay, delays, row.probability)


def test_feature_bin_edges(spark, data_dir):
    train_pdf = query_reference_rows(f"{sql.SPLIT} WHERE trains", data_dir)
    rows = QUERIES["feature_bin_edges"](spark, data_dir).collect()
    assert {row[:3] for row in rows} == {
        (name, edge_no, len(train_pdf))
        for name in CONTINUOUS_FEATURES
        for edge_no in range(1, 32)
    }
    for row in rows:
        assert_is_quantile(
            row.edge, train_pdf[row.feature].to_numpy(), row.edge_no / 32
        )


def test_code_cardinalities(spark, data_dir):
    statement = f"""
        SELECT flight_year, field_name, count(code), count(DISTINCT code)
        FROM (
            SELECT year({sql.FLIGHT_DATE}) AS flight_year, uniquecarrier, flightnum, tailnum,
                   origin, dest, length(origin) || ':' || origin || dest AS route
            FROM flights WHERE {sql.parse_number("arrdelay")} IS NOT NULL AND flight_year IS NOT NULL
        ) UNPIVOT INCLUDE NULLS (
            code FOR field_name IN (uniquecarrier, flightnum, tailnum, origin, dest, route)
        )
        GROUP BY field_name, ROLLUP (flight_year)
    """
    exact_counts = zip(*run_sql(statement, data_dir).to_pydict().values())
    rows = QUERIES["code_cardinalities"](spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in rows} == {
        (year, field): (non_null_count, approx(distinct_count, rel=0.03, abs=1))
        for year, field, non_null_count, distinct_count in exact_counts
    }


def test_prediction_intervals(spark, data_dir):
    scored_pdf = query_reference_rows(
        f"(SELECT *, round(-miss, 6) AS residual FROM {sql.SCORED})", data_dir
    )
    grouped = scored_pdf.groupby(["model_name", "uniquecarrier"])
    groups = {key: group for key, group in grouped if group.trains.any()}
    rows = QUERIES["prediction_intervals"](spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        group = groups[row[:2]]
        train_residuals = group.residual[group.trains].to_numpy()
        test_residuals = group.residual[~group.trains]
        assert (row.train_rows, row.test_rows) == (
            len(train_residuals),
            len(test_residuals),
        )
        assert_is_quantile(row.low_offset, train_residuals, 0.05)
        assert_is_quantile(row.high_offset, train_residuals, 0.95)
        in_interval = test_residuals.between(
            row.low_offset - 1e-9, row.high_offset + 1e-9
        )
        assert row.coverage == (
            approx(in_interval.mean()) if len(test_residuals) else None
        )


@pytest.mark.parametrize(
    "copies", [1, 3], ids=["plain", "every airport listed three times"]
)
def test_bootstrap_matches_delta_method(spark, tables, tmp_path, copies):
    overrides = {
        "flights": tables["flights"][:1800],
        "airports": tables["airports"] * copies,
    }
    data_dir = append_parquet_files(tmp_path, tables | overrides)
    scored_pdf = query_reference_rows(sql.SCORED, data_dir)
    rows = QUERIES["rmse_bootstrap_interval"](spark, data_dir).collect()
    assert {row.model_name for row in rows} == set(scored_pdf.model_name)
    for row in rows:
        squared_errors = scored_pdf.miss[scored_pdf.model_name == row.model_name] ** 2
        rmse = np.sqrt(squared_errors.mean())
        std_error = squared_errors.std() / (2 * rmse * np.sqrt(len(squared_errors)))
        assert (row.row_count, row.rmse) == (len(squared_errors), approx(rmse))
        assert row.std_error == approx(std_error, rel=0.2)
        assert row.rmse_low == approx(rmse - 1.96 * std_error, abs=std_error)
        assert row.rmse_high == approx(rmse + 1.96 * std_error, abs=std_error)
