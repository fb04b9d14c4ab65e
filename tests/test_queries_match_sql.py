"""Tests that every query with a SQL equivalent returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from airlag.plans.catalog import QUERIES, get_equivalent_sql
from tests.support.compare import assert_same_rows, run_sql
from tests.support.session import configured

QUERIES_WITH_SQL = [name for name in QUERIES if get_equivalent_sql(name)]


def assert_query_matches_sql(spark, name, data_dir):
    assert_same_rows(
        QUERIES[name](spark, data_dir),
        run_sql(get_equivalent_sql(name), data_dir),
        1e-8,
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    ["refresh_modelling_table", "flight_file_checks", "feature_drift", "worst_misses"],
)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize(
    "name", ["labelled_flights", "schedule_seconds", "cleaning_funnel"]
)
def test_matches_sql_with_ansi_mode_disabled(spark, awkward_dir, name):
    with configured(spark, {"spark.sql.ansi.enabled": "false"}):
        assert_query_matches_sql(spark, name, awkward_dir)
