"""Tests for report edge cases, using small synthetic datasets with hand-calculated results."""

from __future__ import annotations
from math import log, sqrt

from pytest import approx
from airlag.operators.preparation import clean_flights
from airlag.reports import accuracy, data_quality, profiles, small_models
from airlag.sources.local import create_local_dataframe
from tests.support.flights import airports, make_flight, make_dataframe


def make_scored_df(spark, pairs):
    """Build a DataFrame of (prediction, actual delay) pairs for one model and origin, with IDs from 0."""
    rows = [("m", "A", flight_id, *pair) for flight_id, pair in enumerate(pairs)]
    schema = "model_name string, origin string, flight_id int, prediction double, arrdelay double"
    return create_local_dataframe(spark, rows, schema)


def test_auc_gives_half_credit_to_tied_predictions(spark):
    # Late: 20, 15, 1. On time: 15 (after rounding) and 5. Concordant pairs: 2 + 1.5 + 0 of 6.
    scored_df = make_scored_df(
        spark, [(20, 30), (15, 15), (1, 99), (14.9999999, 14), (5, 0)]
    )
    assert accuracy.evaluate_late_classification(scored_df).first() == (
        "m",
        2,
        1,
        1,
        1,
        approx(3.5 / 6),
    )


def test_calibration_floors_predictions_to_bin_lower_bound(spark):
    calibration_df = accuracy.compute_calibration(
        make_scored_df(spark, [(-3, 0), (-10, -6), (0, 1), (9.9, 9.9), (10, 10)])
    )
    assert sorted(row[1:] for row in calibration_df.collect()) == [
        approx((-10, 2, -6.5, -3, sqrt(12.5))),
        approx((0, 2, 4.95, 5.45, sqrt(0.5))),
        (10, 1, 10, 10, 0),
    ]


def test_error_ranking_breaks_ties_by_flight_id(spark):
    scored_df = make_scored_df(spark, [(0, 4), (5, 0), (0, 5.0000001), (0, -9), (5, 0)])
    largest_errors_df = accuracy.find_largest_errors(scored_df, per_origin=3).select(
        "miss_rank", "flight_id"
    )
    assert sorted(largest_errors_df.collect()) == [(1, 3), (2, 1), (3, 2)]


def test_paired_comparison_treats_equal_absolute_errors_as_tie(spark):
    # The squared errors differ by -8, 0 and 2: a mean of -2 and a sample variance of 28.
    rows = [
        ("a", "b", *predictions, 0) for predictions in [(1, 3), (2, -2), (1.5, 0.5)]
    ]
    schema = "model_a string, model_b string, prediction_a double, prediction_b double, arrdelay int"
    row = accuracy.compute_paired_differences(
        create_local_dataframe(spark, rows, schema)
    ).first()
    assert row[2:] == approx((3, -2, sqrt(28 / 3), 1, 1))


def test_every_segment_counts_each_flight_once(spark):
    segment_exprs = (
        "'NA' uniquecarrier",
        "if(flight_id = 0, 'A', 'B') dest",
        "1999 flight_year",
    )
    scored_df = make_scored_df(spark, [(1, 0), (0, 7)]).selectExpr(
        "*", *segment_exprs, "6D month"
    )
    shared_segments = [
        ("all", "all"),
        ("uniquecarrier", "NA"),
        ("origin", "A"),
        ("year", "1999"),
    ]
    assert {
        row[1:3]: row[3:]
        for row in accuracy.compute_segment_errors(scored_df).collect()
    } == {
        **dict.fromkeys([*shared_segments, ("month", "6")], (2, 5, -3)),
        ("dest", "A"): (1, 1, 1),
        ("dest", "B"): (1, 7, -7),
    }


def test_naive_predictors_fall_back_to_overall_mean(spark):
    # The training mean is 20. The test flight has a known carrier and an unseen route.
    rows = [("train", "X", "A", "B", 0, 0), *[("train", "Y", "A", "B", 0, 30)] * 2]
    rows += [("test", "Y", "B", "A", 26, 27)]
    base_schema = "split_name string, uniquecarrier string, origin string, dest string"
    split_df = create_local_dataframe(
        spark, rows, f"{base_schema}, depdelay double, arrdelay double"
    )
    errors = {
        row.predictor: row.rmse
        for row in accuracy.evaluate_naive_predictors(split_df).collect()
    }
    assert errors == dict(
        on_time=27, depdelay=1, overall_mean=7, carrier_mean=3, route_mean=7
    )


def test_group_regression_requires_thirty_rows_and_non_collinear_features(spark):
    rows = [("enough", "train", n, n % 4) for n in range(30)]
    rows += [("few", "train", n, n % 4) for n in range(29)] + [("few", "test", 1, 1)]
    rows += [("on a line", "train", n, 2 * n) for n in range(40)] + [
        ("enough", "test", 1, 1)
    ]
    split_df = create_local_dataframe(
        spark, rows, "origin string, split_name string, depdelay int, taxiout int"
    )
    delay_expr = (
        "5D + 2 * depdelay - taxiout + if(split_name = 'test', 3, 0) AS arrdelay"
    )
    fits = small_models.regress_per_group(
        split_df.selectExpr("*", delay_expr)
    ).collect()
    assert {row.origin: row[1:] for row in fits} == {
        "enough": approx((30, 1, 5, 2, -1, 3)),
        "few": (29, 1, None, None, None, None),
        "on a line": (40, 0, None, None, None, None),
    }


def test_population_stability_deduplicates_decile_bin_edges(spark):
    # The bin edges are 1 and 2, giving baseline counts of 8, 2, 0 and current counts of 1, 0, 1.
    baseline, current = (
        [(value,) for value in values] for values in ([1] * 8 + [2, 2], [1, 7])
    )
    inputs = (
        create_local_dataframe(spark, rows, "x double") for rows in (baseline, current)
    )
    proportions = zip(
        (8.5 / 11.5, 2.5 / 11.5, 0.5 / 11.5), (1.5 / 3.5, 0.5 / 3.5, 1.5 / 3.5)
    )
    psi = sum((after - before) * log(after / before) for before, after in proportions)
    assert profiles.compute_population_stability(*inputs, ["x"]).first()[1:] == approx(
        (3, 1.2, 4, psi)
    )


def test_spearman_correlation_uses_average_rank_for_ties(spark):
    # The centred ranks are -1.5, 0, 0, 1.5 for x and -1.5, -0.5, 0.5, 1.5 for y.
    rows = [(0, 1, 5), (1, 2, 5), (1, 3, 5), (10, 4, 5)]
    df = create_local_dataframe(spark, rows, "x double, y double, z double")
    assert {
        row[:2]: row[2:]
        for row in profiles.compute_correlations(df, "y", ["x", "z"]).collect()
    } == {
        ("x", "y"): approx((15 / sqrt(66 * 5), 4.5 / sqrt(4.5 * 5))),
        ("x", "z"): (None, None),
        ("y", "z"): (None, None),
    }


def test_funnel_counts_join_fanout_and_flags_one_percent_row_loss(spark):
    # A02 appears twice in the airports table, so the join duplicates its flights.
    flights = [make_flight(dest="A02")] * 49 + [
        make_flight(),
        make_flight(taxiout="NA"),
        make_flight(dest="?"),
    ]
    flights += [
        make_flight(origin="?"),
        make_flight(arrdelay="NA"),
        make_flight(year=None, arrdelay=None),
    ]
    inputs = make_dataframe(spark, "flights", flights), make_dataframe(
        spark, "airports", airports()
    )
    assert {
        row.year: row[1:]
        for row in data_quality.compute_funnel_by_year(*inputs).collect()
    } == {
        "2008": (54, 53, 52, 100, 99, 0.01, False),
        None: (1, 0, 0, 0, 0, None, None),
    }


def test_overnight_flight_matches_route_timezone_offset(spark):
    scheduled_times = [("800", "1100"), ("2300", "200"), ("800", "1000")]
    flights = [
        make_flight(crsdeptime=dep, crsarrtime=arr, crselapsedtime="120")
        for dep, arr in scheduled_times
    ]
    clean_df = clean_flights(
        make_dataframe(spark, "flights", flights),
        make_dataframe(spark, "airports", airports()),
    )
    assert data_quality.compute_route_timezone_offsets(clean_df).collect() == [
        ("HUB", "A01", 3, 60, 1, 1)
    ]
