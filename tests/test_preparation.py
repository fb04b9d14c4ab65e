"""Tests for cleaning, indexing, splitting and encoding on small synthetic flight datasets."""

from __future__ import annotations

import pytest

from airlag.columns import POST_TAKEOFF_FIELDS, Target
from airlag.operators.carriers import carrier_codes, index_carriers, index_new_carriers
from airlag.operators.encoding import (
    CALENDAR_WIDTHS,
    LinearFeatures,
    TreeFeatures,
    detect_categories,
    one_hot,
)
from airlag.operators.modelling import build_modelling_table
from airlag.operators.preparation import clean_flights, parse_airports, parse_flights
from airlag.operators.split import hash_split, random_split
from airlag.plans.inputs import read_flights_and_airports
from airlag.settings import Settings
from airlag.sources.local import create_local_dataframe
from tests.support.compare import assert_same_rows
from tests.support.flights import airports, make_flight, make_dataframe


def test_clean_flights_drops_invalid_rows(spark):
    flights = [
        make_flight(1),
        make_flight(2, cancelled="1", tailnum=None),
        make_flight(3, origin="A02"),
        make_flight(4, crsdeptime="2300", crsarrtime="0100"),
        make_flight(5, arrdelay="NaN"),
        make_flight(6, taxiout="NA"),
        make_flight(7, origin="HUB "),
        make_flight(8, dest=None),
        make_flight(9, dest="A15"),
        make_flight(10, uniquecarrier=None),
        make_flight(11, month="2", dayofmonth="30"),
    ]
    clean_df = clean_flights(
        make_dataframe(spark, "flights", flights),
        make_dataframe(spark, "airports", airports()),
    )
    rows = sorted(clean_df.collect())
    assert [row.flight_id for row in rows] == [1, 2, 3, 3, 4]
    assert rows[-1].crsdeptime - rows[-1].crsarrtime == 79_200
    assert not set(clean_df.columns) & set(POST_TAKEOFF_FIELDS)


def test_cleaning_gives_same_rows_for_typed_and_raw_inputs(spark, awkward_dir):
    flights_df, airports_df = read_flights_and_airports(spark, awkward_dir)
    typed_df = clean_flights(parse_flights(flights_df), parse_airports(airports_df))
    assert_same_rows(typed_df, clean_flights(flights_df, airports_df))


def test_column_names_are_case_insensitive(spark, awkward_dir):
    input_dfs = read_flights_and_airports(spark, awkward_dir)
    uppercase_dfs = (df.toDF(*map(str.upper, df.columns)) for df in input_dfs)
    assert_same_rows(
        build_modelling_table(*uppercase_dfs).rows,
        build_modelling_table(*input_dfs).rows,
    )


def test_features_do_not_leak_later_outcomes():
    assert {"depdelay", "taxiout"} <= set(Target("arrdelay").features)
    assert not {"depdelay", "taxiout", "arrdelay"} & set(Target("depdelay").features)
    assert len(Target("depdelay").continuous_features) == 8


@pytest.mark.parametrize(
    "wrong",
    [
        {"label": "airtime"},
        {"clock": "utc"},
        {"mix": 2},
        {"folds": 1},
        {"penalties": ()},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


def test_carriers_are_ranked_by_labelled_flight_count_then_code(spark):
    flights = [make_flight(uniquecarrier=code) for code in ("B", "B", "C", "A", None)]
    flights += [make_flight(uniquecarrier="C", arrdelay="NA")] * 5
    index = index_carriers(make_dataframe(spark, "flights", flights))
    assert carrier_codes(index) == ("B", "A", "C")

    new_flights_df = make_dataframe(
        spark, "flights", [make_flight(uniquecarrier=code) for code in "ZZAY"]
    )
    assert sorted(index_new_carriers(index, new_flights_df).collect()) == [
        ("Y", 1, 3),
        ("Z", 2, 4),
    ]


def test_hash_split_depends_only_on_key_and_seed(spark):
    ids_df = spark.range(-1000, 1000).toDF("flight_id")
    split_df = hash_split(ids_df)
    assert_same_rows(split_df, hash_split(ids_df.repartition(7)))
    assert split_df.exceptAll(hash_split(ids_df, Settings(seed=1))).count() > 1000


@pytest.mark.parametrize("split", [hash_split, random_split])
def test_split_proportions(spark, split):
    counts_df = (
        split(spark.range(30_000).toDF("flight_id"))
        .groupBy("split_name", "fold")
        .count()
    )
    expected = {
        ("train", 0): 7000,
        ("train", 1): 7000,
        ("train", 2): 7000,
        ("test", None): 9000,
    }
    assert {row[:2]: row[2] for row in counts_df.collect()} == pytest.approx(
        expected, abs=400
    )


def test_one_hot_is_all_zeros_for_last_or_invalid_category(spark):
    df = create_local_dataframe(
        spark, [(v,) for v in (0.0, 2.0, 3.0, 1.5, -1.0, 1e300)], "v double"
    )
    vectors = [row[0] for row in df.select(one_hot("v", 3)).collect()]
    assert vectors == [[1, 0, 0], [0, 0, 1]] + [[0, 0, 0]] * 4


def test_linear_feature_names():
    features = LinearFeatures(("taxiout",), CALENDAR_WIDTHS | {"uniquecarrierint": 2})
    names = features.names(("B", "A", "C"))
    assert len(names) == 1 + 7 + 12 + 2
    assert names[:2] == ["taxiout", "dayofweek=0"]
    assert names[-3:] == ["month=11", "uniquecarrier=B", "uniquecarrier=A"]


def test_category_detection_is_exact_beyond_the_first_rows(spark):
    df = spark.range(5000).selectExpr(
        "double(id % 15 - 3) AS fifteen",
        "double(id % 16) AS sixteen",
        "double(if(id = 4999, 99, id % 15)) AS late_sixteenth",
        "if(id % 2 = 0, double('-0'), 0D) AS zero",
    )
    categories = detect_categories(df, df.columns, 15)
    assert categories == {"fifteen": [0, -3, -2, -1, *range(1, 12)], "zero": [0]}
    assert str(categories["zero"]) == "[0.0]"


def test_tree_vectors_index_categories_and_set_nominal_metadata(spark):
    df = create_local_dataframe(
        spark, [(5.0, 1.5), (0.0, 2.5), (7.0, 3.5)], "month double, taxiout double"
    )
    vectors_df = df.select(
        TreeFeatures(df.columns, {"month": [0.0, 5.0]}).vector("features")
    )
    assert [list(row[0]) for row in vectors_df.collect()] == [
        [1, 1.5],
        [0, 2.5],
        [2, 3.5],
    ]
    ml_attrs = vectors_df.schema["features"].metadata["ml_attr"]["attrs"]
    assert ml_attrs == {"nominal": [{"idx": 0, "name": "month", "num_vals": 3}]}
