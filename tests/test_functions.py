"""Tests for parsing numbers, booleans, dates, times and CSV lines. Corrupt values are synthetic."""

from __future__ import annotations

import math
import re
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airlag.functions.csv_text import field_count, parse_header
from airlag.functions.geo import EARTH_RADIUS_MILES, great_circle_miles
from airlag.functions.metrics import prediction_error, mae, rmse
from airlag.functions.schedule import (
    minutes_since_midnight,
    flight_date,
    schedule_seconds,
    utc_date,
)
from airlag.functions.values import parse_boolean, is_missing, parse_double
from airlag.sources.local import create_local_dataframe
from tests.support.flights import EDGE_CASE_VALUES

WHITE_SPACE = " \t\n\v\f\r"
NEAR_NUMERALS = st.text("0123456789+-.eE \t\x00\x7fdfx,:/", max_size=6)


def evaluate(spark, column, rows, schema="text string"):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    # Coalesce so that Spark runs generated code instead of constant-folding the rows into the plan.
    df = create_local_dataframe(spark, rows, schema).coalesce(1)
    return [row[0] for row in df.select(column).collect()]


def reference_parse_number(text):
    text = (text or "").strip(WHITE_SPACE)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    return float(text) if math.isfinite(float(text)) else None


def reference_parse_clock(text):
    text = (text or "").strip(WHITE_SPACE)
    if not re.fullmatch("[0-9]{1,4}", text) or int(text) > 2400 or int(text) % 100 > 59:
        return None
    return int(text) // 100 * 60 + int(text) % 100


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(NEAR_NUMERALS, min_size=200, max_size=400))
def test_number_and_time_parsing_match_python_reference(spark, texts):
    texts = [
        *texts,
        *EDGE_CASE_VALUES,
        "9" * 18,
        "9" * 19,
        "-" + "9" * 400,
        "9007199254740993",
    ]
    parsed = evaluate(
        spark, F.struct(parse_double("text"), minutes_since_midnight("text")), texts
    )
    assert [tuple(pair) for pair in parsed] == [
        (reference_parse_number(t), reference_parse_clock(t)) for t in texts
    ]


def test_parse_boolean(spark):
    texts = [
        "1",
        " T",
        "true",
        "Y",
        "yEs\n",
        "0",
        "f",
        "FALSE",
        " n ",
        "no",
        "NA",
        "2",
        "",
        None,
    ]
    assert (
        evaluate(spark, parse_boolean("text"), texts)
        == [True] * 5 + [False] * 5 + [None] * 4
    )


def test_is_missing_distinguishes_missing_from_malformed_values(spark):
    texts = [None, "", " \t", "NA", " NA\r", "NaN", "na", "NAB", " 7"]
    assert evaluate(spark, is_missing("text"), texts) == [True] * 5 + [False] * 4


@pytest.mark.parametrize(
    ("clock", "expected"),
    [
        (
            "hhmm",
            [
                662932500,
                662888100,
                662888100,
                662864400,
                662863500,
                662947200,
                None,
                None,
            ],
        ),
        (
            "lenient",
            [
                662932500,
                662888100,
                663123900,
                662896800,
                None,
                662947200,
                662908500,
                None,
            ],
        ),
    ],
)
def test_schedule_seconds_by_clock_mode(spark, clock, expected):
    times = ["1955", "0735", " 735", "100", "45", "2400", "1275", "7:35"]
    rows = [("2008", "01", "3", text) for text in times]
    schema = "year string, month string, dayofmonth string, text string"
    assert evaluate(spark, schedule_seconds("text", clock), rows, schema) == expected


def test_flight_date_is_null_for_invalid_dates(spark):
    cases = {
        ("2008", "2", "29"): "2008-02-29",
        ("1", "1", "1"): "0001-01-01",
        ("9999", " 12 ", "0031"): "9999-12-31",
        ("1900", "2", "29"): None,
        ("2008", "2", "30"): None,
        ("2008", "13", "1"): None,
        ("0", "1", "1"): None,
        ("2008", "1.0", "1"): None,
        ("2008", "+1", "1"): None,
    }
    schema = "year string, month string, dayofmonth string"
    assert evaluate(spark, flight_date().cast("string"), list(cases), schema) == list(
        cases.values()
    )


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2009, 1, 19, 0, 0, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
    ]
    dates = evaluate(spark, utc_date(F.col("instant")), timestamps, "instant timestamp")
    assert dates == [date(2009, 1, 19), date(1969, 12, 31)]


def test_csv_header_parsing_and_field_count(spark):
    lines = ['\N{BYTE ORDER MARK}"Year",A,"b,""c""",', "", 'a,"b']
    assert evaluate(spark, parse_header(F.col("text")), lines)[0][:2] == ["year", "a"]
    assert evaluate(spark, field_count(F.col("text")), lines) == [4, 1, 2]


def test_great_circle_miles(spark):
    points = [
        (0.0, 0.0, 0.0, 90.0),
        (40.0, 10.0, -40.0, 190.0),
        (100.0, 0.0, 80.0, 180.0),
    ]
    schema = "a double, b double, c double, d double"
    half_circumference = EARTH_RADIUS_MILES * math.pi
    miles = evaluate(spark, great_circle_miles(*"abcd"), points, schema)
    assert miles == pytest.approx(
        [half_circumference / 2, half_circumference, 0], abs=1e-3
    )


def test_error_metrics(spark):
    rows = [(1.0, 1.0), (2.0, 2.0), (3.0, 6.0)]
    schema = "arrdelay double, prediction double"
    metrics = F.array(rmse(prediction_error()), mae(prediction_error()))
    assert evaluate(spark, metrics, rows, schema) == [[math.sqrt(3), 1.0]]
