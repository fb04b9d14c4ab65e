"""Tests for loading CSV files with headers. Files are synthetic, some deliberately malformed."""

from __future__ import annotations

import csv
import gzip
import random

import pytest

from airlag.columns import FLIGHT_FIELDS, SOURCE_FIELDS
from airlag.jobs.ingest import load_airports, load_flights
from airlag.reports.data_quality import check_files
from airlag.sources.csv_files import (
    CsvFileSet,
    MissingColumnsError,
    open_flight_files,
    read_lines,
)
from airlag.sources.store import TableStore
from tests.support import flights as made_up
from tests.support.flights import (
    format_csv_line,
    format_csv_lines,
    make_flight,
    write_files,
)
from tests.support.session import configured, get_query_plan


def as_tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


def parse_with_python(files):
    rows = []
    for name, lines in files.items():
        non_blank_lines = (
            line.lstrip("\N{BYTE ORDER MARK}") for line in lines if line.strip()
        )
        header, *data_rows = csv.reader(non_blank_lines)
        header = [column.lower() for column in header]
        if name.endswith(".csv") and set(FLIGHT_FIELDS) <= set(header):
            padded_rows = (fields + [""] * len(header) for fields in data_rows)
            rows += [
                (
                    name,
                    *(fields[header.index(column)] or None for column in FLIGHT_FIELDS),
                )
                for fields in padded_rows
            ]
    return sorted(rows, key=repr)


@pytest.mark.parametrize(
    "block_bytes", ["128m", "700"], ids=["whole files", "many blocks"]
)
def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, block_bytes):
    files = made_up.generate_flight_files(random.Random(1))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        file_set = open_flight_files(spark, write_files(tmp_path, files))
        assert as_tuples(file_set.rows()) == parse_with_python(files)
    assert as_tuples(file_set.rejected.drop("file_path")) == [
        ("headless.csv", sorted(FLIGHT_FIELDS)),
        ("narrow.csv", ["taxiout"]),
    ]
    with pytest.raises(MissingColumnsError, match="narrow.csv lacks taxiout"):
        file_set.stop_on_rejected()


def test_check_files_reports_status_and_counts(spark, tmp_path):
    lines = made_up.generate_flight_files(random.Random(1))["plain.csv"]
    files = {"a.csv": lines, "b.csv": ["", "x,y", ""], "c.tmp": ["x"]}
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        checks_df = check_files(
            read_lines(spark, write_files(tmp_path, files)), "file_path"
        )
        rows = as_tuples(checks_df.drop("file_path", "missing_columns"))
    assert rows == [
        ("accepted", 29, len(lines) - 3, 2, 1, 1),
        ("ignored", 1, 0, 0, 0, 0),
        ("rejected", 1, 1, 0, 1, 0),
    ]


def test_reads_directories_globs_and_path_lists(spark, tmp_path):
    first_dir = write_files(tmp_path / "2007", {"a.csv": ["x,y", "1,2"]})
    second_dir = write_files(tmp_path / "2008", {"a.csv": ["y,x", "4,3"]})
    (tmp_path / "2008" / "b.csv.gz").write_bytes(gzip.compress(b"Y,X\r\n6,5\r\n"))
    expected = [("a.csv", "1", "2"), ("a.csv", "3", "4"), ("b.csv.gz", "5", "6")]
    for paths in ([first_dir + "/", second_dir], f"{tmp_path}/200?"):
        assert as_tuples(CsvFileSet(spark, paths, ["x", "y"]).rows()) == expected


def test_malformed_line_does_not_affect_other_rows(spark, tmp_path):
    long_value = "y" * 100_000
    lines = [
        "x,y",
        '"open,1',
        "#2,\\",
        '"""",""',
        ",",
        "3,4" + "," * 30_000,
        f" 5 ,{long_value}",
    ]
    rows = (
        CsvFileSet(spark, write_files(tmp_path, {"a": lines}), ["x", "y"])
        .rows()
        .collect()
    )
    expected = [
        ("#2", "\\"),
        ('"', None),
        (None, None),
        ("3", "4"),
        (" 5 ", long_value),
    ]
    assert [(row.x, row.y) for row in rows[1:]] == expected


def test_properly_quoted_text_round_trips(spark, tmp_path):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices('"",, \t\\#\'aé\0\x1a', k=rng.randrange(5)))
        for _ in range(3000)
    ]
    rows = [(str(i), *texts[i : i + 2]) for i in range(0, len(texts), 2)]
    quoting_modes = (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    lines = [
        "n,x,y",
        *(format_csv_line(row, rng.choice(quoting_modes)) for row in rows),
    ]
    df = CsvFileSet(spark, write_files(tmp_path, {"a": lines}), ["n", "x", "y"]).rows()
    expected = [tuple(field or None for field in row) for row in rows]
    assert as_tuples(df.drop("file_name")) == sorted(expected, key=repr)


def test_exported_files_preserve_empty_strings_and_newlines(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": ["x,y", '"",', '"two', 'lines",1']})
    df = CsvFileSet(spark, input_dir, ["x", "y"], exported=True).rows()
    assert as_tuples(df.drop("file_name")) == [("", None), ("two\nlines", "1")]


def test_flight_id_is_preserved_and_fails_validation_if_only_in_some_files(
    spark, tmp_path
):
    input_dir = write_files(
        tmp_path,
        {"a.csv": format_csv_lines([make_flight(7)], ["flight_id", *SOURCE_FIELDS])},
    )
    assert (
        open_flight_files(spark, input_dir)
        .stop_on_patchy_columns()
        .rows()
        .first()
        .flight_id
        == "7"
    )
    mixed_files = open_flight_files(
        spark, write_files(tmp_path, {"b.csv": format_csv_lines([make_flight(8)])})
    )
    ids_df = mixed_files.rows().select("file_name", "flight_id")
    assert as_tuples(ids_df) == [("a.csv", "7"), ("b.csv", None)]
    with pytest.raises(MissingColumnsError, match="b.csv, lack the flight_id"):
        mixed_files.stop_on_patchy_columns()


def test_control_character_lines_count_as_rows(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {"a.csv": [*format_csv_lines([make_flight()]), "\x1a", " \t", "\0\0", ""]},
    )
    years_df = open_flight_files(spark, input_dir).rows().select("year")
    assert as_tuples(years_df) == [("2008",), ("\0\0",), ("\x1a",)]
    assert (
        check_files(read_lines(spark, input_dir), "file_path").first().data_lines == 3
    )


@pytest.mark.parametrize("exported", [False, True])
def test_wide_file_does_not_widen_read_schema_of_other_files(spark, tmp_path, exported):
    wide_lines = [
        format_csv_line([*(f"c{n}" for n in range(300)), "y", "x"]),
        "," * 300 + "6,5",
    ]
    files = {"a": ["x,y", "1,2"], "b": ["y,x", "4,3"], "wide [1] 100%": wide_lines}
    df = CsvFileSet(
        spark, write_files(tmp_path, files), ["x", "y"], exported=exported
    ).rows()
    assert as_tuples(df) == [
        ("a", "1", "2"),
        ("b", "3", "4"),
        ("wide [1] 100%", "5", "6"),
    ]
    for scan in get_query_plan(df).split("\n\n"):
        assert "c299:string" not in scan or "/wide" in scan


def test_header_detection_avoids_full_file_scan(spark, tmp_path):
    content = b"x,y\n" + b"".join(b"%d,0\n" % i for i in range(5_000_000))
    # Truncate the gzip stream so that a full read would fail.
    (tmp_path / "cut.csv.gz").write_bytes(
        gzip.compress(content, compresslevel=1)[:-1000]
    )
    assert (
        CsvFileSet(spark, str(tmp_path), ["x", "y"])
        .stop_on_rejected()
        .rejected.isEmpty()
    )


def test_load_flights_casts_types_and_is_idempotent(spark, tmp_path, caplog):
    files = {
        "a.csv": format_csv_lines(
            [make_flight(arrdelay=" 7 "), make_flight(arrdelay="NA")]
        ),
        "b.csv": ["year"],
    }
    input_dir = write_files(tmp_path / "in", files)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        load_flights(spark, input_dir, output_dir)
    store = TableStore(spark, output_dir)
    flights_df = store.read("flights")
    assert flights_df.columns == ["file_name", *FLIGHT_FIELDS]
    assert as_tuples(flights_df.select("arrdelay", "cancelled")) == [
        (7, False),
        (None, False),
    ]
    assert as_tuples(store.read("rejected_files").select("file_name")) == [("b.csv",)]
    assert "b.csv lacks arrdelay" in caplog.text


def test_load_airports_parses_rows_and_rejects_missing_columns(spark, tmp_path):
    files = {
        "good": ["LONG,name,iata,lat", '-70.5,"Big ""A"", North",007, 41 ', "NA,,1E3"],
        "bad": ["iata,lat"],
        "empty": [],
    }
    input_dir = write_files(tmp_path / "in", files)
    output_dir = str(tmp_path / "out")
    airports_df = load_airports(spark, f"{input_dir}/good", output_dir)
    assert as_tuples(airports_df) == [("007", 41.0, -70.5), ("1E3", None, None)]
    for name in ("bad", "empty"):
        with pytest.raises(MissingColumnsError):
            load_airports(spark, f"{input_dir}/{name}", output_dir)
