"""Tests for CSV exports larger than one block. Files are synthetic, some deliberately malformed."""

from __future__ import annotations

import gzip
import random
from collections import Counter

import pytest

from airlag.sources.csv_files import CsvFileSet
from tests.support.session import configured, get_query_plan

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def read(spark, path, max_partition_bytes):
    return read_row_counts(spark, path, max_partition_bytes, "x", "y")


def read_row_counts(spark, path, max_partition_bytes, *columns):
    with configured(spark, {MAX_PARTITION_BYTES_KEY: max_partition_bytes}):
        df = CsvFileSet(spark, str(path), ["x", "y"], exported=True).rows()
        return Counter(map(tuple, df.selectExpr(*columns).collect()))


def field(value):
    return "" if value is None else '"' + value.replace('"', '""') + '"'


@pytest.mark.parametrize("row_count", [300, 1200])
@pytest.mark.parametrize("text", ["only one line", "on two\nlines"])
def test_partition_size_stays_bounded_as_file_grows(spark, tmp_path, text, row_count):
    rows = [(f"{i:04}", text) for i in range(row_count)]
    (tmp_path / "a.csv").write_text(
        "x,y\n" + "".join(f"{x},{field(y)}\n" for x, y in rows)
    )
    actual = list(
        read_row_counts(
            spark, tmp_path, "2k", "x", "y", "spark_partition_id()"
        ).elements()
    )
    assert sorted((x, y) for x, y, _ in actual) == rows
    assert max(Counter(partition_id for _, _, partition_id in actual).values()) <= 150


def test_values_are_preserved_across_block_boundaries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("airlag.sources.csv_records._LINES_PER_STRETCH", 3)
    rng = random.Random(7)
    texts = [
        "".join(rng.choices('"", \t\\#é\0\r\n\n', k=rng.randrange(7)))
        for _ in range(600)
    ]
    rows = [(text, rng.choice([None, rng.choice(texts)])) for text in texts]
    rows[300:300] = [("longer than a block", "1,2\n\n" * 400)] * 2
    body = "".join(f"{field(y)},{field(x)}\n" for x, y in rows)
    (tmp_path / "a.csv").write_bytes(f"Y,X\n{body}".encode())
    assert read(spark, tmp_path, "701") == Counter(rows)


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_split_read_matches_whole_file_read(spark, tmp_path, ending):
    single_line = [
        '1,5" disk',
        "",
        " ",
        "short",
        "2,long,er",
        '"",',
        '"a"b,3',
        "#4,\\",
        "x,y",
    ]
    multiline = [*single_line, '"one', "", 'two ""2""","three', 'four"']
    files = {
        "a [1]+%.csv": single_line * 9,
        "b.csv": multiline * 9,
        "small.csv": multiline,
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes(
            ending.join(["\N{BYTE ORDER MARK}x,y", *lines]).encode()
        )
    unsplit_counts = read(spark, tmp_path, "128m")
    assert unsplit_counts['one\n\ntwo "2"', "three\nfour"] == 10
    assert read(spark, tmp_path, "199") == unsplit_counts


def test_single_line_records_are_read_without_shuffle(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n" + '1,"a, ""b"""\n' * 200)
    with configured(spark, {MAX_PARTITION_BYTES_KEY: "1k"}):
        plan = get_query_plan(
            CsvFileSet(spark, str(tmp_path), ["x", "y"], exported=True).rows()
        )
    assert "hashpartitioning" not in plan
    assert plan.count("from_csv(") == 1


def test_reads_compressed_file_larger_than_block_size(spark, tmp_path):
    rows = [(str(i), "a\nb") for i in range(200)]
    text = "x,y\r\n" + "".join(f"{x},{field(y)}\r\n" for x, y in rows)
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(text.encode()))
    assert read(spark, tmp_path, "100") == Counter(rows)
