"""Read CSV files with headers, resolving columns by name in each file.

Spark's CSV reader takes the column names from one file and maps all others by position, so a file
with reordered columns would be silently misread. Here the executors first read each file's header.
Each data line is then split once, and columns are selected by their position in that file.
"""

from __future__ import annotations

import json
import logging
import re
from codecs import BOM_UTF8
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.columns import AIRPORT_FIELDS, FLIGHT_FIELDS
from airlag.functions.constants import typed_literal
from airlag.functions.csv_text import parse_header, split_fields
from airlag.functions.values import is_blank, quoted
from airlag.operators.joins import join_lookup
from airlag.sources.csv_records import extract_data_records
from airlag.sources.filesystem import FileSystem, escape_glob
from airlag.sources.scratch import materialize
from airlag.sources.sessions import bind_to_session, clone_session

CSV_SUFFIX = ".csv"

_LOG = logging.getLogger(__name__)
_EXAMPLES_IN_MESSAGE = 20
_UNICODE_NONCHARACTER = chr(0xFFFF)

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_WHOLE_FILE_PARTITION_SIZE = "256g"
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"

_EXPORTED_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    # If unset, this defaults to NUL and the parser drops NULs from quoted fields.
    "charToEscapeQuoteEscaping": _UNICODE_NONCHARACTER,
    # With a null marker that never occurs, Spark reads only unquoted empty fields as null.
    "nullValue": _UNICODE_NONCHARACTER,
    "maxColumns": 250_000,
}
# `from_csv` uses `_UNICODE_NONCHARACTER` as its line separator, so use another noncharacter here.
_EXPORTED_RECORD_OPTIONS = _EXPORTED_CSV_OPTIONS | {
    "charToEscapeQuoteEscaping": chr(0xFFFE)
}


class MissingColumnsError(ValueError):
    """Raised when a file's header is missing a required column."""


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], suffix: str = ""
) -> DataFrame:
    """Read the files ending in `suffix` as `file_path`, `line_no` and `line_text` rows.

    `line_no` is only suitable for finding a file's first line. It increases within the file's
    first block, which one task reads from the start, and is null in later blocks.
    """
    return (
        spark.read.option("pathGlobFilter", f"*{suffix}")
        .text(paths)
        .selectExpr(
            "_metadata.file_path",
            "if(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS line_no",
            "value AS line_text",
        )
    )


def extract_headers(lines: DataFrame, file_column: str) -> DataFrame:
    """Return each file's `header`, the `line_text` with the lowest `line_no`."""
    numbered_lines = lines.filter("line_no IS NOT NULL")
    return numbered_lines.groupBy(file_column).agg(
        F.min_by("line_text", "line_no").alias("header")
    )


def missing_columns(header_names: Column, required: Sequence[str]) -> Column:
    """Return a sorted array of the required columns missing from `header_names`."""
    return F.array_except(
        typed_literal(sorted(required), "array<string>"), header_names
    )


@dataclass(frozen=True)
class _Summary:
    files: int
    rejected: int
    columns: list[str]
    patchy_columns: list[str]


class CsvFileSet:
    """A set of CSV files, each accepted or rejected based on whether it has the required columns.

    Column names are case-insensitive. If a name is duplicated, the first occurrence is used.

    Args:
        spark: The Spark session.
        paths: Files, directories or glob patterns.
        required: Lower-case names of the columns that a file must have.
        optional: Columns included if any accepted file has them; null for the other files.
        suffix: Only files whose names end in this suffix are read.
        exported: Whether the files were written by a CSV library, so quoting can be trusted: a
            quoted field may span lines, and a quoted empty field is an empty string, not null.
            Otherwise every line is one row, and an unbalanced quote corrupts only that row. In
            both modes, large uncompressed files are split across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: str | Sequence[str],
        required: Sequence[str],
        optional: Sequence[str] = (),
        suffix: str = "",
        exported: bool = False,
    ) -> None:
        self._spark = spark
        self._paths = [paths] if isinstance(paths, str) else list(paths)
        self._wanted = [*optional, *required]
        self._suffix = suffix
        self._exported = exported
        self._headers = materialize(self._read_headers(required))
        self._summary = self._summarize(required)

    @property
    def rejected(self) -> DataFrame:
        """The `file_path`, `file_name` and `missing_columns` of each rejected file."""
        rejected_files = self._headers.filter("size(missing_columns) > 0")
        return rejected_files.select("file_path", "file_name", "missing_columns")

    def stop_on_rejected(self) -> CsvFileSet:
        if not self._summary.files:
            raise MissingColumnsError(
                f"no *{self._suffix} file with a header in {self._paths}"
            )
        if self._summary.rejected:
            raise MissingColumnsError(self._rejection_message())
        return self

    def stop_on_patchy_columns(self) -> CsvFileSet:
        """Raise `MissingColumnsError` if an optional column is in only some accepted files."""
        for name in self._summary.patchy_columns:
            files_missing_column = self._accepted().filter(
                f"positions[{self._wanted.index(name)}] < 0"
            )
            count, example = files_missing_column.agg(
                F.count("*"), F.min("file_name")
            ).first()
            raise MissingColumnsError(
                f"{count} CSV file(s), such as {example}, lack the {name} that the others have"
            )
        return self

    def warn_of_rejected(self) -> CsvFileSet:
        if self._summary.rejected:
            _LOG.warning("%s", self._rejection_message())
        return self

    def rows(self) -> DataFrame:
        """Return `file_name` and string columns for each non-blank data row of the accepted files.

        Empty and missing fields are null, and extra fields are ignored.
        """
        return (
            self._exported_rows()
            if self._exported
            else self._picked(self._split_lines())
        )

    def _picked(self, lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
        column_positions = (files or self._accepted()).select(
            "file_path", "file_name", "positions"
        )
        column_exprs = []
        for name in self._summary.columns:
            field = f"get(fields, get(positions, {self._wanted.index(name)}))"
            column_exprs.append(field if self._exported else f"nullif({field}, '')")
        projected_df = join_lookup(lines, column_positions, ["file_path"]).selectExpr(
            "file_name", *column_exprs
        )
        return projected_df.toDF("file_name", *self._summary.columns)

    def _split_lines(self) -> DataFrame:
        lines = self._lines_by_block(self._spark.conf.get(_MAX_PARTITION_BYTES_KEY))
        data_lines = lines.filter(~F.col("is_header") & ~is_blank("line"))
        fields_df = data_lines.select(
            "file_path", split_fields(F.col("line")).alias("fields")
        )
        return bind_to_session(fields_df, self._spark)

    def _lines_by_block(
        self,
        block_size: str,
        paths: list[str] | None = None,
        separator: str | None = None,
    ) -> DataFrame:
        """Read all lines with one file block per partition, so tasks can identify header lines."""
        spark_conf = dict.fromkeys(
            [_MAX_PARTITION_BYTES_KEY, "spark.sql.files.openCostInBytes"], block_size
        )
        spark_conf["spark.sql.files.maxPartitionNum"] = str(2**31 - 1)
        reader = clone_session(self._spark, spark_conf).read
        text_df = reader.text(
            paths or self._paths, lineSep=separator, pathGlobFilter=f"*{self._suffix}"
        )
        lines = text_df.selectExpr(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() & (1L << 33) - 1 AS line_no",
            "value AS line",
        )
        return lines.withColumn("is_header", F.expr("block = 0 AND line_no = 0"))

    def _exported_rows(self) -> DataFrame:
        """Read exported files grouped by similar column count, as Spark's parser needs a schema."""
        files = self._accepted().withColumn(
            "scale", F.expr("floor(log2(size(names) + 32))")
        )
        is_large = F.col("file_size") > self._spark._jconf.filesMaxPartitionBytes()
        should_split = is_large & ~F.col("file_path").rlike(_COMPRESSED_SUFFIX_PATTERN)
        dfs = self._read_whole(files, ~should_split) + self._read_in_blocks(
            files.filter(should_split)
        )
        return reduce(DataFrame.union, dfs or [self._picked(self._split_lines())])

    def _read_whole(self, files: DataFrame, file_filter: Column) -> list[DataFrame]:
        """Read the exported files matching a filter on `file_path` and `file_size`."""
        files = files.filter(file_filter)
        width_groups = files.groupBy("scale").agg(
            F.count("*").alias("files"),
            F.mode(F.to_json("names")).alias("commonest"),
            F.max(F.size("names")).alias("widest"),
        )
        dfs = []
        for group in sorted(width_groups.collect(), key=lambda group: -group.files):
            group_files, paths = (
                files.filter(F.col("scale") == group.scale),
                self._paths,
            )
            if dfs:
                # Use explicit paths for the smaller groups to avoid rescanning the other files.
                paths = [
                    escape_glob(unquote(uri))
                    for (uri,) in group_files.select("file_path").collect()
                ]
            fields = list(
                map(
                    quoted,
                    _build_positional_names(json.loads(group.commonest), group.widest),
                )
            )
            reader = self._spark.read.options(**_EXPORTED_CSV_OPTIONS)
            reader = reader.schema(", ".join(f"{field} string" for field in fields))
            lines = reader.csv(paths, pathGlobFilter=f"*{self._suffix}").selectExpr(
                "_metadata.file_path",
                "_metadata.file_size",
                f"array({', '.join(fields)}) fields",
            )
            # Filtering on file metadata lets Spark prune files without opening them.
            dfs.append(self._picked(lines.filter(file_filter), group_files))
        return dfs

    def _read_in_blocks(self, files: DataFrame) -> list[DataFrame]:
        """Read exported files that are too large for a single task."""
        file_groups = defaultdict(list)
        file_metadata = files.selectExpr(
            "file_path", "header_bytes", "scale", "size(names) AS width"
        )
        for file in sorted(file_metadata.collect()):
            line_ending = _detect_line_ending(
                self._spark, unquote(file.file_path), file.header_bytes
            )
            file_groups[line_ending, file.scale].append(file)
        dfs = []
        for (line_ending, _), group in file_groups.items():
            paths = [escape_glob(unquote(file.file_path)) for file in group]
            records = extract_data_records(self._lines_ending_in(line_ending, paths))
            dfs.append(
                self._picked(
                    _parse_records(records, max(file.width for file in group)), files
                )
            )
        return dfs

    def _lines_ending_in(self, line_ending: str, paths: list[str]) -> DataFrame:
        """Split lines on `line_ending` or LF, keeping other CRs as data like Spark's CSV reader."""
        separator = None if line_ending == "\r" else "\n"
        lines = self._lines_by_block(
            self._spark.conf.get(_MAX_PARTITION_BYTES_KEY), paths, separator
        )
        if line_ending == "\r\n":
            strip_cr_expr = (
                "if(endswith(line, chr(13)), left(line, length(line) - 1), line)"
            )
            lines = lines.withColumn("line", F.expr(strip_cr_expr))
        return bind_to_session(lines, self._spark)

    def _accepted(self) -> DataFrame:
        return self._headers.filter("size(missing_columns) = 0")

    def _read_headers(self, required: Sequence[str]) -> DataFrame:
        first_lines = _limit_per_partition(
            self._lines_by_block(_WHOLE_FILE_PARTITION_SIZE)
        ).filter("is_header")
        headers = bind_to_session(first_lines, self._spark).distinct()
        requested_columns = typed_literal(self._wanted, "array<string>")
        parsed_headers = headers.withColumns(
            {"names": parse_header(F.col("line")), "wanted": requested_columns}
        )
        # Spark returns paths as URIs, where "+" is literal and must not be decoded as a space.
        encoded_name = F.expr(
            "replace(substring_index(file_path, '/', -1), '+', '%2B')"
        )
        return parsed_headers.select(
            "file_path",
            "file_size",
            F.octet_length("line").alias("header_bytes"),
            F.url_decode(encoded_name).alias("file_name"),
            F.expr(
                "transform(wanted, name -> int(array_position(names, name)) - 1) positions"
            ),
            missing_columns(F.col("names"), required).alias("missing_columns"),
            "names",
        )

    def _summarize(self, required: Sequence[str]) -> _Summary:
        count_template = "count_if(size(missing_columns) = 0 AND positions[{}] >= 0)"
        num_files, num_rejected, *presence_counts = self._headers.selectExpr(
            "count(*)",
            "count_if(size(missing_columns) > 0)",
            *map(count_template.format, range(len(self._wanted))),
        ).first()
        file_counts = dict(zip(self._wanted, presence_counts))
        columns = [
            name for name, count in file_counts.items() if count or name in required
        ]
        inconsistent_columns = [
            name for name in columns if file_counts[name] < num_files - num_rejected
        ]
        return _Summary(num_files, num_rejected, columns, inconsistent_columns)

    def _rejection_message(self) -> str:
        examples = self.rejected.orderBy("file_path").take(_EXAMPLES_IN_MESSAGE)
        lines = (
            f"  {row.file_name} lacks {', '.join(row.missing_columns)}"
            for row in examples
        )
        return "\n".join([f"{self._summary.rejected} CSV file(s) rejected:", *lines])


def _limit_per_partition(df: DataFrame) -> DataFrame:
    """Stop each partition after its first row by applying a LocalLimit without the GlobalLimit."""
    spark = df.sparkSession
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    local_limit_plan = df.limit(1)._jdf.logicalPlan().child()
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, local_limit_plan), spark
    )


def _detect_line_ending(spark: SparkSession, path: str, header_bytes: int) -> str:
    """Return the line ending of a file's first line."""
    prefix = FileSystem(spark, path).first_bytes(
        path, len(BOM_UTF8) + header_bytes + len(b"\r\n")
    )
    match = re.search(rb"\r\n?|\n", prefix)
    return match[0].decode() if match else "\n"


def _parse_records(records: DataFrame, num_fields: int) -> DataFrame:
    """Parse each exported record into `file_path` and an array of its first `num_fields` fields."""
    names = [f"field_{index}" for index in range(num_fields)]
    schema = ", ".join(f"{name} string" for name in names)
    row = F.from_csv("record", schema, _EXPORTED_RECORD_OPTIONS).alias("row")
    fields = f"array({', '.join(f'row.{name}' for name in names)}) AS fields"
    return records.select("file_path", row).selectExpr("file_path", fields)


def _build_positional_names(
    most_common_header: Sequence[str], num_fields: int
) -> list[str]:
    """Return a unique name for each field position, regardless of which column a file has there.

    Names follow the most common header because Spark logs a warning for each file that differs.
    """
    names = list(most_common_header) + [""] * (num_fields - len(most_common_header))
    return [
        (
            name
            if re.fullmatch("[a-z][a-z0-9_]*", name) and name not in names[:index]
            else f"#{index}"
        )
        for index, name in enumerate(names)
    ]


def open_flight_files(
    spark: SparkSession, paths: str | Sequence[str], exported: bool = False
) -> CsvFileSet:
    """Open the ``*.csv`` flight files under `paths`, including `flight_id` if any file has it."""
    return CsvFileSet(spark, paths, FLIGHT_FIELDS, ["flight_id"], CSV_SUFFIX, exported)


def read_airport_file(
    spark: SparkSession, path: str, exported: bool = False
) -> DataFrame:
    """Read airport codes and coordinates as strings. Raise if a required column is missing."""
    file_set = CsvFileSet(spark, path, AIRPORT_FIELDS, exported=exported)
    return file_set.stop_on_rejected().rows().select(*AIRPORT_FIELDS)
