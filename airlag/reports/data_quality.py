"""Data quality reports showing where and why flights are dropped before modelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlag.columns import (
    AIRPORT_ROLES,
    SCHEDULED_TIME_FIELDS,
    COORDINATE_COLUMNS,
    DATE_FIELDS,
    FLIGHT_FIELDS,
    MODELLING_COLUMNS,
    NUMERIC_FIELDS,
)
from airlag.functions.csv_text import field_count, parse_header
from airlag.functions.geo import great_circle_miles
from airlag.functions.schedule import (
    SECONDS_PER_DAY,
    minutes_since_midnight,
    flight_date,
)
from airlag.functions.values import parse_boolean, is_blank, is_missing, parse_double
from airlag.operators.joins import join_lookup
from airlag.operators.preparation import (
    drop_unlabelled,
    is_complete,
    join_airports,
    parse_numeric_inputs,
    get_required_inputs,
    parse_airports,
)
from airlag.sources.csv_files import CSV_SUFFIX, extract_headers, missing_columns
from airlag.sources.scratch import materialize


def check_files(lines_df: DataFrame, file_column: str = "file_name") -> DataFrame:
    """Report whether the loader would accept each file, and count its malformed lines.

    `lines_df` has `file_column`, `line_no` and `line_text`. Each file's first line is its header.
    """
    header = F.col("header")
    line_text = F.col("line_text")
    headers_df = extract_headers(lines_df, file_column).withColumn(
        "header_fields", field_count(header)
    )
    headers_df = materialize(headers_df)
    non_blank_df = lines_df.filter(~is_blank("line_text")).select(
        file_column, "line_text", field_count(line_text).alias("fields")
    )
    # A non-blank header is included in the line counts and must be subtracted.
    header_count = F.max((~is_blank("header")).cast("int"))
    count_exprs = {
        "data_lines": F.count("*") - header_count,
        "short_lines": F.expr("count_if(fields < header_fields)"),
        "long_lines": F.expr("count_if(fields > header_fields)"),
        "repeated_headers": F.count_if(line_text == header) - header_count,
    }
    line_counts_df = (
        join_lookup(non_blank_df, headers_df, [file_column])
        .groupBy(file_column)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    status = (
        F.when(~F.col(file_column).endswith(CSV_SUFFIX), "ignored")
        .when(F.size("missing_columns") > 0, "rejected")
        .otherwise("accepted")
    )
    return (
        headers_df.withColumn(
            "missing_columns", missing_columns(parse_header(header), FLIGHT_FIELDS)
        )
        .join(line_counts_df, file_column, "left")
        .select(
            file_column,
            status.alias("status"),
            "missing_columns",
            "header_fields",
            *count_exprs,
        )
        .fillna(0, subset=list(count_exprs))
    )


def _count_airport_listings(airports_df: DataFrame) -> DataFrame:
    return (
        parse_airports(airports_df)
        .groupBy("iata")
        .agg(
            F.count("*").alias("listings"),
            F.count_if(is_complete(["lat", "long"])).alias("usable_listings"),
        )
    )


def compute_funnel_by_year(flights_df: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Report row counts after each cleaning step and the null drop rate, per raw `year` value.

    Join cardinality is calculated without expanding the rows: each flight contributes its number
    of origin matches times its number of destination matches.
    """
    flight_columns = [
        name
        for name in get_required_inputs(MODELLING_COLUMNS)
        if name not in COORDINATE_COLUMNS
    ]
    parsed_df = parse_numeric_inputs(flights_df).select(
        "year", *AIRPORT_ROLES, *flight_columns
    )
    flagged_df = join_airports(
        parsed_df, _count_airport_listings(airports_df), "left"
    ).withColumns(
        {"labelled": is_complete(["arrdelay"]), "complete": is_complete(flight_columns)}
    )
    step_exprs = {
        "raw_rows": "1",
        "labelled_rows": "int(labelled)",
        "origin_rows": "int(labelled) * originlistings",
        "dest_rows": "int(labelled) * originlistings * destlistings",
        "complete_rows": "int(complete) * originusable_listings * destusable_listings",
    }
    totals_df = flagged_df.groupBy("year").agg(
        *(
            F.expr(f"coalesce(sum({expr}), 0) AS {name}")
            for name, expr in step_exprs.items()
        )
    )
    return totals_df.selectExpr(
        "*",
        "try_divide(dest_rows - complete_rows, dest_rows) AS null_loss",
        "100 * (dest_rows - complete_rows) < nullif(dest_rows, 0) AS within_limit",
    )


def _parse_field(name: str) -> Column | None:
    """Return the parsing expression for a field, or None for codes that need no parsing."""
    if name in SCHEDULED_TIME_FIELDS:
        return minutes_since_midnight(name)
    if name in (*DATE_FIELDS, *NUMERIC_FIELDS):
        return parse_double(name)
    return parse_boolean(name) if name == "cancelled" else None


def count_missing_values(flights_df: DataFrame) -> DataFrame:
    """Count missing and unparseable values per raw `year` value and field."""

    def build_counts(name: str) -> Column:
        missing_count = F.count_if(is_missing(name))
        parsed = _parse_field(name)
        valid_count = (
            F.count("*") - missing_count if parsed is None else F.count(parsed)
        )
        return F.array(missing_count, valid_count).alias(f"{name}_counts")

    by_year_df = flights_df.groupBy("year").agg(
        F.expr("count(*) row_count"), *map(build_counts, FLIGHT_FIELDS)
    )
    map_entries = ", ".join(f"'{name}', {name}_counts" for name in FLIGHT_FIELDS)
    by_field_df = by_year_df.selectExpr(
        "*", f"explode(map({map_entries})) AS (field_name, counts)"
    )
    return by_field_df.selectExpr(
        "year",
        "field_name",
        "row_count",
        "counts[0] AS missing_rows",
        "row_count - counts[0] - counts[1] AS unreadable_rows",
    )


def find_airport_join_issues(
    flights_df: DataFrame, airports_df: DataFrame
) -> DataFrame:
    """Find airport codes in labelled flights with no match, no coordinates or multiple matches."""
    code_counts_df = (
        drop_unlabelled(flights_df)
        .unpivot([], list(AIRPORT_ROLES), "airport_role", "code")
        .groupBy("airport_role", "code")
        .agg(F.count("*").alias("flight_rows"))
    )
    problem = (
        F.when(F.col("listings") == 0, "unlisted")
        .when(F.col("usable_listings") == 0, "no_coordinates")
        .when(F.col("listings") > 1, "repeated")
    )
    return (
        code_counts_df.join(
            _count_airport_listings(airports_df), F.col("code") == F.col("iata"), "left"
        )
        .fillna(0, subset=["listings", "usable_listings"])
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
        .drop("iata")
    )


def compare_route_distances(clean_df: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Compare each route's reported distance with its great-circle distance."""
    routes_df = clean_df.groupBy("origin", "dest").agg(
        F.count("*").alias("row_count"),
        F.avg("distance").alias("reported_miles"),
        F.avg(great_circle_miles(*COORDINATE_COLUMNS)).alias("coordinate_miles"),
    )
    distance_diff = F.abs(F.col("reported_miles") - F.col("coordinate_miles"))
    return routes_df.withColumn(
        "suspect", distance_diff > tolerance * F.col("reported_miles")
    )


def compute_route_timezone_offsets(clean_df: DataFrame) -> DataFrame:
    """Infer each route's time zone offset from its scheduled local times and durations.

    A row's offset is arrival minus departure minus duration, wrapped to plus or minus twelve hours.
    The route's offset is the mode, with ties going to the lower value. Rows with another offset
    have an incorrect time or duration, or cross a daylight saving transition. `backward_rows`
    counts rows whose arrival time feature is earlier than their departure time feature.
    """
    day_minutes = SECONDS_PER_DAY // 60
    half_day_minutes = SECONDS_PER_DAY // 120
    raw_offset = "(crsarrtime - crsdeptime) / 60 - crselapsedtime"
    offset = F.expr(
        f"pmod({raw_offset} + {half_day_minutes}, {day_minutes}) - {half_day_minutes} AS shift"
    )
    offset_counts_df = clean_df.groupBy("origin", "dest", offset).agg(
        F.expr("count(*) AS flights"),
        F.expr("count_if(crsarrtime < crsdeptime) AS backward"),
    )
    return offset_counts_df.groupBy("origin", "dest").agg(
        F.expr("sum(flights) AS row_count"),
        F.expr("min_by(shift, struct(-flights, shift)) AS zone_minutes"),
        F.expr("sum(flights) - max(flights) AS deviating_rows"),
        F.expr("sum(backward) AS backward_rows"),
    )


def compare_clock_parsers(flights_df: DataFrame) -> DataFrame:
    """Count where the lenient and default parsers agree, differ or return null, per time field."""
    flagged_df = flights_df.withColumn("dated", flight_date().isNotNull())
    times_df = flagged_df.unpivot(
        "dated", list(SCHEDULED_TIME_FIELDS), "field_name", "clock"
    )
    parsed_seconds = {
        parser: F.when(F.col("dated"), minutes_since_midnight("clock", parser) * 60.0)
        for parser in ("hhmm", "lenient")
    }
    outcome_sql = """CASE WHEN hhmm = lenient THEN 'same'
                      WHEN hhmm <> lenient THEN 'shifted'
                      WHEN hhmm IS NOT NULL THEN 'lenient_null'
                      WHEN lenient IS NOT NULL THEN 'default_null'
                      ELSE 'both_null' END AS outcome"""
    return (
        times_df.groupBy(*times_df.columns)
        .count()
        .withColumns(parsed_seconds)
        .groupBy("field_name", F.expr(outcome_sql))
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(count * abs(lenient - hhmm)) / sum(count) AS mean_shift"),
            F.expr("max(abs(lenient - hhmm)) AS max_shift"),
        )
    )
