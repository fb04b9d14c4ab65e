"""Shared fragments for the ``*_SQL`` constants, the DuckDB reference versions of the queries.

The SQL favours readability over performance and shares no logic with the Spark code.
"""

from __future__ import annotations

from collections.abc import Iterable

from airlag.columns import (
    ARRIVAL_DELAY,
    CONTINUOUS_FEATURES,
    FLIGHT_FIELDS,
    NUMERIC_FIELDS,
)


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def trim_whitespace(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def parse_number(expr: str) -> str:
    value = f"TRY_CAST({trim_whitespace(expr)} AS DOUBLE)"
    number_pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    is_numeric = f"regexp_full_match({trim_whitespace(expr)}, '{number_pattern}')"
    return f"if({is_numeric} AND isfinite({value}), {value}, NULL)"


def parse_boolean(expr: str) -> str:
    normalized = f"lower({trim_whitespace(expr)})"
    return (
        f"CASE WHEN {normalized} IN ('1', 't', 'true', 'y', 'yes') THEN true"
        f" WHEN {normalized} IN ('0', 'f', 'false', 'n', 'no') THEN false END"
    )


def extract_integer(expr: str, pattern: str = "^([0-9]{1,4})$") -> str:
    return (
        f"TRY_CAST(regexp_extract({trim_whitespace(expr)}, '{pattern}', 1) AS BIGINT)"
    )


def parse_clock_seconds(expr: str) -> str:
    hhmm = extract_integer(expr)
    seconds = f"{hhmm} // 100 * 3600 + {hhmm} % 100 * 60"
    return f"if({hhmm} <= 2400 AND {hhmm} % 100 < 60, {seconds}, NULL)"


def parse_lenient_clock_seconds(expr: str) -> str:
    hours = extract_integer(expr, "^([0-9]{2})[0-9]{1,2}$")
    minutes = extract_integer(expr, "^[0-9]{2}([0-9]{1,2})$")
    return f"({hours} * 3600 + {minutes} * 60)"


def bucket(prefix: str, num_buckets: int) -> str:
    return f"(('0x' || left(md5('{prefix}' || flight_id), 8))::BIGINT % {num_buckets})::INT"


FLIGHT_DATE = (
    f"TRY_CAST(printf('%04d-%02d-%02d', nullif({extract_integer('year')}, 0), {extract_integer('month')},"
    f" if({extract_integer('dayofmonth')} <= 31, {extract_integer('dayofmonth')}, NULL)) AS DATE)"
)
DAY_SECONDS = f"({FLIGHT_DATE} - DATE '1987-01-01') * 86400"

TYPED_FIELDS = ", ".join(
    f"{parse_number(name) if name in NUMERIC_FIELDS else parse_boolean(name) if name == 'cancelled' else name}"
    f" AS {name}"
    for name in FLIGHT_FIELDS
)

COORDINATES = f"(SELECT iata, {parse_number('lat')} AS lat, {parse_number('long')} AS long FROM airports)"


def select_scorable(source: str, keep: str) -> str:
    """Build a subquery that joins flights to airports and drops rows with null features."""
    numeric_columns = (
        "month",
        "dayofweek",
        "crselapsedtime",
        "depdelay",
        "distance",
        "taxiout",
    )
    return f"""(
    SELECT * FROM (
        SELECT f.*, o.lat AS originlat, o.long AS originlong, d.lat AS destlat, d.long AS destlong
        FROM (
            SELECT {keep}, uniquecarrier, origin, dest, year({FLIGHT_DATE})::INT AS flight_year,
                   ({DAY_SECONDS} + {parse_clock_seconds("crsdeptime")})::DOUBLE AS crsdeptime,
                   ({DAY_SECONDS} + {parse_clock_seconds("crsarrtime")})::DOUBLE AS crsarrtime,
                   {expand_template(parse_number("@") + " AS @", numeric_columns)}
            FROM {source}
        ) f
        JOIN {COORDINATES} o ON o.iata = f.origin
        JOIN {COORDINATES} d ON d.iata = f.dest
    )
    WHERE {expand_template("@ IS NOT NULL", ("uniquecarrier", *numeric_columns, *CONTINUOUS_FEATURES), " AND ")}
)"""


def select_clean(source: str = "flights", keep: str = "flight_id") -> str:
    """Build a subquery for the `select_scorable` rows that have a non-null label."""
    scorable_sql = select_scorable(
        source, f"{keep}, {parse_number('arrdelay')} AS arrdelay"
    )
    return f"(SELECT * FROM {scorable_sql} WHERE arrdelay IS NOT NULL)"


def select_scored(source: str) -> str:
    """Build a subquery that adds `row_no` and scores each row with every `model_weights` model."""
    return f"""(
    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {source}),
    terms AS MATERIALIZED (SELECT *, {parse_number("category")} AS category_number FROM model_weights),
    predictions AS (
        SELECT row_no, model_name, fsum(weight * coalesce(CASE term
            WHEN 'intercept' THEN 1
            {expand_template("WHEN '@' THEN @", CONTINUOUS_FEATURES, " ")}
            WHEN 'month' THEN (category_number = month)::INT
            WHEN 'dayofweek' THEN (category_number = dayofweek)::INT
            WHEN 'uniquecarrier' THEN (category = uniquecarrier)::INT
        END, 0)) AS prediction
        FROM numbered, terms GROUP BY ALL
    )
    SELECT * FROM numbered JOIN predictions USING (row_no)
)"""


CLEAN = select_clean()
SPLIT = f"(SELECT *, {bucket('42:', 100)} < 70 AS trains FROM {CLEAN})"
SCORED = f"(SELECT *, prediction - arrdelay AS miss FROM {select_scored(SPLIT)})"
DEPARTURES = "(SELECT DISTINCT * FROM departures)"
SCORABLE_DEPARTURES = select_scorable(DEPARTURES, "flight_id, takeoff_at")
MODELLING_COLUMNS = ", ".join(ARRIVAL_DELAY.columns)

CARRIERS = f"""(
    SELECT uniquecarrier, count(*) AS row_count,
           (row_number() OVER (ORDER BY count(*) DESC, uniquecarrier) - 1)::DOUBLE
               AS uniquecarrierint
    FROM flights WHERE uniquecarrier IS NOT NULL AND {parse_number("arrdelay")} IS NOT NULL
    GROUP BY uniquecarrier
)"""
INDEXED = f"(SELECT * FROM {SPLIT} JOIN {CARRIERS} USING (uniquecarrier))"


def parse_csv_fields(line: str) -> str:
    """Build an expression that splits a CSV line into unquoted fields, with empty ones as null."""
    fields = f"""regexp_extract_all({line} || ',', '((?:"[^"]*")*[^,]*),', 1)"""
    unquoted = """if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)"""
    return f"[nullif({unquoted}, '') FOR field IN {fields}]"


def select_csv_headers(source: str) -> str:
    """Build a subquery for each file's header line and its parsed column `names`."""
    return f"""(
    SELECT file_name, line_no AS header_no, line_text AS header,
           {parse_csv_fields("lower(regexp_replace(line_text, '^' || chr(65279), ''))")} AS names
    FROM {source} QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)
)"""


def select_csv_rows(source: str, columns: Iterable[str]) -> str:
    """Build a subquery that reads `columns` from every ``.csv`` file containing all of them."""
    return f"""(
    SELECT file_name, {expand_template("fields[list_position(names, '@')] AS @", columns)}
    FROM (SELECT *, {parse_csv_fields("line_text")} AS fields FROM {source})
    JOIN {select_csv_headers(source)} USING (file_name)
    WHERE suffix(file_name, '.csv') AND list_has_all(names, [{expand_template("'@'", columns)}])
      AND line_no > header_no AND {trim_whitespace("line_text")} <> ''
)"""
