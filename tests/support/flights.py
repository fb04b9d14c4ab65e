"""Small synthetic flight tables for tests. Many records are deliberately malformed."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from airlag.columns import FLIGHT_FIELDS, SOURCE_FIELDS
from airlag.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}

CARRIERS = (
    "AA",
    "BB",
    "CC",
    "DD",
    "aa",
    "AA ",
    "NA",
    "É1",
    "\U0001d4b3",
    "\uff5e",
    "it's",
    "",
)
AIRPORT_CODES = ("HUB", "007", "1E3", "NA", *(f"A{i:02d}" for i in range(16)))

EDGE_CASE_VALUES = (
    None,
    "",
    " ",
    "NA",
    " NA ",
    "na",
    "NaN",
    "Infinity",
    "-inf",
    "1e999",
    "1,204",
    "7d",
    "0x1p3",
    "late",
    "+-1",
    "-",
    ".",
    "7\x01",
    "\u0667",
    "7 ",
    " 7 ",
    "\t7\n",
    "+7",
    "7.",
    ".5",
    "1e1",
    "-0",
    "0",
    "07",
    "00007",
    "2.5",
    "13",
    "31",
    "45",
    "1275",
    "2400",
    "2401",
    "7:35",
    'a"b,c',
)

FEED_START = datetime(2009, 1, 19, tzinfo=UTC)

Records = list[dict]


def make_flight(flight_id: int = 1, **overrides: str | None) -> dict:
    """Build a complete flight record with optional field overrides."""
    defaults = dict.fromkeys(SOURCE_FIELDS, "0") | {
        "year": "2008",
        "month": "1",
        "dayofmonth": "3",
        "dayofweek": "4",
        "deptime": "741",
        "crsdeptime": "735",
        "crsarrtime": "1000",
        "uniquecarrier": "AA",
        "flightnum": "335",
        "tailnum": "T1",
        "crselapsedtime": "145",
        "arrdelay": "-6",
        "depdelay": "6",
        "origin": "HUB",
        "dest": "A01",
        "distance": "690",
        "taxiout": "16",
        "cancellationcode": None,
    }
    return {"flight_id": flight_id, **defaults, **overrides}


def random_flight(
    rng: random.Random, flight_id: int, flight_date: date | None = None
) -> dict:
    """Generate a flight whose delay is a function of its features plus noise.

    Origins are skewed: about a third of flights depart from a single hub.
    """
    flight_date = flight_date or date(2004, 1, 1) + timedelta(
        days=rng.randrange(5 * 365)
    )
    carrier_index = min(rng.randrange(len(CARRIERS)), rng.randrange(len(CARRIERS)))
    departure_minute = rng.randrange(24 * 60)
    duration = rng.randrange(40, 300)
    arrival_minute = (departure_minute + duration) % (24 * 60)
    depdelay = int(rng.expovariate(1 / 25)) - 10
    taxiout = rng.randrange(5, 35)
    arrdelay = (
        depdelay
        + 0.7 * taxiout
        + carrier_index
        - 15
        + 6 * (flight_date.month == 6)
        + rng.gauss(0, 6)
    )
    return make_flight(
        flight_id,
        year=str(flight_date.year),
        month=str(flight_date.month),
        dayofmonth=str(flight_date.day),
        dayofweek=str(flight_date.isoweekday()),
        crsdeptime=str(departure_minute // 60 * 100 + departure_minute % 60),
        crsarrtime=str(arrival_minute // 60 * 100 + arrival_minute % 60),
        uniquecarrier=CARRIERS[carrier_index],
        flightnum=str(rng.randrange(900)),
        tailnum=f"T{rng.randrange(300)}",
        crselapsedtime=str(duration),
        arrdelay=str(round(arrdelay)),
        actualelapsedtime=str(duration + round(arrdelay) - depdelay),
        depdelay=str(depdelay),
        origin="HUB" if rng.random() < 1 / 3 else rng.choice(AIRPORT_CODES),
        dest=rng.choice(AIRPORT_CODES),
        distance=str(duration * 6 + rng.randrange(200)),
        taxiout=str(taxiout),
    )


def _corrupt_record(
    rng: random.Random, record: dict, probability: float = 0.15
) -> dict:
    if rng.random() >= probability:
        return record
    return record | {rng.choice(FLIGHT_FIELDS): rng.choice(EDGE_CASE_VALUES)}


def airports() -> Records:
    records = [
        {"iata": code, "lat": str(25 + 1.1 * i), "long": str(-120 + i * 7 % 20 * 2.3)}
        for i, code in enumerate(AIRPORT_CODES)
    ]
    return [
        *records[:-1],
        records[6],
        records[7] | {"lat": " 141.5 "},
        records[8] | {"long": "NA"},
        records[-1] | {"lat": "35°N"},
        {"iata": None, "lat": "1", "long": "2"},
        {"iata": "hub", "lat": "3", "long": "4"},
    ]


def format_csv_line(
    fields: Iterable[str | None], quoting: int = csv.QUOTE_MINIMAL
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerow(fields)
    return buffer.getvalue().removesuffix("\n")


def format_csv_lines(
    records: Iterable[dict],
    columns: Sequence[str] = SOURCE_FIELDS,
    quoting: int = csv.QUOTE_MINIMAL,
) -> list[str]:
    """Return a CSV header for `columns` followed by one line per record."""
    rows = ([record.get(column.lower()) for column in columns] for record in records)
    return [format_csv_line(row, quoting) for row in (columns, *rows)]


def generate_flight_files(rng: random.Random) -> dict[str, list[str]]:
    def generate_records() -> Records:
        candidates = (_corrupt_record(rng, random_flight(rng, 0)) for _ in range(30))
        return [
            record
            for record in candidates
            if "\n" not in "".join(map(str, record.values()))
        ]

    base_lines = format_csv_lines(generate_records())
    records_with_remarks = [
        record | {"remarks": 'gate "B", late'} for record in generate_records()
    ]
    malformed_lines = [
        "",
        " \t",
        base_lines[0],
        "end of batch",
        base_lines[1][:30],
        base_lines[2] + ",x,y",
    ]
    return {
        "plain.csv": base_lines + malformed_lines,
        "sent again #2 (100%+).csv": base_lines,
        "reversed.csv": format_csv_lines(
            generate_records(), [name.upper() for name in reversed(SOURCE_FIELDS)]
        ),
        "quoted.csv": format_csv_lines(
            records_with_remarks, ["remarks", *SOURCE_FIELDS], csv.QUOTE_ALL
        ),
        "marked.csv": ["\ufeff" + base_lines[0], *base_lines[1:5]],
        "twice_named.csv": [
            base_lines[0] + ",Year",
            *(line + ",1066" for line in base_lines[1:5]),
        ],
        "narrow.csv": format_csv_lines(
            generate_records(), [name for name in FLIGHT_FIELDS if name != "taxiout"]
        ),
        "headless.csv": base_lines[1:],
        "header_only.csv": base_lines[:1],
        "partial.csv.tmp": base_lines,
    }


def _generate_corrections(rng: random.Random, existing_ids: Sequence[int]) -> Records:
    ids = [*rng.sample(existing_ids, 60), *range(900_000, 900_015)]
    change_kinds = ["upsert"] * 5 + ["delete", "delete", "hold", "UPSERT", None]
    changes = [
        _corrupt_record(
            rng, random_flight(rng, ids[0] if rng.random() < 1 / 3 else rng.choice(ids))
        )
        | {
            "change_id": change_id,
            "change_kind": rng.choice(change_kinds),
            "issued_at": FEED_START + timedelta(days=rng.randrange(3)),
        }
        | ({"uniquecarrier": rng.choice(["N2", "N1"])} if change_id % 6 == 0 else {})
        for change_id in rng.sample(range(1000), 200)
    ]
    return changes + changes[:10]


def _generate_feeds(rng: random.Random) -> tuple[Records, Records]:
    departures, arrivals = [], []
    for flight_id in range(5_000_000_000, 5_000_000_300):
        takeoff_at = FEED_START + timedelta(hours=rng.randrange(96))
        record = _corrupt_record(rng, random_flight(rng, flight_id, takeoff_at.date()))
        if flight_id % 25 == 0:
            record["uniquecarrier"] = "N1"
        record["takeoff_at"] = None if flight_id % 40 == 1 else takeoff_at
        record["reported_at"] = takeoff_at
        departures += [record] * rng.choice([0, 1, 1, 1, 1, 1, 1, 2])
        for revision in range(rng.choice([0, 1, 1, 1, 2, 3])):
            message = {
                "message_id": rng.getrandbits(40),
                "flight_id": flight_id,
                "reported_at": takeoff_at
                + timedelta(hours=rng.choice([-1, 2, 2, 200])),
                "arrdelay": (
                    rng.choice(EDGE_CASE_VALUES)
                    if revision == 2
                    else record["arrdelay"]
                ),
            }
            arrivals += [message] * rng.choice([1, 1, 1, 2])
    rng.shuffle(departures)
    rng.shuffle(arrivals)
    return departures, arrivals


def generate_edge_case_tables() -> dict[str, Records]:
    """Generate all raw tables, including one `flights` row per field and edge-case value."""
    rng = random.Random(7)
    flights = [random_flight(rng, flight_id) for flight_id in range(-5, 1800)]
    flights += [
        random_flight(rng, 10_000 + 100 * field_index + case_index) | {name: value}
        for field_index, name in enumerate(FLIGHT_FIELDS)
        for case_index, value in enumerate(EDGE_CASE_VALUES)
    ]
    flights += [flights[i % 20] | {"flight_id": 2**40 + i} for i in range(40)]
    departures, arrivals = _generate_feeds(rng)
    weights = [
        ("all_inputs", "intercept", None, -14.123456789),
        ("all_inputs", "depdelay", "ignored", 0.987654321),
        ("all_inputs", "taxiout", None, 0.712345678),
        ("all_inputs", "crsdeptime", None, 1.23456789e-10),
        ("all_inputs", "originlat", None, 0.0123456789),
        ("all_inputs", "month", "6", 4.0),
        ("all_inputs", "month", " 06", 2.0),
        ("all_inputs", "month", "June", 99.0),
        ("all_inputs", "dayofweek", "-0", 1.5),
        ("all_inputs", "uniquecarrier", "it's", 9.0),
        ("all_inputs", "uniquecarrier", "aa", 4.0),
        ("all_inputs", "uniquecarrier", None, 99.0),
        ("Ground.`only`", "depdelay", None, 1.012345678),
        ("Ground.`only`", "DepDelay", None, 99.0),
        ("idle", "gate_count", None, 99.0),
    ]
    airport_lines = format_csv_lines(airports(), ["Long", "airport", "IATA", "lat"])
    return {
        "flights": flights,
        "airports": airports(),
        "flight_lines": [
            {"file_name": name, "line_no": 3 * line_no, "line_text": text}
            for name, lines in generate_flight_files(rng).items()
            for line_no, text in reversed(list(enumerate(lines, start=1)))
        ],
        "airport_lines": [
            {"line_no": line_no, "line_text": text}
            for line_no, text in enumerate([*airport_lines, "", "-70.5"], start=1)
        ],
        "flight_corrections": _generate_corrections(
            rng, [record["flight_id"] for record in flights]
        ),
        "departures": departures,
        "arrivals": arrivals,
        "model_weights": [
            dict(zip(("model_name", "term", "category", "weight"), row))
            for row in weights
        ],
    }


def make_arrow_table(table_name: str, records: Records) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        (field.strip("`"), _ARROW_TYPES[data_type]) for field, data_type in fields
    )
    return pa.Table.from_pylist(records, schema)


def make_dataframe(spark: SparkSession, table_name: str, records: Records) -> DataFrame:
    """Create a DataFrame from `records` using the named raw table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, records))


def append_parquet_files(data_dir: Path | str, tables: Mapping[str, Records]) -> str:
    """Atomically append one Parquet file to each of the given tables in `data_dir`."""
    for table_name, records in tables.items():
        table_dir = Path(data_dir, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        staging_path = Path(data_dir, "_draft")
        pq.write_table(make_arrow_table(table_name, records), staging_path)
        staging_path.rename(table_dir / f"part-{part_number}.parquet")
    return str(data_dir)


def write_files(output_dir: Path, files: Mapping[str, Sequence[str]]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (output_dir / name).write_text(
            "".join(line + "\n" for line in lines), encoding="utf-8"
        )
    return str(output_dir)
