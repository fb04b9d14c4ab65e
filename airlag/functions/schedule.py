"""Convert the year, month, dayofmonth and time string columns to numeric scheduled times.

Times are local and the records have no time zone, so all arithmetic is timezone-naive. Arrivals
use the departure date: without time zones, overnight and westbound flights are indistinguishable.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from airlag.functions.values import short_integer_sql, trim_sql

UNIX_EPOCH = date(1970, 1, 1)
DATASET_START_DATE = date(1987, 1, 1)
SECONDS_PER_DAY = 86_400


def _hhmm_minutes_sql(name: str) -> str:
    """Return SQL that parses an HHMM time into minutes since midnight.

    The last two digits are minutes: 735 is 07:35, 45 is 00:45 and 2400 is the next midnight.
    """
    value = short_integer_sql(name)
    return f"if({value} % 100 < 60 AND {value} <= 2400, {value} - ({value} div 100) * 40, NULL)"


def _lenient_minutes_sql(name: str) -> str:
    """Return SQL that parses a time into minutes since midnight without range checks.

    The first two digits are hours and both parts may overflow: 735 is 73 hours 5 minutes.
    """
    value = short_integer_sql(name)
    divisor = f"CASE length({trim_sql(name)}) WHEN 3 THEN 10 WHEN 4 THEN 100 END"
    return f"(({value} div {divisor}) * 60 + {value} % {divisor})"


TIME_PARSERS = {"hhmm": _hhmm_minutes_sql, "lenient": _lenient_minutes_sql}


def minutes_since_midnight(name: str, time_format: str = "hhmm") -> Column:
    """Parse a time string column into minutes since midnight, or null if invalid."""
    return F.expr(TIME_PARSERS[time_format](name))


def _flight_date_sql() -> str:
    year, month, day = (
        short_integer_sql(name) for name in ("year", "month", "dayofmonth")
    )
    # Spark accepts year 0. Reject it by multiplying the month by sign(year), giving month 0.
    return f"date(try_make_timestamp_ntz({year}, {month} * int(sign({year})), {day}, 0, 0, 0))"


def flight_date() -> Column:
    """Return the flight date, or null if the date fields are invalid or the year is before 1."""
    return F.expr(_flight_date_sql())


def schedule_seconds(
    name: str, time_format: str = "hhmm", since: date = DATASET_START_DATE
) -> Column:
    """Return seconds from the start of `since` to the time in column `name` on the flight date."""
    days = f"datediff({_flight_date_sql()}, DATE '{since.isoformat()}')"
    return F.expr(
        f"{days} * {SECONDS_PER_DAY}L + {TIME_PARSERS[time_format](name)} * 60L"
    )


def rebase_epoch_seconds(
    unix_seconds: Column, since: date = DATASET_START_DATE
) -> Column:
    """Convert Unix epoch seconds to seconds since the start of `since`."""
    return unix_seconds - (since - UNIX_EPOCH).days * SECONDS_PER_DAY


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
