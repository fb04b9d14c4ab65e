"""Parse numbers and booleans from raw string columns. Invalid values return null and never raise.

Each function takes a column name and builds a single SQL expression. Building the same tree from
`Column` operators would cost a round trip to the JVM for every node.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_VALUE_MARKER = "NA"

_WHITESPACE = " \t\n\v\f\r"
_NUMBER_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_SHORT_INTEGER_PATTERN = r"^\s*\d{1,4}\s*\z"
_TRUE_PATTERN = r"(?i)^\s*(?:1|t|true|y|yes)\s*\z"
_FALSE_PATTERN = r"(?i)^\s*(?:0|f|false|n|no)\s*\z"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def trim_sql(name: str) -> str:
    """Return SQL that trims leading and trailing ASCII whitespace from a string column."""
    return f"btrim({quoted(name)}, '{_WHITESPACE}')"


def _plain_integer_sql(column: str, condition: str) -> str:
    """Return SQL that parses an unpadded integer satisfying `condition`, or yields null.

    This fast path covers nearly all values and is much cheaper than a regex match. The guards
    skip the cast for words and decimals because failed casts are slow. Appending a digit prevents
    the cast from trimming trailing control characters.
    """
    skip_cast = f"{column} >= ':' OR contains({column}, '.') OR endswith({column}, ' ')"
    should_cast = f"{condition} AND NOT ({skip_cast})"
    return f"try_cast(if({should_cast}, concat({column}, '0'), NULL) AS BIGINT) div 10"


def _cast_if_matches_sql(column: str, pattern: str, sql_type: str) -> str:
    return f"try_cast(if({column} RLIKE r'{pattern}', {column}, NULL) AS {sql_type})"


def parse_double(name: str) -> Column:
    """Parse a decimal string column as a finite double, ignoring surrounding whitespace."""
    column = quoted(name)
    fast_path = _plain_integer_sql(column, f"{column} > '-'")
    value = f"coalesce(double({fast_path}), {_cast_if_matches_sql(column, _NUMBER_PATTERN, 'DOUBLE')})"
    # Values such as 1e999 overflow to infinity. Infinity * 0 is NaN, which nanvl maps to null.
    return F.expr(f"nanvl({value} * 0 + {value}, NULL)")


def short_integer_sql(name: str) -> str:
    """Return SQL that parses an integer of one to four digits, ignoring surrounding whitespace."""
    column = quoted(name)
    fast_path = _plain_integer_sql(
        column, f"{column} >= '0' AND octet_length({column}) <= 4"
    )
    return f"coalesce({fast_path}, {_cast_if_matches_sql(column, _SHORT_INTEGER_PATTERN, 'BIGINT')})"


def parse_boolean(name: str) -> Column:
    """Parse a string column as a boolean: 1/0, t/f, true/false, y/n or yes/no, ignoring case."""
    column = quoted(name)
    return F.expr(
        f"CASE WHEN {column} = '0' OR {column} RLIKE r'{_FALSE_PATTERN}' THEN false"
        f" WHEN {column} RLIKE r'{_TRUE_PATTERN}' THEN true END"
    )


def is_blank(name: str) -> Column:
    """Check whether a string column is empty or contains only whitespace."""
    return F.expr(f"{quoted(name)} < '!' AND {trim_sql(name)} = ''")


def is_missing(name: str) -> Column:
    """Check whether a string column is null, blank or the missing value marker."""
    column = quoted(name)
    may_be_missing = f"{column} < '!' OR startswith({column}, '{MISSING_VALUE_MARKER}')"
    is_blank_or_marker = f"{trim_sql(name)} IN ('', '{MISSING_VALUE_MARKER}')"
    return F.expr(f"{column} IS NULL OR (({may_be_missing}) AND {is_blank_or_marker})")
