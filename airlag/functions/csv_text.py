"""Expressions for parsing single comma-delimited CSV lines with optional double quoting."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_LEADING_BYTE_ORDER_MARK = "^\N{BYTE ORDER MARK}"
_QUOTED_SEGMENT = '"[^"]*+"'
_FIELD_AND_COMMA = f"((?:{_QUOTED_SEGMENT})*+[^,]*+),"
_QUOTED_FIELD = r'(?s)^"(.*)"\z'


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip enclosing quotes. Empty fields become empty strings."""

    def unquote(field: Column) -> Column:
        inner = F.replace(
            F.regexp_replace(field, _QUOTED_FIELD, "$1"), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), inner).otherwise(field)

    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA))
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )


def parse_header(line: Column) -> Column:
    """Parse a header line into unquoted, lowercase column names, stripping any byte-order mark."""
    without_bom = F.regexp_replace(line, _LEADING_BYTE_ORDER_MARK, "")
    return split_fields(
        F.translate(without_bom, string.ascii_uppercase, string.ascii_lowercase)
    )


def field_count(line: Column) -> Column:
    """Count the fields in a line, including empty ones."""
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_SEGMENT, "")
    ).otherwise(line)
    return F.size(F.split(unquoted, ","))
