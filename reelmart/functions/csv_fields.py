"""Strict RFC 4180 parsing of single CSV lines.

Spark's CSV reader silently repairs stray and unclosed quotes, which would turn a truncated
line into a plausible record. These expressions accept a line only if it is well formed.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions import ColumnOrName, as_column


def _field_pattern(delimiter: str) -> str:
    if len(delimiter) != 1 or delimiter in '"\r\n':
        raise ValueError(f"unusable CSV delimiter: {delimiter!r}")
    # Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
    return rf'(?:"(?:[^"]++|"")*+"|[^"{re.escape(delimiter)}]*+)'


def has_fields(
    line: ColumnOrName, num_fields: int | None, delimiter: str = ","
) -> Column:
    """Check that the line has exactly ``num_fields`` well-formed fields (any number if None)."""
    field_pattern = _field_pattern(delimiter)
    quantifier = "*+" if num_fields is None else f"{{{num_fields - 1}}}+"
    return as_column(line).rlike(
        rf"\A{field_pattern}(?:{re.escape(delimiter)}{field_pattern}){quantifier}\z"
    )


def split_fields(line: ColumnOrName, delimiter: str = ",") -> Column:
    """Split a well-formed line into an array of fields, preserving their quotes."""
    line = as_column(line)
    delimiter_pattern = re.escape(delimiter)
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(delimiter)),
        F.lit(f"({_field_pattern(delimiter)}){delimiter_pattern}"),
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(
        F.split(line, delimiter_pattern)
    )


def parse_field(field: Column, null_tokens: Sequence[str] = ()) -> Column:
    """Unquote a field without trimming it. Empty fields and null tokens become null."""
    null_values = [
        variant for token in ("", *null_tokens) for variant in (token, f'"{token}"')
    ]
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin(null_values), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
