"""Parse numbers from strings. Anything but a full match returns null rather than raising an error.

Casts alone are too lenient: they accept ``7.5d``, ``NaN``, ``1e3`` and surrounding whitespace.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions import ColumnOrName

# Eighteen digits always fit in a bigint.
DIGITS = "[0-9]{1,18}"


def _extract_and_cast(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    return F.nullif(F.regexp_extract(text, rf"\A{pattern}", 1), F.lit("")).cast(
        data_type
    )


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a signed integer, also accepting the ``12.0`` form found in spreadsheet exports."""
    return _extract_and_cast(text, rf"(-?{DIGITS})(?:\.0)?\z", "bigint")


def parse_count(text: ColumnOrName, prefix: str = "", suffix: str = "") -> Column:
    """Parse an unsigned integer between a fixed prefix and suffix, e.g. ``112 min``."""
    return _extract_and_cast(
        text, rf"{re.escape(prefix)}({DIGITS}){re.escape(suffix)}\z", "bigint"
    )


def parse_grouped_integer(text: ColumnOrName, prefix: str = "") -> Column:
    """Parse an unsigned integer with thousands separators, e.g. ``12,345`` or ``$1,234,567``."""
    return parse_count(F.replace(text, F.lit(",")), prefix)


def parse_year(text: ColumnOrName) -> Column:
    """Parse a year of exactly four digits."""
    return _extract_and_cast(text, r"([0-9]{4})\z", "int")


def parse_rating(text: ColumnOrName) -> Column:
    """Parse the decimal number before an optional slash: ``7.5/10`` and ``7.5`` both return 7.5."""
    return _extract_and_cast(text, r"([0-9]+(?:\.[0-9]+)?)(?:/|\z)", "double")
