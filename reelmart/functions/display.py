"""Format report values for display, using half-even rounding and ``N/A`` for nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions import ColumnOrName, as_column

UNKNOWN = "N/A"


def _format_signed(
    value: Column, digits: Column, prefix: str = "", suffix: str = ""
) -> Column:
    """Format with the sign of the unrounded value, so a small loss never shows as unsigned zero."""
    sign = F.when(value < 0, "-").otherwise("")
    return F.coalesce(
        F.concat(F.lit(prefix), sign, digits, F.lit(suffix)), F.lit(UNKNOWN)
    )


def format_millions(dollars: ColumnOrName, decimals: int = 2) -> Column:
    """Format whole dollars in millions, e.g. ``$1234.50M``, using decimals for exact rounding."""
    dollars = as_column(dollars)
    millions = F.abs(dollars.cast("decimal(19,0)")) * F.expr("0.000001BD")
    return _format_signed(
        dollars, F.bround(millions, decimals).cast("string"), "$", "M"
    )


def format_with_commas(
    value: ColumnOrName, decimals: int = 0, suffix: str = ""
) -> Column:
    """Format a number with thousands separators, e.g. ``1,234`` or ``60.0%``."""
    value = as_column(value)
    return _format_signed(value, F.format_number(F.abs(value), decimals), suffix=suffix)
