"""Date expressions that are independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a valid calendar date formatted exactly as yyyy-MM-dd.

    Other strings return null, or fail the query when ``strict``. A plain cast would also accept
    ``2024-1-5`` and a trailing time of day.
    """
    text = as_column(text)
    parsed_date = F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
    if not strict:
        return parsed_date
    parse_error = F.raise_error(F.concat(F.lit("malformed date: "), text))
    return F.when(text.isNotNull(), F.coalesce(parsed_date, parse_error))


def epoch_to_utc_date(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(as_column(epoch_seconds) / SECONDS_PER_DAY).cast("int")
    )


def month_name(month: ColumnOrName) -> Column:
    """Return the English name for a 1-based month number."""
    return F.get(F.lit(list(MONTH_NAMES)), as_column(month) - 1)


def calendar_columns(date_col: ColumnOrName) -> dict[str, Column]:
    """Return year, month, month name and weekday name expressions for ``withColumns``."""
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "month_name": month_name(F.month(date_col)),
        "day_of_week": F.get(F.lit(list(DAY_NAMES)), F.weekday(date_col)),
    }
