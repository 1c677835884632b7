"""Validate CSV headers and map their names to table columns."""

import re
import zlib
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.schemas import REVENUE_KEY
from reelmart.sources.loads import RECEIPT

_PLAIN_NAME = re.compile(r"[^\W_][\w -]*")


def get_header_error(names: Column) -> Column:
    """Return an error code if the header can't be used to match fields by name, otherwise null.

    ``names`` is null for a header that is not well-formed CSV.
    """
    return (
        F.when(names.isNull(), "malformed_header")
        .when(F.size(F.array_distinct(names)) < F.size(names), "repeated_name")
        .when(
            F.size(F.array_except(F.lit(list(REVENUE_KEY)), names)) > 0, "missing_key"
        )
    )


def resolve_column_names(
    header_names: Iterable[str], existing_cols: Collection[str]
) -> dict[str, str]:
    """Map each header name to a column name in a table that already has ``existing_cols``.

    A name is used as is unless it differs from another column only in case, is reserved, or
    contains punctuation. Such names are sanitized and suffixed with their checksum, so that they
    map to the same column in every later run.
    """
    canonical_names = {name.lower(): name for name in existing_cols} | {RECEIPT: None}
    column_mapping = {}
    for name in sorted(header_names):
        if (
            _PLAIN_NAME.fullmatch(name)
            and canonical_names.setdefault(name.lower(), name) == name
        ):
            column_mapping[name] = name
        else:
            sanitized_name = re.sub(r"\W+", "_", name).strip("_") or "column"
            column_mapping[name] = f"{sanitized_name}_{zlib.crc32(name.encode()):08x}"
    return column_mapping
