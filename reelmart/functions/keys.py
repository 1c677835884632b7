"""Surrogate keys for the star schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions import ColumnOrName, as_column

# Used to serialise key values before hashing. Changing either constant changes every stored key.
NULL_TEXT = "None"
SEPARATOR = "|"


def key_text(value: ColumnOrName) -> Column:
    """Cast a key value to a string for hashing, replacing null with ``NULL_TEXT``."""
    return F.coalesce(as_column(value).cast("string"), F.lit(NULL_TEXT))


def hash_key(*values: ColumnOrName) -> Column:
    """Return the lowercase hex MD5 of the values in the given order. The result is never null."""
    return F.md5(F.concat_ws(SEPARATOR, *map(key_text, values)))
