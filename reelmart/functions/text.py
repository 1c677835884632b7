"""Column expressions for splitting, searching and normalizing strings."""

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions import ColumnOrName, as_column

# The characters with Unicode's White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_ASCII_SYMBOLS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


def split_list(text: ColumnOrName) -> Column:
    """Split a comma-separated string into trimmed items, keeping duplicates and empty items."""
    return F.transform(
        F.split(text, ","), lambda item: F.btrim(item, F.lit(WHITE_SPACE))
    )


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    """Return whether ``text`` contains the literal ``substring``, ignoring case."""
    return as_column(text).rlike("(?iu)" + re.escape(substring))


def normalize_name(text: ColumnOrName) -> Column:
    """Lowercase A-Z and remove non-alphanumeric ASCII characters. Non-ASCII text is unchanged."""
    return F.translate(text, ascii_uppercase + _ASCII_SYMBOLS, ascii_lowercase)
