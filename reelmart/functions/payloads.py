"""Column expressions for parsing JSON responses from the movie lookup service."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from reelmart.functions import ColumnOrName, as_column
from reelmart.functions.text import contains_ignore_case

FOUND = "found"
NOT_FOUND = "not_found"
RATE_LIMITED = "rate_limited"
ERROR = "error"

# The Response value of a failed lookup, and the Error keyword that indicates rate limiting.
FAILED_RESPONSE = "False"
RATE_LIMIT_KEYWORD = "limit"

# Maps each pass-through metadata column to its field in the response.
FIELDS = {
    "title": "Title",
    "year": "Year",
    "rated": "Rated",
    "released": "Released",
    "runtime": "Runtime",
    "genre": "Genre",
    "director": "Director",
    "writer": "Writer",
    "actors": "Actors",
    "plot": "Plot",
    "language": "Language",
    "country": "Country",
    "awards": "Awards",
    "poster": "Poster",
    "metascore": "Metascore",
    "imdb_votes": "imdbVotes",
    "imdb_id": "imdbID",
    "box_office": "BoxOffice",
    "production": "Production",
    "website": "Website",
}

# Maps each rating column to the Source substrings that identify it. The first match wins.
RATING_SOURCES = {
    "imdb_rating": ("Internet Movie Database", "IMDb"),
    "rotten_tomatoes": ("Rotten Tomatoes",),
    "metacritic": ("Metacritic",),
}

_RATINGS_SCHEMA = "array<struct<Source: string, Value: string>>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Once parsed as a string, a Ratings array is indistinguishable from a stringified array.
_STRINGIFIED_RATINGS_PATTERN = r'"Ratings"\s*:\s*"\['


def parse_payload(payload: ColumnOrName, *columns: str) -> Column:
    """Parse the status fields and those needed for ``columns``; null unless a single JSON object.

    Spark ignores content after the first JSON value. To detect it, the payload is wrapped in an
    array whose second and last element must be a sentinel. The sentinel holds the payload's digest,
    so a payload cannot forge it. All fields are parsed as strings, so a type mismatch in one cannot
    affect the others.
    """
    fields = [
        "seal",
        "Response",
        "Error",
        *(FIELDS[name] for name in columns if name in FIELDS),
    ]
    if RATING_SOURCES.keys() & columns:
        fields += ["imdbRating", "Ratings"]
    schema = ArrayType(
        StructType([StructField(field, StringType()) for field in fields])
    )

    def parse_with_sentinel(digest: Column) -> Column:
        wrapped = F.concat(
            F.lit("["), payload, F.lit(',{"seal":"'), digest, F.lit('"}]')
        )
        valid = F.filter(
            F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)),
            lambda items: (F.size(items) == 2) & (F.get(items, 1)["seal"] == digest),
        )
        return F.get(F.get(valid, 0), 0)

    # Single-element arrays bind the digest and parsed array to variables, so each is evaluated once.
    return F.transform(F.array(F.md5(payload)), parse_with_sentinel)[0]


def outcome(body: Column) -> Column:
    """Classify a parsed payload. Anything other than a single JSON object is an error."""
    return (
        F.when(body.isNull(), ERROR)
        .when(~body["Response"].eqNullSafe(FAILED_RESPONSE), FOUND)
        .when(contains_ignore_case(body["Error"], RATE_LIMIT_KEYWORD), RATE_LIMITED)
        .otherwise(NOT_FOUND)
    )


def parse_rating_entries(payload: ColumnOrName, body: Column) -> Column:
    """Parse Ratings into ``(Source, Value)`` structs, or return null if it is not an array."""
    ratings_json = body["Ratings"]
    # The variant parser tolerates non-object entries, while from_json tolerates duplicate keys.
    entries = F.coalesce(
        F.try_variant_get(F.try_parse_json(ratings_json), "$", _RATINGS_SCHEMA),
        F.from_json(ratings_json, _RATINGS_SCHEMA),
    )
    return F.when(
        ratings_json.startswith("[")
        & ~as_column(payload).rlike(_STRINGIFIED_RATINGS_PATTERN),
        entries,
    )


def extract_metadata_value(body: Column, ratings: Column, column: str) -> Column:
    """Extract a metadata column as a string from a parsed payload or its ratings; null if missing."""
    if column in FIELDS:
        return body[FIELDS[column]]
    matches = F.filter(ratings, lambda entry: _rating_column(entry["Source"]) == column)
    if column == "imdb_rating":
        values = F.transform(
            matches, lambda entry: F.when(entry["Value"] != "", entry["Value"])
        )
        return F.coalesce(F.try_element_at(values, F.lit(-1)), body["imdbRating"])
    values = F.transform(matches, lambda entry: F.coalesce(entry["Value"], F.lit("")))
    return F.try_element_at(values, F.lit(-1))


def _rating_column(source: Column) -> Column:
    pairs = (
        (keyword, column)
        for column, keywords in RATING_SOURCES.items()
        for keyword in keywords
    )
    return F.coalesce(
        *(F.when(source.contains(keyword), column) for keyword, column in pairs)
    )
