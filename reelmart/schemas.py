"""Schemas and business keys of the ingested tables."""

from pyspark.sql.types import LongType, StringType, StructField, StructType

# Ingestion metadata columns: the load time in epoch seconds, and its UTC date.
INGESTION_TIME = "_tf_ingestion_time"
INGESTION_DATE = "_tf_ingestion_date"

REVENUE_KEY = ("date", "title")
METADATA_KEY = ("title",)

# Movie attributes retained from lookup service responses, in table column order.
METADATA_COLUMNS = (
    "title",
    "year",
    "rated",
    "released",
    "runtime",
    "genre",
    "director",
    "writer",
    "actors",
    "plot",
    "language",
    "country",
    "awards",
    "poster",
    "imdb_rating",
    "rotten_tomatoes",
    "metacritic",
    "metascore",
    "imdb_votes",
    "imdb_id",
    "box_office",
    "production",
    "website",
)


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


def _long_fields(*names: str) -> list[StructField]:
    return [StructField(name, LongType()) for name in names]


_INGESTION_FIELDS = _long_fields(INGESTION_TIME) + _string_fields(INGESTION_DATE)

FEED_RECORD = StructType(
    _string_fields("id", "date", "title")
    + _long_fields("revenue", "theaters")
    + _string_fields("distributor")
)
FEED_LINES = StructType(
    _string_fields("file_name")
    + _long_fields("line_no", "batch_time")
    + _string_fields("line")
)
REVENUE_LOADS = StructType(FEED_RECORD.fields + _INGESTION_FIELDS)
REVENUE_CORRECTIONS = StructType(
    _string_fields("id", "title", "date", "distributor")
    + _long_fields("revenue", "tickets")
    + _INGESTION_FIELDS
)
METADATA_LOADS = StructType(_string_fields(*METADATA_COLUMNS) + _INGESTION_FIELDS)
LOOKUP_RESPONSES = StructType(
    _long_fields("response_id")
    + _string_fields("requested_title")
    + _long_fields("requested_at")
    + _string_fields("payload")
)
LOOKUP_HITS = StructType(METADATA_LOADS.fields + _string_fields("requested_title"))
LOOKUP_RESULTS = StructType(
    _string_fields("requested_title", "payload", "outcome") + _INGESTION_FIELDS
)
QUARANTINE = StructType(
    _string_fields("file_name", "line", "reasons") + _INGESTION_FIELDS
)
JOB_RUNS = StructType(
    _long_fields("run_id")
    + _string_fields("job_id")
    + _long_fields("run_time")
    + _string_fields("status")
    + _long_fields("watermark")
)


def merge_schemas(schema: StructType, other: StructType) -> StructType:
    """Return ``schema`` followed by the columns found only in ``other``, all nullable.

    Type changes are rejected because old and new files could no longer be read together.
    """
    types = {field.name: field.dataType for field in schema}
    for field in other:
        expected_type = types.setdefault(field.name, field.dataType).simpleString()
        if expected_type != field.dataType.simpleString():
            raise ValueError(
                f"column {field.name} is {expected_type}, not {field.dataType.simpleString()}"
            )
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )
