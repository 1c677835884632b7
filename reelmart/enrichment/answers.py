"""Parse raw JSON responses into outcomes and flat metadata. Each payload is parsed once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.payloads import (
    FOUND,
    RATING_SOURCES,
    extract_metadata_value,
    outcome,
    parse_payload,
    parse_rating_entries,
)
from reelmart.operators.columns import with_column_no_pushdown
from reelmart.schemas import METADATA_COLUMNS


def with_outcome(responses: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Add the ``outcome`` of each ``payload``, and metadata columns that are null unless found."""
    body = F.col("_body")
    rating_entries = F.col("_entries")
    is_found = F.col("outcome") == FOUND
    parsed = with_column_no_pushdown(
        responses, "_body", parse_payload("payload", *columns)
    )
    if RATING_SOURCES.keys() & columns:
        parsed = parsed.withColumn("_entries", parse_rating_entries("payload", body))
    return (
        parsed.withColumn("outcome", outcome(body))
        .withColumns(
            {
                name: F.when(
                    is_found, extract_metadata_value(body, rating_entries, name)
                )
                for name in columns
            }
        )
        .drop("_body", "_entries")
    )


def extract_hits(
    responses: DataFrame, columns: Sequence[str] = METADATA_COLUMNS
) -> DataFrame:
    """Return responses that matched a movie, replacing the payload with metadata columns."""
    parsed = with_outcome(responses, columns)
    return parsed.where(F.col("outcome") == FOUND).drop("payload", "outcome")
