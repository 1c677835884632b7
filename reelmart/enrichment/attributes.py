"""Parse and normalise the string attributes returned by the lookup service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.numbers import (
    parse_count,
    parse_grouped_integer,
    parse_rating,
    parse_year,
)
from reelmart.functions.text import split_list

NUMERIC_COLUMNS = (
    "year",
    "runtime",
    "imdb_rating",
    "rotten_tomatoes",
    "metascore",
    "imdb_votes",
    "box_office",
)


def parse_numeric_attributes(metadata: DataFrame) -> DataFrame:
    """Parse each title's numeric attributes. ``N/A`` and other unparseable values become null."""
    return metadata.select(
        "title",
        parse_year("year").alias("release_year"),
        parse_count("runtime", suffix=" min").alias("runtime_minutes"),
        parse_rating("imdb_rating").alias("imdb_rating"),
        parse_count("rotten_tomatoes", suffix="%").alias("rotten_tomatoes"),
        parse_count("metascore").alias("metascore"),
        parse_grouped_integer("imdb_votes").alias("imdb_votes"),
        parse_grouped_integer("box_office", prefix="$").alias("box_office"),
    )


def build_genre_bridge(metadata: DataFrame) -> DataFrame:
    """Explode each title's genre list into one row per entry, with a 1-based ``position``."""
    exploded = metadata.select(
        "title", F.posexplode(split_list("genre")).alias("index", "genre")
    )
    return exploded.select("title", (F.col("index") + 1).alias("position"), "genre")
