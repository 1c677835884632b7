"""The star schema: one fact table, two dimensions and a denormalized view over them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import calendar_columns, parse_iso_date
from reelmart.functions.keys import hash_key
from reelmart.functions.numbers import parse_rating
from reelmart.operators.joins import skew_aware_join
from reelmart.schemas import METADATA_COLUMNS

GOLD_TABLES = ("fact_revenues", "dim_movies", "dim_distributor")
FACT_COLUMNS = (
    "_sk_revenue_id",
    "_sk_movie",
    "_sk_distributor",
    "date",
    "revenue",
    "theaters",
)
MOVIE_ATTRIBUTES = tuple(
    name for name in METADATA_COLUMNS if name not in ("title", "website")
)


def build_facts(revenues: DataFrame) -> DataFrame:
    """Build one fact per current revenue row. Hashed surrogate keys avoid a join or shuffle.

    A null has the same hash as the string ``None``. Two flags distinguish them, so each fact joins
    to the correct dimension rows even if a movie or distributor is actually named ``None``.
    """
    return revenues.select(
        hash_key("title", "date").alias("_sk_revenue_id"),
        hash_key("title").alias("_sk_movie"),
        hash_key("distributor").alias("_sk_distributor"),
        "date",
        "revenue",
        "theaters",
        F.isnotnull("title").alias("_has_title"),
        F.isnotnull("distributor").alias("_has_distributor"),
    )


def build_distributors(revenues: DataFrame) -> DataFrame:
    """Build the distributor dimension from current revenue rows, including null and ``-``."""
    distributors = revenues.select("distributor").distinct()
    return distributors.select(
        hash_key("distributor").alias("_sk_distributor"), "distributor"
    )


def build_movies(revenues: DataFrame, metadata: DataFrame) -> DataFrame:
    """Build the movie dimension: every revenue title, with current metadata where available."""
    titles = revenues.select("title").distinct()
    return with_metadata(titles, metadata.select("title", *MOVIE_ATTRIBUTES)).select(
        hash_key("title").alias("_sk_movie"), "title", *MOVIE_ATTRIBUTES, "is_enriched"
    )


def with_metadata(
    df: DataFrame, metadata: DataFrame, skewed: bool = False
) -> DataFrame:
    """Left join ``metadata`` (one row per title), with a numeric rating and ``is_enriched``.

    Titles must match exactly, and null titles never match. Set ``skewed`` for unaggregated input,
    where a single title may have any number of rows.
    """
    if ("imdb_rating", "string") in metadata.dtypes:
        metadata = metadata.withColumn("imdb_rating", parse_rating("imdb_rating"))
    metadata = metadata.withColumn("is_enriched", F.lit(1))
    if skewed:
        return skew_aware_join(df, metadata, "title", "left").fillna({"is_enriched": 0})
    return df.join(metadata, "title", "left").fillna({"is_enriched": 0})


def with_dates(df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``date`` to a date type, keeping the original string as ``date_text``."""
    return df.withColumnRenamed("date", "date_text").withColumn(
        "date", parse_iso_date("date_text", strict)
    )


def _with_dimension(
    facts: DataFrame, dimension: DataFrame, surrogate_key: str, natural_key: str
) -> DataFrame:
    flag = f"_has_{natural_key}"
    return facts.join(
        dimension.withColumn(flag, F.isnotnull(natural_key)),
        [surrogate_key, flag],
        "left",
    ).drop(flag)


def with_movie(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join the movie dimension. Unmatched facts get ``is_enriched = 0``."""
    return _with_dimension(facts, movies, "_sk_movie", "title").fillna(
        {"is_enriched": 0}
    )


def with_distributor(facts: DataFrame, distributors: DataFrame) -> DataFrame:
    """Left join the distributor dimension. If it is stale, unmatched facts get nulls."""
    return _with_dimension(facts, distributors, "_sk_distributor", "distributor")


@dataclass(frozen=True)
class Star:
    """The three gold tables."""

    facts: DataFrame
    movies: DataFrame
    distributors: DataFrame

    def wide(self, strict: bool = False) -> DataFrame:
        """Return one row per fact with its keys, all movie attributes and the calendar columns.

        ``year`` is the revenue year, and ``release_year`` is the movie's. Malformed dates become
        null, or raise an error when ``strict`` is set.

        Both dimensions grow with the data, so neither has a broadcast hint. Spark broadcasts a
        dimension while it is under the size threshold. Above that, adaptive query execution (AQE)
        splits the partitions skewed by a dominant movie or distributor.
        """
        movies = self.movies.withColumnRenamed("year", "release_year")
        joined_df = with_distributor(with_movie(self.facts, movies), self.distributors)
        return with_dates(joined_df, strict).withColumns(calendar_columns("date"))
