"""Data quality queries, from raw feed profiling to referential integrity in the star schema."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.keys import hash_key
from reelmart.operators.day_sets import count_distinct_dates
from reelmart.operators.dedup import dedup_counts, deduplicate_by_key
from reelmart.operators.joins import broadcast_if_small
from reelmart.plans.export import OCTOBER_1_2025, Export
from reelmart.quality import gold, loads, profile
from reelmart.reports import distributors
from reelmart.schemas import FEED_RECORD, METADATA_KEY, REVENUE_KEY, INGESTION_TIME
from reelmart.session import checkpoint
from reelmart.sources.feed import FeedFormat, extract_data_lines
from reelmart.star import FACT_COLUMNS, build_facts

_BUSINESS_KEYS = {
    "revenue_loads": REVENUE_KEY,
    "revenue_corrections": REVENUE_KEY,
    "metadata_loads": METADATA_KEY,
}


def _read_feed_records(export: Export) -> DataFrame:
    return FeedFormat().text_records(extract_data_lines(export.table("revenue_feed")))


def _with_movie_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_sk_movie", hash_key("title"))


def _movies_known_before(export: Export, stamp: int) -> DataFrame:
    prior_loads_df = export.table("revenue_loads").where(F.col(INGESTION_TIME) < stamp)
    return _with_movie_key(prior_loads_df.select("title").distinct())


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw delivery for candidate keys and missing dates."""
    return loads.delivery_profile(_read_feed_records(Export(spark, data_dir)))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed file's column types and compare them with the declared schema."""
    return profile.infer_types(
        _read_feed_records(Export(spark, data_dir)), "file_name", FEED_RECORD
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate values of each candidate key in bronze."""
    bronze_df = Export(spark, data_dir).table("revenue_loads")
    return profile.duplicate_keys(bronze_df, loads.CANDIDATE_KEYS)


def null_rows(spark: SparkSession, data_dir: str, column: str = "date") -> DataFrame:
    """Return the bronze revenue rows where ``column`` is null."""
    return Export(spark, data_dir).table("revenue_loads").where(F.isnull(column))


def title_history(
    spark: SparkSession, data_dir: str, title: str = "Untitled Preview"
) -> DataFrame:
    """Return every ingested row for a title, including superseded versions."""
    return Export(spark, data_dir).table("revenue_loads").where(F.col("title") == title)


def load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, date range, lateness and missing values for each bronze load."""
    return loads.load_monitor(Export(spark, data_dir).table("revenue_loads"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact null counts and approximate distinct counts for the bronze source columns."""
    return profile.column_profile(
        Export(spark, data_dir).table("revenue_loads"), FEED_RECORD.names
    )


def merge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each bronze load inserts and updates in silver."""
    return loads.merge_stats(Export(spark, data_dir).table("revenue_loads"))


def dedup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that deduplication by business key removes from each raw table."""
    export = Export(spark, data_dir)
    count_dfs = (
        dedup_counts(export.table(name), keys).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, keys in _BUSINESS_KEYS.items()
    )
    return reduce(DataFrame.union, count_dfs)


def join_audit(
    spark: SparkSession, data_dir: str, built_at: int = OCTOBER_1_2025
) -> DataFrame:
    """Count the facts that match a movie dimension last built at ``built_at``."""
    export = Export(spark, data_dir)
    fact_counts_df = _with_movie_key(
        count_distinct_dates(export.table("revenue_loads"), "title", "date")
    )
    return gold.join_audit(
        fact_counts_df, _movies_known_before(export, built_at), weight="records"
    )


def orphan_facts(
    spark: SparkSession, data_dir: str, built_at: int = OCTOBER_1_2025
) -> DataFrame:
    """Return the facts with no match in a movie dimension last built at ``built_at``."""
    export = Export(spark, data_dir)
    bronze_df = export.table("revenue_loads")
    titles_df = _with_movie_key(bronze_df.select("title").distinct())
    missing_keys_df = gold.orphan_facts(
        titles_df, _movies_known_before(export, built_at)
    ).select("_sk_movie")
    # Semi-join first so that only the missing movies' rows are deduplicated.
    join_keys_df = broadcast_if_small(checkpoint(missing_keys_df))
    versions_df = _with_movie_key(bronze_df).join(
        join_keys_df, "_sk_movie", "left_semi"
    )
    orphans_df = deduplicate_by_key(
        versions_df.select(*bronze_df.columns), REVENUE_KEY, INGESTION_TIME
    )
    return build_facts(orphans_df).select(*FACT_COLUMNS)


def gross_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each movie's daily feed revenue against its reported lifetime gross."""
    return gold.gross_reconciliation(
        Export(spark, data_dir).movies("revenue", "box_office")
    )


def correction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows and how much revenue the pending corrections would change."""
    export = Export(spark, data_dir)
    current_df = export.revenues("revenue", INGESTION_TIME)
    return loads.correction_preview(current_df, export.table("revenue_corrections"))


def distributor_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distributor name variants and the revenue that reports attribute to them."""
    revenue_df = Export(spark, data_dir).revenues("revenue", "distributor")
    return distributors.distributor_spellings(revenue_df)
