"""Point-in-time reports: revenue restatements and rating history.

These reports read bronze, since silver keeps only the latest version of each row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.aggregates import total
from reelmart.functions.dates import parse_iso_date, epoch_to_utc_date
from reelmart.functions.numbers import parse_rating
from reelmart.operators.as_of import as_of_join
from reelmart.operators.changes import filter_changed_versions
from reelmart.operators.dedup import deduplicate_by_key, get_precedence_columns
from reelmart.reports.runs import filter_run_days
from reelmart.schemas import REVENUE_KEY, INGESTION_TIME

RESTATABLE_COLUMNS = ("revenue", "theaters", "distributor")
SCORE_COLUMNS = ("imdb_rating", "rotten_tomatoes", "metacritic")


def revenue_change_log(loads: DataFrame) -> DataFrame:
    """Return every change to a previously ingested revenue row, with old and new values."""
    versions = deduplicate_by_key(
        loads, [*REVENUE_KEY, INGESTION_TIME], [], columns=RESTATABLE_COLUMNS
    )
    change_columns = [
        F.col(path + name).alias(f"{prefix}_{name}")
        for name in RESTATABLE_COLUMNS
        for prefix, path in (("old", "previous."), ("new", ""))
    ]
    return (
        filter_changed_versions(
            versions, REVENUE_KEY, INGESTION_TIME, RESTATABLE_COLUMNS
        )
        .where(F.isnotnull("previous"))
        .select(
            *REVENUE_KEY,
            F.col(INGESTION_TIME).alias("changed_at"),
            F.col(f"previous.{INGESTION_TIME}").alias("previous_at"),
            *change_columns,
        )
    )


def restated_monthly_revenue(loads: DataFrame, cutoff: int) -> DataFrame:
    """Compare current monthly record counts and revenue with those from loads before ``cutoff``.

    A single aggregation finds each key's latest version at both points in time.
    """
    version = F.struct(
        *get_precedence_columns(loads, REVENUE_KEY, [INGESTION_TIME], ["revenue"])
    )
    earlier_version = F.when(F.col(INGESTION_TIME) < cutoff, version)
    return (
        loads.withColumn("date", parse_iso_date("date"))
        .where(F.isnotnull("date"))
        .groupBy("date", "title")
        .agg(F.max(earlier_version).alias("then"), F.max(version).alias("now"))
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(
            F.count("then").alias("records_then"),
            F.count("now").alias("records_now"),
            total("then.revenue").alias("revenue_then"),
            total("now.revenue").alias("revenue_now"),
        )
        .withColumn("revenue_change", F.col("revenue_now") - F.col("revenue_then"))
    )


def rating_history(metadata_loads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each title's scores, with one row per validity period."""
    titled_loads = metadata_loads.where(F.isnotnull("title"))
    snapshots = deduplicate_by_key(
        titled_loads, ["title", INGESTION_TIME], [], columns=SCORE_COLUMNS
    )
    snapshots = snapshots.withColumn("imdb_rating", parse_rating("imdb_rating"))
    version_window = Window.partitionBy("title").orderBy(INGESTION_TIME)
    return (
        filter_changed_versions(snapshots, ["title"], INGESTION_TIME, SCORE_COLUMNS)
        .select(
            "title",
            F.row_number().over(version_window).alias("version"),
            *SCORE_COLUMNS,
            F.col(INGESTION_TIME).alias("valid_from"),
            F.lead(INGESTION_TIME).over(version_window).alias("valid_to"),
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )


def revenue_with_rating_as_of(rows: DataFrame, metadata_loads: DataFrame) -> DataFrame:
    """Join each day's revenue to the latest rating ingested as of the end of that day."""
    dated_loads = metadata_loads.withColumn("date", epoch_to_utc_date(INGESTION_TIME))
    ratings = deduplicate_by_key(
        dated_loads,
        ["title", "date"],
        INGESTION_TIME,
        columns=["imdb_rating", INGESTION_TIME],
    ).select(
        "title",
        "date",
        parse_rating("imdb_rating").alias("imdb_rating"),
        F.col(INGESTION_TIME).alias("rating_time"),
    )
    return as_of_join(
        filter_run_days(rows).select("title", "date", "revenue"),
        ratings,
        "title",
        "date",
    )
