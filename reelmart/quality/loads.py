"""Data quality metrics for revenue deliveries and loads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.aggregates import count_nulls, total
from reelmart.functions.dates import parse_iso_date, epoch_to_utc_date
from reelmart.operators.day_sets import build_day_bitmasks
from reelmart.operators.dedup import deduplicate_by_key
from reelmart.quality.profile import count_key_occurrences
from reelmart.schemas import FEED_RECORD, REVENUE_KEY, INGESTION_TIME

CANDIDATE_KEYS = {"id": ("id",), "title": ("title",), "title_date": ("title", "date")}


def delivery_profile(records: DataFrame) -> DataFrame:
    """Count records, duplicated values of each candidate key and null dates per ``batch_time``."""

    def count_duplicates(key_name: str) -> Column:
        return F.count_if(
            F.expr(f"key_name = '{key_name}' AND complete AND occurrences > 1")
        )

    record_count = F.when(F.col("key_name") == "title_date", F.col("occurrences"))
    return (
        count_key_occurrences(records, CANDIDATE_KEYS, within=["batch_time"])
        .groupBy("batch_time")
        .agg(
            total(record_count).alias("records"),
            *(
                count_duplicates(key_name).alias(f"duplicate_{key_name}s")
                for key_name in CANDIDATE_KEYS
            ),
            total(F.when(F.isnull("date"), record_count)).alias("null_dates"),
        )
    )


def load_monitor(loads: DataFrame) -> DataFrame:
    """Summarize each load's volume, date range, ingestion lag and missing values."""
    non_date_columns = [name for name in FEED_RECORD.names if name != "date"]
    return (
        loads.withColumn("date", parse_iso_date("date"))
        .groupBy(INGESTION_TIME)
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("title").alias("titles"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.avg(F.datediff(epoch_to_utc_date(INGESTION_TIME), "date")).alias(
                "avg_lag_days"
            ),
            count_nulls("date").alias("bad_dates"),
            *(count_nulls(name).alias(f"missing_{name}") for name in non_date_columns),
        )
    )


def merge_stats(loads: DataFrame) -> DataFrame:
    """Count the inserts and updates from merging the loads in order, without running the merges.

    A (title, date) key is inserted by the first load that contains it. Each window partition holds
    one row per load.
    """
    prior_loads_window = (
        Window.partitionBy("title", "block", "invalid_text")
        .orderBy(INGESTION_TIME)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        build_day_bitmasks(loads, ["title", INGESTION_TIME], "date")
        .withColumn("seen", F.bit_or("mask").over(prior_loads_window))
        .groupBy(INGESTION_TIME)
        .agg(
            F.sum("rows").alias("batch_rows"),
            F.sum(F.bit_count("mask")).alias("batch_keys"),
            F.sum(F.expr("bit_count(mask & ~coalesce(seen, 0))")).alias("inserted"),
        )
        .withColumn("updated", F.col("batch_keys") - F.col("inserted"))
        .withColumn("total", F.sum("inserted").over(Window.orderBy(INGESTION_TIME)))
    )


def correction_preview(current: DataFrame, corrections: DataFrame) -> DataFrame:
    """Dry-run the merge of a correction batch into the current rows and summarize its effects.

    Each key in the batch is classified as ``new``, ``stale`` if the stored row is newer, or else
    ``restated`` or ``confirmed``, depending on whether its revenue changes.
    """
    incoming = deduplicate_by_key(
        corrections, REVENUE_KEY, INGESTION_TIME, columns=["revenue", INGESTION_TIME]
    ).alias("new")
    join_condition = [
        F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")) for name in REVENUE_KEY
    ]
    new_revenue = F.col("new.revenue")
    old_revenue = F.col("old.revenue")
    effect = (
        F.when(F.isnull(f"old.{INGESTION_TIME}"), "new")
        .when(F.col(f"old.{INGESTION_TIME}") > F.col(f"new.{INGESTION_TIME}"), "stale")
        .when(new_revenue.eqNullSafe(old_revenue), "confirmed")
        .otherwise("restated")
    )
    revenue_change = F.when(
        F.col("effect") != "stale",
        F.zeroifnull(new_revenue) - F.zeroifnull(old_revenue),
    )
    return (
        incoming.join(current.alias("old"), join_condition, "left")
        .withColumn("effect", effect)
        .groupBy("effect")
        .agg(
            F.count("*").alias("records"), total(revenue_change).alias("revenue_change")
        )
    )
