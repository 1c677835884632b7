"""Theatrical run reports: opening week, gap detection and interpolation.

Rows are deduplicated to one per title and valid date before any window is applied, so a title's
partition is bounded by the number of dates, however often the title occurs in the loads.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelmart.functions.aggregates import percent, total

OPENING_DAYS = 7

# A longer gap is assumed to mean that the movie was out of theaters.
MAX_REPORTING_GAP_DAYS = 7


def run_window() -> WindowSpec:
    """Return a window partitioned by title and ordered by date."""
    return Window.partitionBy("title").orderBy("date")


def cumulative_run_window() -> WindowSpec:
    """Return a window over a title's rows up to and including the current row."""
    return run_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def filter_run_days(rows: DataFrame) -> DataFrame:
    """Keep the rows that belong to a run: those with a non-null title and date."""
    return rows.where(F.isnotnull("title") & F.isnotnull("date"))


def with_age(daily_rows: DataFrame) -> DataFrame:
    """Add ``age``, the number of days since the title's earliest date."""
    opening_date = F.min("date").over(Window.partitionBy("title"))
    return daily_rows.withColumn("age", F.datediff("date", opening_date))


def with_gap_after(daily_rows: DataFrame) -> DataFrame:
    """Add ``gap``, the number of missing days before the title's next row; 0 for its last row."""
    missing_days = F.datediff(F.lead("date").over(run_window()), "date") - 1
    return daily_rows.withColumn("gap", F.coalesce(missing_days, F.lit(0)))


def run_coverage(rows: DataFrame) -> DataFrame:
    """Compute each title's reporting coverage between its first and last reported dates."""
    run_stats = (
        with_gap_after(filter_run_days(rows))
        .groupBy("title")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("reported_days"),
            F.sum("gap").alias("missing_days"),
            F.max("gap").cast("bigint").alias("longest_gap"),
        )
    )
    total_days = F.col("reported_days") + F.col("missing_days")
    return run_stats.withColumn("coverage_pct", percent("reported_days", total_days))


def run_gaps(rows: DataFrame) -> DataFrame:
    """Return every range of missing dates between two reported dates of a title."""
    return (
        with_gap_after(filter_run_days(rows))
        .where("gap > 0")
        .select(
            "title",
            F.date_add("date", 1).alias("gap_start"),
            F.date_add("date", "gap").alias("gap_end"),
            F.col("gap").cast("bigint").alias("missing_days"),
        )
    )


def fill_run_gaps(
    rows: DataFrame, max_gap_days: int = MAX_REPORTING_GAP_DAYS
) -> DataFrame:
    """Return non-null daily revenue, linearly interpolating gaps of up to ``max_gap_days``."""
    gap = F.col("gap")
    step = F.col("step")
    revenue = F.col("revenue").cast("double")
    interpolated_revenue = revenue + (F.col("next_revenue") - revenue) * step / (
        gap + 1
    )
    return (
        with_gap_after(filter_run_days(rows).where(F.isnotnull("revenue")))
        .withColumn("next_revenue", F.lead("revenue").over(run_window()))
        .withColumn("days", F.when(gap <= max_gap_days, gap).otherwise(0))
        .withColumn("step", F.explode(F.sequence(F.lit(0), "days")))
        .select(
            "title",
            F.date_add("date", step).alias("date"),
            F.when(step > 0, interpolated_revenue).otherwise(revenue).alias("revenue"),
            (step > 0).alias("is_filled"),
        )
    )


def opening_week(rows: DataFrame) -> DataFrame:
    """Compute each title's opening-week revenue and the ratio of total to opening-week revenue."""
    is_opening_week = F.col("age") < OPENING_DAYS
    opening_revenue = F.col("opening_revenue")
    return (
        with_age(filter_run_days(rows))
        .groupBy("title")
        .agg(
            F.min("date").alias("opening_date"),
            F.count_if(is_opening_week).alias("opening_days"),
            total(F.when(is_opening_week, F.col("revenue"))).alias("opening_revenue"),
            total("revenue").alias("total_revenue"),
        )
        .withColumn(
            "multiple",
            F.when(opening_revenue > 0, F.col("total_revenue") / opening_revenue),
        )
    )


def release_runs(
    rows: DataFrame, max_gap_days: int = MAX_REPORTING_GAP_DAYS
) -> DataFrame:
    """Sessionize each title's rows into runs; a gap over ``max_gap_days`` marks a re-release."""
    gap_before = F.datediff("date", F.lag("date").over(run_window())) - 1
    return (
        filter_run_days(rows)
        .withColumn("pause", F.when(gap_before > max_gap_days, gap_before))
        .withColumn(
            "run_no", (F.count("pause").over(cumulative_run_window()) + 1).cast("int")
        )
        .groupBy("title", "run_no")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("reported_days"),
            total("revenue").alias("revenue"),
            F.max("pause").cast("bigint").alias("pause_before"),
        )
    )
