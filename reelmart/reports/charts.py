"""Full box office charts: the rank of every movie for each day or weekend.

A window partitioned by title is bounded by the number of dates. A date can have any number of
movies, so ranks come from ``with_rank`` instead of a window partitioned by date. It requires the
heavy hitters: revenue values shared by a large number of rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.aggregates import percent
from reelmart.operators.ranking import find_heavy_hitters, with_rank
from reelmart.reports.runs import filter_run_days, run_window, cumulative_run_window
from reelmart.session import checkpoint

_FRIDAY = 4


def _with_rank(entries: DataFrame, heavy_hitter_source: DataFrame | None) -> DataFrame:
    heavy_hitters = find_heavy_hitters(
        entries if heavy_hitter_source is None else heavy_hitter_source, "revenue"
    )
    return with_rank(entries, "date", "revenue", "title", heavy_hitters)


def daily_chart(
    rows: DataFrame, heavy_hitter_source: DataFrame | None = None
) -> DataFrame:
    """Compute each movie's daily rank, revenue per theater and gross to date.

    ``heavy_hitter_source`` is an optional, cheaper input for finding heavy hitters, such as bronze.
    It should have roughly the same revenue values as ``rows``.
    """
    daily_rows = filter_run_days(rows).where(F.isnotnull("revenue"))
    entries = daily_rows.withColumns(
        {
            "per_theater": F.when(
                F.col("theaters") > 0, F.col("revenue") / F.col("theaters")
            ),
            "gross_to_date": F.sum("revenue").over(cumulative_run_window()),
        }
    )
    return _with_rank(entries, heavy_hitter_source).select(
        "date", "title", "revenue", "rank", "per_theater", "gross_to_date"
    )


def weekend_chart(rows: DataFrame) -> DataFrame:
    """Compute each movie's Friday-to-Sunday gross, rank and change from the previous weekend."""
    days_since_friday = F.weekday("date") - _FRIDAY
    weekend_totals = (
        filter_run_days(rows)
        .where(F.isnotnull("revenue") & (days_since_friday >= 0))
        .groupBy("title", F.date_sub("date", days_since_friday).alias("date"))
        .agg(F.sum("revenue").alias("revenue"), F.count("*").alias("reported_days"))
    )
    is_consecutive = F.datediff("date", F.lag("date").over(run_window())) == 7
    prev_revenue = F.lag("revenue").over(run_window())
    change_pct = F.when(
        is_consecutive & (prev_revenue > 0),
        percent(F.col("revenue") - prev_revenue, prev_revenue),
    )
    return _with_rank(
        checkpoint(weekend_totals.withColumn("change_pct", change_pct)), None
    ).select(
        F.col("date").alias("friday"),
        "title",
        "revenue",
        "rank",
        "reported_days",
        "change_pct",
    )
