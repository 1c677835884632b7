"""Impute missing daily revenue and forecast next-day revenue."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.forecasting.course import (
    CENTERED_OFFSETS,
    PAST_WEEK_OFFSETS,
    filter_positive_revenue,
    with_expected_revenue,
)
from reelmart.reports.runs import (
    MAX_REPORTING_GAP_DAYS,
    filter_run_days,
    run_window,
    with_gap_after,
)
from reelmart.session import cached, checkpoint

HELD_OUT = "held_out"
UNREPORTED = "unreported"
PAUSED = "paused"
UNUSABLE = "unusable"


def _with_following_days(
    df: DataFrame, num_days: Column, *extra_columns: Column
) -> DataFrame:
    """Add ``num_days`` null-revenue days after each row. ``extra_columns`` may use ``step``."""
    step = F.col("step")
    return (
        df.withColumn("added", num_days.cast("int"))
        .withColumn("step", F.explode(F.sequence(F.lit(0), "added")))
        .select(
            "title",
            F.date_add("date", step).alias("date"),
            F.when(step == 0, F.col("revenue")).alias("revenue"),
            *extra_columns,
        )
    )


def estimate_missing_days(
    revenues: DataFrame, is_held_out: Column, max_gap_days: int = MAX_REPORTING_GAP_DAYS
) -> DataFrame:
    """Impute revenue for each day without a usable value between a title's first and last report.

    ``kind`` gives the reason: ``unreported``, ``paused`` (in a gap longer than ``max_gap_days``,
    when the movie was probably not showing) or ``unusable`` (null, zero or negative revenue).
    Days matching ``is_held_out`` are also estimated, for validation. They keep their actual
    ``revenue`` for comparison, but the model sees only their title and date.

    Titles with no observed days get the global geometric mean and are excluded from validation.
    """
    kind = (
        F.when(
            F.col("step") > 0,
            F.when(F.col("gap") > max_gap_days, PAUSED).otherwise(UNREPORTED),
        )
        .when(F.coalesce("revenue", F.lit(0)) <= 0, UNUSABLE)
        .when(is_held_out, HELD_OUT)
    )
    timeline = _with_following_days(
        with_gap_after(filter_run_days(revenues)), F.col("gap"), kind.alias("kind")
    )
    timeline = timeline.withColumn("known", F.when(F.isnull("kind"), F.log("revenue")))
    with cached(timeline.sortWithinPartitions("title", "date")) as timeline:
        geometric_mean = timeline.agg(F.exp(F.avg("known"))).first()[0]
        predictions = with_expected_revenue(
            timeline, F.lit(True), CENTERED_OFFSETS, anchored_on=len(CENTERED_OFFSETS)
        )
        missing_days = checkpoint(predictions.where(F.isnotnull("kind")).drop("known"))
    estimate = F.coalesce(
        "expected", F.when(F.col("kind") != HELD_OUT, F.lit(geometric_mean))
    )
    imputed = missing_days.withColumn("estimated_revenue", estimate).drop("expected")
    return imputed.dropna(subset="estimated_revenue")


def forecast_next_days(revenues: DataFrame, train_before: date) -> DataFrame:
    """Forecast the day after each day with positive revenue, using only earlier days.

    Forecasts start at ``train_before``. ``revenue`` is the actual value, or null if not yet known.
    Rows with actuals can be used to evaluate the model; a title's last row forecasts its next day.
    """
    is_next_day_missing = (
        ~F.lead("date").over(run_window()).eqNullSafe(F.date_add("date", 1))
    )
    # Each positive-revenue day now has a row for the next date, so lag gives the prior day's value.
    timeline = _with_following_days(
        filter_positive_revenue(revenues), is_next_day_missing
    ).withColumns(
        {
            "previous_revenue": F.lag("revenue").over(run_window()),
            "known": F.log("revenue"),
        }
    )
    is_training = F.col("date") < train_before
    with cached(timeline):
        predictions = with_expected_revenue(
            timeline, is_training, PAST_WEEK_OFFSETS, anchored_on=5
        )
        forecasts = predictions.where(
            ~is_training & F.isnotnull("previous_revenue")
        ).drop("known")
        return checkpoint(forecasts.withColumnRenamed("expected", "predicted_revenue"))
