"""Forecast a movie's four-week gross from its opening week."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.forecasting.course import clip, filter_positive_revenue
from reelmart.operators.regression import fit_ridge
from reelmart.reports.runs import OPENING_DAYS, with_age
from reelmart.session import checkpoint

HORIZON_DAYS = 28

# A four-week gross above about 7x the opening week suggests a data error, so training caps it.
_MAX_LOG_MULTIPLIER = 2.0


def _aggregate_opening_weeks(revenues: DataFrame) -> DataFrame:
    def opening_week_only(value: Column) -> Column:
        return F.when(F.col("age") < OPENING_DAYS, value)

    revenue = F.col("revenue")
    return (
        with_age(filter_positive_revenue(revenues))
        .where(F.col("age") < HORIZON_DAYS)
        .groupBy("title")
        .agg(
            F.min("date").alias("opening_date"),
            F.sum(opening_week_only(revenue)).alias("opening_revenue"),
            F.sum(revenue).alias("four_week_revenue"),
            F.count(opening_week_only(revenue)).alias("days"),
            F.max(opening_week_only(F.col("age"))).alias("last_age"),
            F.max(opening_week_only(revenue)).alias("best_day"),
            F.regr_slope(opening_week_only(F.log(revenue)), "age").alias("slope"),
        )
    )


def _build_features() -> dict[str, Column]:
    """Build opening-week features: whether the movie is still running, its trend and its scale."""
    is_running = (F.col("last_age") == OPENING_DAYS - 1).cast("double")
    has_dominant_day = (F.col("best_day") > 0.8 * F.col("opening_revenue")).cast(
        "double"
    )
    return {
        "running": is_running,
        "nearly_running": (F.col("last_age") == OPENING_DAYS - 2).cast("double"),
        "reported_share": is_running * (F.col("days") / OPENING_DAYS - 1),
        "weekly_trend": is_running * clip(F.col("slope") * OPENING_DAYS, 3.0),
        "one_day_dominates": is_running * has_dominant_day,
        "size": is_running * (F.log10("opening_revenue") - 5),
    }


def forecast_four_week_gross(revenues: DataFrame, train_before: date) -> DataFrame:
    """Predict each title's 28-day gross (``predicted_revenue``) from only its first 7 days.

    The model fits the log ratio of the two totals on titles whose first four weeks ended before
    ``train_before``. Predictions are floored at the opening-week revenue.
    """
    features = checkpoint(_aggregate_opening_weeks(revenues)).withColumns(
        _build_features()
    )
    log_multiplier = F.log(F.col("four_week_revenue") / F.col("opening_revenue"))
    completed_titles = features.where(
        F.col("opening_date") <= train_before - timedelta(HORIZON_DAYS)
    )
    training_set = completed_titles.withColumn(
        "log_multiple", clip(log_multiplier, _MAX_LOG_MULTIPLIER)
    )
    predicted_log_multiplier = F.greatest(
        fit_ridge(training_set, list(_build_features()), "log_multiple"), F.lit(0.0)
    )
    return features.select(
        "title",
        "opening_date",
        "opening_revenue",
        "four_week_revenue",
        (F.col("opening_revenue") * F.exp(predicted_log_multiplier)).alias(
            "predicted_revenue"
        ),
    )
