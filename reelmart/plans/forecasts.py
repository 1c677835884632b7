"""Imputation, forecasting and anomaly detection queries, with actuals for comparison."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.forecasting import anomalies, daily, gross
from reelmart.plans.export import Export
from reelmart.session import scratch_path
from reelmart.sources.stored import StoredTable


def estimate_missing_revenue(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    hidden_days: Sequence[int] = (5, 15, 25),
) -> DataFrame:
    """Write estimates for unreported days and return those for each month's held-out days."""
    revenue_df = Export(spark, data_dir).days("revenue")
    table = StoredTable(spark, target or scratch_path(spark, "revenue-estimates"))
    table.replace(
        daily.estimate_missing_days(revenue_df, F.dayofmonth("date").isin(*hidden_days))
    )
    return table.read().where(F.col("kind") == daily.HELD_OUT).drop("kind")


def forecast_next_day_revenue(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 1, 1)
) -> DataFrame:
    """Backtest the next-day forecast: train before ``first_day`` and predict from then on."""
    forecasts_df = daily.forecast_next_days(
        Export(spark, data_dir).days("revenue"), first_day
    )
    return forecasts_df.where(F.isnotnull("revenue"))


def forecast_four_week_gross(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 11, 30),
) -> DataFrame:
    """Forecast the four-week gross of movies opening in a date range, training on earlier ones."""
    forecasts_df = gross.forecast_four_week_gross(
        Export(spark, data_dir).days("revenue"), first_day
    )
    return forecasts_df.where(F.col("opening_date").between(first_day, last_day))


def revenue_anomalies(
    spark: SparkSession, data_dir: str, factor: float = 4.0
) -> DataFrame:
    """Detect daily revenue that deviates from a movie's expected trend, such as unit errors."""
    return anomalies.detect_revenue_anomalies(
        Export(spark, data_dir).days("revenue"), factor
    )
