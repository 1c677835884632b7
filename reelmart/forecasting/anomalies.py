"""Anomaly detection for daily revenue."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.forecasting.course import (
    CENTERED_OFFSETS,
    WeeklyPattern,
    clip,
    with_neighbour_estimates,
)
from reelmart.operators.columns import with_column_no_pushdown
from reelmart.reports.runs import filter_run_days
from reelmart.session import cached, checkpoint

# Scale factors of common unit errors: cents instead of dollars, or dollars instead of thousands.
_UNIT_FACTORS = (100, 1_000)

# Two values agree if they are within a factor of two.
_LOG_AGREEMENT_TOLERANCE = math.log(2)

# A spike or drop needs a residual of at least this multiple of its title's typical error.
_TYPICAL_ERROR_MULTIPLIER = 4


def detect_revenue_anomalies(revenues: DataFrame, factor: float = 4.0) -> DataFrame:
    """Flag daily revenue that deviates from the estimate based on neighbouring days of its run.

    ``kind`` is ``unit_error`` for a value off by a factor of about 100 or 1,000, and ``spike`` or
    ``drop`` for one that is off by at least ``factor`` and unusual for its title. These and
    ``zero`` require the neighbour estimates to agree, which suppresses false positives for
    volatile titles and days next to an outlier. ``negative`` revenue is always reported. A run's
    latest day is checked against the preceding days, so it can be flagged before publication.
    """
    revenue = F.col("revenue")
    expected = F.exp("anchor")
    timeline = (
        filter_run_days(revenues)
        .where(revenue.isNotNull())
        .select(
            "title", "date", revenue, F.when(revenue > 0, F.log(revenue)).alias("known")
        )
        .repartition("title")
        .sortWithinPartitions("title", "date")
    )
    typical_error = F.avg(F.abs(clip(F.col("miss"), 2.0))).over(
        Window.partitionBy("title")
    )
    with cached(timeline):
        scored = (
            with_neighbour_estimates(
                timeline,
                WeeklyPattern.fit(timeline),
                CENTERED_OFFSETS,
                len(CENTERED_OFFSETS),
            )
            .withColumn("miss", F.col("known") - F.col("anchor"))
            .withColumn("usual_miss", typical_error)
        )
        candidates = scored.where((revenue <= 0) | (F.abs("miss") >= math.log(factor)))
        anomalies = checkpoint(
            with_column_no_pushdown(candidates, "kind", _classify_anomaly()).where(
                F.isnotnull("kind")
            )
        )
    return anomalies.select(
        "title",
        "date",
        "kind",
        revenue,
        expected.alias("expected_revenue"),
        (revenue / expected).alias("ratio"),
    )


def _classify_anomaly() -> Column:
    """Return a candidate row's anomaly kind, or null if the evidence is too weak."""
    baseline = F.col("anchor")
    residual = F.col("miss")
    num_agreeing = F.size(
        F.filter(
            "opinions",
            lambda estimate: F.abs(estimate - baseline) < _LOG_AGREEMENT_TOLERANCE,
        )
    )
    num_disagreeing = F.size(F.array_compact("opinions")) - num_agreeing
    unit_error_distance = F.least(
        *(F.abs(F.abs(residual) - math.log(factor)) for factor in _UNIT_FACTORS)
    )
    return (
        F.when(F.col("revenue") < 0, "negative")
        .when((num_agreeing < 2) | (num_disagreeing > 1), None)
        .when(F.col("revenue") == 0, "zero")
        .when(unit_error_distance < _LOG_AGREEMENT_TOLERANCE, "unit_error")
        .when(F.abs(residual) < _TYPICAL_ERROR_MULTIPLIER * F.col("usual_miss"), None)
        .when(residual > 0, "spike")
        .otherwise("drop")
    )
