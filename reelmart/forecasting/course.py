"""Estimate the daily revenue of a theatrical run from neighbouring days.

Revenue is modelled on a log scale, with a fixed offset per weekday and a linear decay trend. Each
neighbouring day, adjusted for both, gives one estimate for the target day (``opinions``). Their
median is the baseline (``anchor``), which is robust to a single outlier. A ridge regression then
learns a correction from each estimate's deviation from the baseline.

A *timeline* has ``title``, ``date`` and ``known``: the log revenue, or null on days masked from the
model. It has one row per title and day, so window partition sizes are bounded by the date range.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.regression import fit_ridge
from reelmart.reports.runs import filter_run_days, run_window

CENTERED_OFFSETS = (-1, 1, -2, 2, -3, 3)
PAST_WEEK_OFFSETS = (-1, -2, -3, -4, -5, -6, -7)

# Day-over-day log changes beyond this (a factor of about 12) are treated as data errors.
_MAX_PLAUSIBLE_CHANGE = 2.5

# A neighbour further away than this may belong to another release, so it is only a fallback.
_WINDOW_DAYS = 21

# Deviations from the baseline are clipped to this to limit one value's influence on the regression.
_SHRINKAGE = 0.75


def filter_positive_revenue(revenues: DataFrame) -> DataFrame:
    """Return the title, date and revenue of days with positive revenue."""
    positive_days = filter_run_days(revenues).where(F.col("revenue") > 0)
    return positive_days.select("title", "date", "revenue")


def clip(value: Column, limit: float) -> Column:
    """Clip a value to ``[-limit, limit]``; null becomes 0."""
    return F.least(F.greatest(F.coalesce(value, F.lit(0)), F.lit(-limit)), F.lit(limit))


@dataclass(frozen=True)
class WeeklyPattern:
    """Weekly seasonality and trend: a log offset per weekday (Monday first) and a daily slope."""

    offsets: tuple[float, ...]
    slope: float

    @classmethod
    def fit(cls, timeline: DataFrame) -> "WeeklyPattern":
        """Fit the offsets and slope from the mean day-over-day log change for each weekday."""
        daily_changes = timeline.select(
            F.weekday("date").alias("weekday"),
            F.datediff("date", F.lag("date").over(run_window())).alias("days"),
            (F.col("known") - F.lag("known").over(run_window())).alias("change"),
        ).where((F.col("days") == 1) & (F.abs("change") < _MAX_PLAUSIBLE_CHANGE))
        mean_exprs = (
            f"coalesce(avg(change) FILTER (WHERE weekday = {day}), 0D)"
            for day in range(7)
        )
        mean_changes = daily_changes.selectExpr(*mean_exprs).first()
        slope = sum(mean_changes) / len(mean_changes)
        return cls(tuple(accumulate(change - slope for change in mean_changes)), slope)

    def offset(self, date_col: str) -> Column:
        return F.get(F.lit(list(self.offsets)), F.weekday(date_col))


def with_neighbour_estimates(
    timeline: DataFrame,
    pattern: WeeklyPattern,
    neighbour_offsets: Sequence[int],
    anchored_on: int,
) -> DataFrame:
    """Add the per-neighbour estimates (``opinions``) and their baseline (``anchor``).

    ``neighbour_offsets`` count observed days, nearest first: -1 is the previous observation and 1
    the next. A day is never used to estimate itself, and estimates from beyond ``_WINDOW_DAYS``
    are null. The baseline is the median of the first ``anchored_on`` estimates, falling back to
    the nearest neighbour's estimate. It is null if the day has no observed neighbour.
    """
    deseasonalised = F.struct(
        "date", (F.col("known") - pattern.offset("date")).alias("level")
    )
    neighbour_exprs = [
        (
            f"lead(_level, {offset}) IGNORE NULLS"
            if offset > 0
            else f"lag(_level, {-offset}) IGNORE NULLS"
        )
        for offset in neighbour_offsets
    ]
    with_neighbours = timeline.withColumns(
        {
            "_level": F.when(F.isnotnull("known"), deseasonalised),
            "_offset": pattern.offset("date"),
        }
    ).withColumns(
        {
            f"_day{index}": F.expr(f"{expr} OVER (PARTITION BY title ORDER BY date)")
            for index, expr in enumerate(neighbour_exprs)
        }
    )
    neighbours = [F.col(f"_day{index}") for index in range(len(neighbour_offsets))]
    distances = [F.datediff("date", neighbour["date"]) for neighbour in neighbours]
    estimates = [
        neighbour["level"]
        + F.col("_offset")
        + pattern.slope * clip(distance, _WINDOW_DAYS)
        for neighbour, distance in zip(neighbours, distances)
    ]
    estimates_in_window = [
        F.when(F.abs(distance) <= _WINDOW_DAYS, estimate)
        for estimate, distance in zip(estimates, distances)
    ]
    median_index = (F.size("_sorted") - 1) / 2
    median = (
        sum(
            F.get("_sorted", round_fn(median_index).cast("int"))
            for round_fn in (F.floor, F.ceil)
        )
        / 2
    )
    return (
        with_neighbours.withColumns(
            {
                "opinions": F.array(*estimates_in_window),
                "_nearest": F.coalesce(*estimates),
            }
        )
        .withColumn(
            "_sorted",
            F.sort_array(F.array_compact(F.slice("opinions", 1, anchored_on))),
        )
        .select(
            *timeline.columns,
            "opinions",
            F.coalesce(median, "_nearest").alias("anchor"),
        )
    )


def with_expected_revenue(
    timeline: DataFrame,
    is_training: Column,
    neighbour_offsets: Sequence[int],
    anchored_on: int,
) -> DataFrame:
    """Add ``expected`` revenue from a model fitted on the observed days matching ``is_training``.

    The timeline is read three times, so callers should cache it, partitioned and sorted by run.
    """
    pattern = WeeklyPattern.fit(timeline.where(is_training))
    baseline = F.col("anchor")
    deviations = {
        f"_lean{index}": clip(F.get("opinions", index) - baseline, _SHRINKAGE)
        for index in range(len(neighbour_offsets))
    }
    features = with_neighbour_estimates(
        timeline, pattern, neighbour_offsets, anchored_on
    ).withColumns(deviations)
    training_set = features.where(is_training & F.isnotnull("known"))
    training_set = training_set.withColumn(
        "_miss", clip(F.col("known") - baseline, _SHRINKAGE)
    )
    correction = fit_ridge(training_set, list(deviations), "_miss")
    return features.select(
        *timeline.columns, F.exp(baseline + correction).alias("expected")
    )
