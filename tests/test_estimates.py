"""Test sketches against exact counts and forecasting models against held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean, geometric_mean

import pytest
from pyspark.sql import functions as F

from reelmart.forecasting import anomalies, daily, gross
from reelmart.plans import analysis, forecasts, quality
from reelmart.plans.export import Export
from reelmart.reports import sketches
from reelmart.sources.stored import StoredTable
from tests.compare import assert_rows, collect_sorted

DAILY_REVENUE_SCHEMA = "title string, date date, revenue long"
WEEKDAY_FACTORS = (1.0, 1.1, 0.9, 0.8, 2.5, 3.5, 2.4)
NEW_YEAR = date(2025, 1, 1)


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def mean_absolute_log_error(pairs) -> float:
    return fmean(abs(math.log(estimate / actual)) for estimate, actual in pairs)


def run(
    title: str, opening_date: date, num_days: int, decay: float = 0.95
) -> list[tuple]:
    """Generate a synthetic theatrical run with exponential revenue decay and Saturday peaks."""
    levels = {
        opening_date + timedelta(offset): 1e6 * decay**offset
        for offset in range(num_days)
    }
    return [
        (title, day, int(level * WEEKDAY_FACTORS[day.weekday()]))
        for day, level in levels.items()
    ]


@pytest.fixture(params=["larger_sample", "awkward", "empty"])
def export(spark, request):
    return Export(spark, request.getfixturevalue(request.param))


def daily_revenue_by_title(export: Export) -> dict[str, dict[date, int]]:
    revenue_by_title = defaultdict(dict)
    daily_df = (
        export.days("revenue")
        .select("title", "date", "revenue")
        .dropna()
        .where("revenue > 0")
    )
    for title, day, revenue in collect_sorted(daily_df):
        revenue_by_title[title][day] = revenue
    return revenue_by_title


def test_approx_movie_counts_by_period_and_date_range(spark, export, tmp_path):
    showings = collect_sorted(export.days().select("date", "title").dropna())
    titles_by_period = defaultdict(set, all=set())
    for day, title in showings:
        for period in (str(day)[:7], str(day)[:4], "all"):
            titles_by_period[period].add(title)
    estimates = dict(
        collect_sorted(analysis.approx_unique_movies(spark, export.folder, tmp_path))
    )
    assert estimates.keys() == titles_by_period.keys()
    assert all(
        is_within_tolerance(estimates[period], len(titles))
        for period, titles in titles_by_period.items()
    )

    start, end = date(2024, 1, 3), date(2024, 8, 17)
    range_count_df = sketches.movies_between(
        StoredTable(spark, tmp_path).read(), start, end
    )
    assert is_within_tolerance(
        range_count_df.first()[0],
        len({t for day, t in showings if start <= day <= end}),
    )


def test_column_profile(spark, export):
    columns = export.table("revenue_loads").toArrow().to_pydict()
    profile = collect_sorted(quality.approx_column_profile(spark, export.folder))
    assert len(profile) == 6
    for name, row_count, null_count, distinct_count in profile:
        assert (row_count, null_count) == (
            len(columns[name]),
            columns[name].count(None),
        )
        assert is_within_tolerance(distinct_count, len(set(columns[name]) - {None}))


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, export):
    revenues_by_distributor = defaultdict(list)
    revenue_df = (
        export.revenues("revenue", "distributor")
        .select("distributor", "revenue")
        .dropna()
    )
    for distributor, revenue in collect_sorted(revenue_df):
        revenues_by_distributor[distributor].append(revenue)
    estimates = collect_sorted(analysis.approx_revenue_quantiles(spark, export.folder))
    assert [row[:2] for row in estimates] == [
        (name, len(revenues)) for name, revenues in revenues_by_distributor.items()
    ]
    for distributor, count, *values in estimates:
        assert values == sorted(values)
        for quantile, value in zip(sketches.QUANTILES.values(), values):
            min_rank = bisect_left(revenues_by_distributor[distributor], value) + 1
            max_rank = bisect_right(revenues_by_distributor[distributor], value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_imputation_beats_title_mean_baseline_on_held_out_days(
    spark, export, larger_sample
):
    baseline = {}
    for title, revenue_by_day in daily_revenue_by_title(export).items():
        observed = [
            revenue
            for day, revenue in revenue_by_day.items()
            if day.day not in (5, 15, 25)
        ]
        for day, revenue in revenue_by_day.items():
            if observed and day.day in (5, 15, 25):
                baseline[title, day, revenue] = geometric_mean(observed), revenue
    estimates = collect_sorted(forecasts.estimate_missing_revenue(spark, export.folder))
    assert [row[:3] for row in estimates] == sorted(baseline)
    assert all(0 < row[3] < math.inf for row in estimates)
    if export.folder == larger_sample:
        error = mean_absolute_log_error(
            (estimate, actual) for *_, actual, estimate in estimates
        )
        assert error < 0.2 * mean_absolute_log_error(baseline.values())


def test_next_day_forecast_beats_previous_day_baseline(spark, export, larger_sample):
    expected = [
        (title, day, revenue, revenue_by_day[day - timedelta(1)])
        for title, revenue_by_day in daily_revenue_by_title(export).items()
        for day, revenue in revenue_by_day.items()
        if day >= NEW_YEAR and day - timedelta(1) in revenue_by_day
    ]
    rows = collect_sorted(forecasts.forecast_next_day_revenue(spark, export.folder))
    assert [row[:4] for row in rows] == expected
    assert all(0 < row[4] < math.inf for row in rows)
    if export.folder == larger_sample:
        assert mean_absolute_log_error(
            (row[4], row[2]) for row in rows
        ) < 0.4 * mean_absolute_log_error(r[2:4] for r in rows)


def test_four_week_forecast_beats_first_week_baseline(spark, export, larger_sample):
    def sum_opening_gross(revenue_by_day, num_days):
        return sum(
            revenue
            for day, revenue in revenue_by_day.items()
            if (day - min(revenue_by_day)).days < num_days
        )

    expected = [
        (
            title,
            min(revenue_by_day),
            sum_opening_gross(revenue_by_day, 7),
            sum_opening_gross(revenue_by_day, 28),
        )
        for title, revenue_by_day in daily_revenue_by_title(export).items()
        if NEW_YEAR <= min(revenue_by_day) <= date(2025, 11, 30)
    ]
    rows = collect_sorted(forecasts.forecast_four_week_gross(spark, export.folder))
    assert [row[:4] for row in rows] == expected
    assert all(row[2] <= row[4] < math.inf for row in rows)
    if export.folder == larger_sample:
        assert mean_absolute_log_error(
            row[3:] for row in rows
        ) < 0.4 * mean_absolute_log_error(row[2:4] for row in rows)


def assert_no_data_leakage(spark, rows, is_held_out, predict):
    """Assert that scaling the held-out revenues does not change the model's output."""
    perturbed_rows = [
        (t, day, revenue * 3 if is_held_out(t, day) else revenue)
        for t, day, revenue in rows
    ]
    expected = collect_sorted(
        predict(spark.createDataFrame(rows, DAILY_REVENUE_SCHEMA))
    )
    assert expected
    assert_rows(
        predict(spark.createDataFrame(perturbed_rows, DAILY_REVENUE_SCHEMA)), expected
    )


def test_imputation_does_not_leak_held_out_revenue(spark):
    def predict(df):
        return daily.estimate_missing_days(df, F.dayofmonth("date").isin(5, 6)).drop(
            "revenue"
        )

    assert_no_data_leakage(
        spark, run("a", NEW_YEAR, 60), lambda _, d: d.day in (5, 6), predict
    )


def test_next_day_forecast_does_not_leak_same_day_or_future_revenue(spark):
    today = date(2025, 1, 10)

    def predict(df):
        forecast_df = daily.forecast_next_days(df, NEW_YEAR)
        return forecast_df.where(F.col("date") <= today).drop("revenue")

    rows = run("a", date(2024, 12, 1), 60)
    assert_no_data_leakage(spark, rows, lambda _, day: day >= today, predict)


def test_four_week_forecast_does_not_leak_later_weeks_or_unfinished_runs(spark):
    def predict(df):
        forecast_df = gross.forecast_four_week_gross(df, NEW_YEAR)
        return forecast_df.where("title = 'new'").select("predicted_revenue")

    rows = run("old", date(2024, 12, 4), 40) + run("unfinished", date(2024, 12, 5), 40)
    rows += run("new", NEW_YEAR, 40)
    assert_no_data_leakage(
        spark,
        rows,
        lambda title, day: title == "unfinished" or day >= date(2025, 1, 8),
        predict,
    )


def test_days_with_missing_or_invalid_revenue_are_imputed_and_labeled(spark):
    full_run = run("a", NEW_YEAR, 70)
    invalid_rows = [
        (*full_run[index][:2], revenue)
        for index, revenue in enumerate([0, -5, None], 20)
    ]
    zero_revenue_rows = [("b", NEW_YEAR, 0), ("b", NEW_YEAR + timedelta(2), 0)]
    reported_rows = (
        full_run[:10]
        + full_run[13:20]
        + invalid_rows
        + full_run[23:40]
        + full_run[48:]
        + zero_revenue_rows
    )
    estimates = collect_sorted(
        daily.estimate_missing_days(
            spark.createDataFrame(reported_rows, DAILY_REVENUE_SCHEMA), F.lit(False)
        )
    )
    assert [row[:4] for row in estimates[:-3]] == [
        *((*row[:2], None, "unreported") for row in full_run[10:13]),
        *((*row, "unusable") for row in invalid_rows),
        *((*row[:2], None, "paused") for row in full_run[40:48]),
    ]
    actuals = full_run[10:13] + full_run[20:23] + full_run[40:48]
    assert (
        mean_absolute_log_error(
            (row[4], actual[2]) for row, actual in zip(estimates, actuals)
        )
        < 0.01
    )
    assert [row[3] for row in estimates[-3:]] == ["unusable", "unreported", "unusable"]


def test_end_of_long_pause_is_imputed_from_following_release(spark):
    first_run = run("a", NEW_YEAR, 60)
    second_run = run("a", NEW_YEAR + timedelta(200), 60)
    reported_df = spark.createDataFrame(
        first_run + second_run[10:], DAILY_REVENUE_SCHEMA
    )
    estimates = collect_sorted(daily.estimate_missing_days(reported_df, F.lit(False)))
    expected = [
        ("a", NEW_YEAR + timedelta(offset), None, "paused") for offset in range(60, 210)
    ]
    assert [row[:4] for row in estimates] == expected
    assert (
        mean_absolute_log_error(
            (row[4], actual[2]) for row, actual in zip(estimates[-10:], second_run)
        )
        < 0.01
    )


def test_forecast_includes_day_after_last_observation(spark):
    *history, next_day_row = run("a", date(2024, 12, 1), 40)
    last_forecast = collect_sorted(
        daily.forecast_next_days(
            spark.createDataFrame(history, DAILY_REVENUE_SCHEMA), NEW_YEAR
        )
    )[-1]
    assert last_forecast == (
        *next_day_row[:2],
        None,
        history[-1][2],
        pytest.approx(next_day_row[2], rel=0.01),
    )


def test_injected_anomalies_are_classified_without_false_positives(spark):
    # Synthetic anomalies: day offset -> (revenue multiplier, expected kind).
    injected_anomalies = {
        0: (100, "unit_error"),
        12: (0.01, "unit_error"),
        20: (8, "spike"),
        30: (0.1, "drop"),
        40: (0, "zero"),
        41: (-1, "negative"),
        50: (100, "unit_error"),
        51: (100, "unit_error"),
    }
    rows = run("a", NEW_YEAR, 60)
    for offset, (factor, _) in injected_anomalies.items():
        rows[offset] = (*rows[offset][:2], int(rows[offset][2] * factor))
    rows += run("clean", NEW_YEAR, 200) + run("clean", date(2026, 1, 2), 20, decay=0.85)
    rows += [
        ("lone", NEW_YEAR, -3),
        ("pair", NEW_YEAR, 1),
        ("pair", date(2025, 1, 2), 10**6),
    ]
    alerts_df = anomalies.detect_revenue_anomalies(
        spark.createDataFrame(rows, DAILY_REVENUE_SCHEMA)
    )
    expected = [
        ("a", NEW_YEAR + timedelta(offset), kind)
        for offset, (_, kind) in injected_anomalies.items()
    ]
    assert_rows(
        alerts_df.select("title", "date", "kind"),
        [*expected, ("lone", NEW_YEAR, "negative")],
    )


def test_detects_unit_errors_injected_into_generated_data(spark, larger_sample):
    # Inject synthetic unit errors: about one value in 200 is reported in cents.
    original_df = Export(spark, larger_sample).days("revenue").dropna()
    revenue = F.col("revenue")
    is_in_cents = (F.pmod(F.xxhash64("title", "date"), 200) == 0) & (revenue > 0)
    corrupted_df = original_df.withColumn(
        "revenue", F.when(is_in_cents, revenue * 100).otherwise(revenue)
    )

    def collect_keys(df):
        return set(collect_sorted(df.select("title", "date")))

    injected_keys = collect_keys(original_df.where(is_in_cents))
    new_alerts = collect_keys(
        anomalies.detect_revenue_anomalies(corrupted_df)
    ) - collect_keys(anomalies.detect_revenue_anomalies(original_df))
    assert (
        len(injected_keys & new_alerts)
        >= 0.9 * max(len(injected_keys), len(new_alerts))
        > 50
    )
