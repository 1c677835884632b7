"""Analytical queries beyond the dashboard: theatrical runs, history, market share and sketches."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.export import JANUARY_1_2025, Export, Scope
from reelmart.reports import (
    charts,
    distributors,
    genres,
    history,
    movies,
    overview,
    runs,
    sketches,
)
from reelmart.session import scratch_path
from reelmart.sources.stored import StoredTable


def run_coverage(
    spark: SparkSession, data_dir: str, **scope: Unpack[Scope]
) -> DataFrame:
    """Return the reporting coverage of each movie's theatrical run."""
    return runs.run_coverage(Export(spark, data_dir, **scope).reported_days())


def run_gaps(spark: SparkSession, data_dir: str, **scope: Unpack[Scope]) -> DataFrame:
    """Return every range of missing dates within a movie's run."""
    return runs.run_gaps(Export(spark, data_dir, **scope).reported_days())


def fill_run_gaps(
    spark: SparkSession,
    data_dir: str,
    longest_gap: int = runs.MAX_REPORTING_GAP_DAYS,
    **scope: Unpack[Scope],
) -> DataFrame:
    """Fill short gaps in each movie's daily revenue so that totals are comparable."""
    return runs.fill_run_gaps(
        Export(spark, data_dir, **scope).days("revenue"), longest_gap
    )


def release_runs(
    spark: SparkSession,
    data_dir: str,
    longest_gap: int = runs.MAX_REPORTING_GAP_DAYS,
    **scope: Unpack[Scope],
) -> DataFrame:
    """Split each movie's dates into runs, separating re-releases from the original release."""
    return runs.release_runs(
        Export(spark, data_dir, **scope).days("revenue"), longest_gap
    )


def opening_week(
    spark: SparkSession, data_dir: str, **scope: Unpack[Scope]
) -> DataFrame:
    """Compare movies over their first seven days."""
    return runs.opening_week(Export(spark, data_dir, **scope).days("revenue"))


def daily_chart(
    spark: SparkSession, data_dir: str, **scope: Unpack[Scope]
) -> DataFrame:
    """Return each movie's daily rank, revenue per theater and cumulative gross."""
    export = Export(spark, data_dir, **scope)
    return charts.daily_chart(
        export.days("revenue", "theaters"), export.versions("revenue")
    )


def weekend_chart(
    spark: SparkSession, data_dir: str, **scope: Unpack[Scope]
) -> DataFrame:
    """Return each movie's weekend gross, rank and performance against the previous weekend."""
    return charts.weekend_chart(Export(spark, data_dir, **scope).days("revenue"))


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating history with validity intervals."""
    return history.rating_history(Export(spark, data_dir).table("metadata_loads"))


def revenue_with_rating_as_of(
    spark: SparkSession, data_dir: str, **scope: Unpack[Scope]
) -> DataFrame:
    """Join daily revenue to the rating known as of each date."""
    export = Export(spark, data_dir, **scope)
    return history.revenue_with_rating_as_of(
        export.days("revenue"), export.table("metadata_loads")
    )


def revenue_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every restatement of a previously ingested daily record."""
    return history.revenue_change_log(Export(spark, data_dir).table("revenue_loads"))


def restated_monthly_revenue(
    spark: SparkSession, data_dir: str, before: int = JANUARY_1_2025
) -> DataFrame:
    """Return monthly revenue as of the ``before`` cutoff, and the change since then."""
    return history.restated_monthly_revenue(
        Export(spark, data_dir).table("revenue_loads"), before
    )


def revenue_cube(
    spark: SparkSession, data_dir: str, **scope: Unpack[Scope]
) -> DataFrame:
    """Return KPIs for every combination of year, distributor and enrichment status."""
    export = Export(spark, data_dir, **scope)
    revenue_df = export.days("revenue", "theaters", "distributor")
    return overview.revenue_cube(revenue_df, export.metadata("imdb_rating"))


def top_movies_per_distributor(
    spark: SparkSession, data_dir: str, k: int = 10, **scope: Unpack[Scope]
) -> DataFrame:
    """Return each distributor's top ``k`` movies by revenue."""
    revenue_df = Export(spark, data_dir, **scope).revenues("revenue", "distributor")
    return distributors.top_movies_per_distributor(revenue_df, k)


def distributor_monthly_share(
    spark: SparkSession, data_dir: str, **scope: Unpack[Scope]
) -> DataFrame:
    """Return each distributor's monthly share of the total market."""
    revenue_df = Export(spark, data_dir, **scope).days("revenue", "distributor")
    return distributors.distributor_monthly_share(revenue_df)


def talent_revenue(
    spark: SparkSession, data_dir: str, **scope: Unpack[Scope]
) -> DataFrame:
    """Return revenue per director, writer and actor."""
    return movies.talent_revenue(
        Export(spark, data_dir, **scope).movies("revenue", *movies.CREDIT_COLUMNS)
    )


def rating_revenue_trend(
    spark: SparkSession, data_dir: str, **scope: Unpack[Scope]
) -> DataFrame:
    """Return the trend of revenue against rating for each genre."""
    totals_df = Export(spark, data_dir, **scope).movies(
        "revenue", "genre", "imdb_rating"
    )
    return genres.rating_revenue_trend(totals_df)


def approx_unique_movies(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write daily title sketches and use them to estimate the distinct movie count per period."""
    sketch_table = StoredTable(spark, target or scratch_path(spark, "movie-sketches"))
    sketch_table.replace(
        sketches.daily_movie_sketches(Export(spark, data_dir).table("revenue_loads"))
    )
    return sketches.movies_per_period(sketch_table.read())


def approx_revenue_quantiles(
    spark: SparkSession, data_dir: str, **scope: Unpack[Scope]
) -> DataFrame:
    """Return the approximate median and upper quantiles of daily revenue per distributor."""
    return sketches.revenue_quantiles(
        Export(spark, data_dir, **scope).revenues("revenue", "distributor")
    )
