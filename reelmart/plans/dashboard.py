"""Queries for dashboard KPIs, filters and charts. Each takes a ``selection`` and a ``layer``."""

from dataclasses import replace
from datetime import date
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.enrichment.backlog import get_distinct_titles
from reelmart.plans.export import Export, Scope
from reelmart.quality import gold
from reelmart.reports import distributors, genres, movies, overview, trends
from reelmart.reports import selection as filters
from reelmart.reports.selection import Selection
from reelmart.star import with_metadata

EIGHTEEN_MONTHS = Selection(first_day=date(2024, 1, 1), last_day=date(2025, 6, 30))
ALL_FILTERS = replace(
    EIGHTEEN_MONTHS,
    enriched_only=True,
    distributor="Quillmarrow Pictures",
    genre="Music",
)


def kpi_summary(
    spark: SparkSession, data_dir: str, **scope: Unpack[Scope]
) -> DataFrame:
    """Return total revenue, movie count, mean theater count, mean rating and enrichment rate."""
    return movies.kpi_summary(
        Export(spark, data_dir, **scope).movies("revenue", "theaters", "imdb_rating")
    )


def filter_cascade(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = ALL_FILTERS,
    layer: str | None = None,
) -> DataFrame:
    """Return the record count and revenue remaining after each of the four filters."""
    aggregated_df = Export(spark, data_dir, layer=layer).cells(
        selection, "revenue", "distributor", "genre"
    )
    return filters.filter_cascade(aggregated_df, selection)


def filter_options(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = ALL_FILTERS,
    layer: str | None = None,
) -> DataFrame:
    """Return the available date range, distributors and genres, each limited by prior filters."""
    aggregated_df = Export(spark, data_dir, layer=layer).cells(
        selection, "distributor", "genre"
    )
    return filters.filter_options(aggregated_df, selection)


def data_quality_report(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = EIGHTEEN_MONTHS,
    layer: str | None = None,
) -> DataFrame:
    """Return gold table sizes, plus enrichment and missing-value metrics for a selection."""
    genre_cols = [] if selection.genre is None else ["genre"]
    export = Export(spark, data_dir, layer=layer)
    aggregated_df = export.cells(
        selection, "revenue", "theaters", "distributor", *genre_cols
    )
    return gold.data_quality_report(aggregated_df, selection)


def enrichment_coverage(
    spark: SparkSession, data_dir: str, **scope: Unpack[Scope]
) -> DataFrame:
    """Count fact rows with and without movie metadata."""
    return movies.enrichment_coverage(Export(spark, data_dir, **scope).movies())


def sample_rows(
    spark: SparkSession, data_dir: str, k: int = 20, **scope: Unpack[Scope]
) -> DataFrame:
    """Return the first ``k`` rows of the denormalized view, ordered by date and title.

    A date-only scan finds the candidate dates, so only rows on those dates are deduplicated.
    """
    export = Export(spark, data_dir, **scope)
    date_predicate = overview.build_preview_predicate(export.versions(), k)
    export = export.where(revenue_loads=date_predicate)
    preview_df = overview.preview(export.days("revenue", "theaters", "distributor"), k)
    return with_metadata(preview_df, export.metadata("imdb_rating")).select(
        "position",
        "date",
        "title",
        "revenue",
        "theaters",
        "distributor",
        "imdb_rating",
        "is_enriched",
    )


def format_report(
    spark: SparkSession, data_dir: str, **scope: Unpack[Scope]
) -> DataFrame:
    """Return each movie's total revenue and mean theater count, with display strings."""
    revenue_df = Export(spark, data_dir, **scope).days("revenue", "theaters")
    return movies.format_report(movies.movie_totals(revenue_df))


def daily_revenue(
    spark: SparkSession, data_dir: str, **scope: Unpack[Scope]
) -> DataFrame:
    """Total revenue per day."""
    return trends.daily_revenue(Export(spark, data_dir, **scope).takings())


def monthly_revenue(
    spark: SparkSession, data_dir: str, **scope: Unpack[Scope]
) -> DataFrame:
    """Return total revenue per calendar month."""
    return trends.monthly_revenue(Export(spark, data_dir, **scope).takings())


def weekday_revenue(
    spark: SparkSession, data_dir: str, **scope: Unpack[Scope]
) -> DataFrame:
    """Return total revenue per day of the week."""
    return trends.weekday_revenue(Export(spark, data_dir, **scope).takings())


def top_genres_by_revenue(
    spark: SparkSession, data_dir: str, k: int = 10, **scope: Unpack[Scope]
) -> DataFrame:
    """Return the top ``k`` genres by revenue."""
    return genres.top_genres_by_revenue(
        Export(spark, data_dir, **scope).movies("revenue", "genre"), k
    )


def top_genres_by_rating(
    spark: SparkSession, data_dir: str, k: int = 10, **scope: Unpack[Scope]
) -> DataFrame:
    """Return the top ``k`` genres by mean rating, weighted by days in theaters."""
    return genres.top_genres_by_rating(
        Export(spark, data_dir, **scope).movies("genre", "imdb_rating"), k
    )


def genre_distribution(
    spark: SparkSession, data_dir: str, k: int = 8, **scope: Unpack[Scope]
) -> DataFrame:
    """Return the top ``k`` genres by fact row count, with their shares."""
    return genres.genre_distribution(
        Export(spark, data_dir, **scope).movies("genre"), k
    )


def top_distributors_by_revenue(
    spark: SparkSession, data_dir: str, k: int = 10, **scope: Unpack[Scope]
) -> DataFrame:
    """Return the top ``k`` distributors by revenue."""
    revenue_df = Export(spark, data_dir, **scope).revenues("revenue", "distributor")
    return distributors.top_distributors_by_revenue(revenue_df, k)


def top_distributors_by_movies(
    spark: SparkSession, data_dir: str, k: int = 10, **scope: Unpack[Scope]
) -> DataFrame:
    """Return the top ``k`` distributors by distinct movie count."""
    revenue_df = Export(spark, data_dir, **scope).revenues("distributor")
    return distributors.top_distributors_by_movies(revenue_df, k)


def distributor_market_share(
    spark: SparkSession, data_dir: str, k: int = 8, **scope: Unpack[Scope]
) -> DataFrame:
    """Return revenue shares among the top ``k`` distributors."""
    revenue_df = Export(spark, data_dir, **scope).revenues("revenue", "distributor")
    return distributors.distributor_market_share(revenue_df, k)


def top_movies_by_revenue(
    spark: SparkSession, data_dir: str, k: int = 10, **scope: Unpack[Scope]
) -> DataFrame:
    """Return the top ``k`` movies by revenue, with mean theaters, rating and first distributor."""
    totals_df = Export(spark, data_dir, **scope).movies(
        "revenue", "theaters", "distributor", "imdb_rating"
    )
    return movies.top_movies_by_revenue(totals_df, k)


def top_movies_by_rating(
    spark: SparkSession, data_dir: str, k: int = 10, **scope: Unpack[Scope]
) -> DataFrame:
    """Return the top ``k`` movies by rating, with revenue, genre and first year of revenue.

    Ranking does not depend on revenue, so only the top titles' rows are deduplicated and summed.
    """
    export = Export(spark, data_dir, **scope)
    titles_df = get_distinct_titles(export.versions())
    top_rated_df = movies.best_rated(
        with_metadata(titles_df, export.metadata("imdb_rating")), k
    )
    is_top_rated = F.col("title").isin([row.title for row in top_rated_df.collect()])
    export = export.where(revenue_loads=is_top_rated, metadata_loads=is_top_rated)
    return movies.top_movies_by_rating(
        export.movies("revenue", "genre", "imdb_rating"), k
    )


def revenue_vs_rating(
    spark: SparkSession, data_dir: str, **scope: Unpack[Scope]
) -> DataFrame:
    """Return total revenue, rating and mean theater count for each rated movie."""
    totals_df = Export(spark, data_dir, **scope).movies(
        "revenue", "theaters", "imdb_rating"
    )
    return movies.revenue_vs_rating(totals_df)
