"""Movie-level aggregates and the reports built on them.

Movie attributes are constant across a movie's daily rows. Pre-aggregating those rows therefore lets
the metadata join, the genre split and the distinct counts operate on one row per movie.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.aggregates import first_non_null, percent, total, weighted_mean
from reelmart.functions.display import UNKNOWN, format_millions, format_with_commas
from reelmart.functions.keys import NULL_TEXT, key_text
from reelmart.functions.text import split_list
from reelmart.operators.ranking import top_k

CREDIT_COLUMNS = ("director", "writer", "actors")


def movie_totals(
    rows: DataFrame, *attributes: str, by: Sequence[str] = ("title",)
) -> DataFrame:
    """Aggregate to one row per title, including null, keeping the given movie ``attributes``.

    Besides ``records``, metrics are computed for whichever of revenue, theaters, date and
    distributor are present, so pruning input columns narrows the scan. ``by`` sets the grouping
    key to use in place of the title.
    """
    metrics = {
        "revenue": [total("revenue").alias("revenue")],
        "theaters": [
            F.avg("theaters").alias("avg_theaters"),
            F.count("theaters").alias("theater_records"),
        ],
        "date": [F.min("date").alias("first_date")],
        "distributor": [first_non_null("distributor", "date").alias("distributor")],
    }
    agg_exprs = [
        metric for name in metrics if name in rows.columns for metric in metrics[name]
    ]
    return rows.groupBy(*by, *attributes).agg(F.count("*").alias("records"), *agg_exprs)


def kpi_summary(movies: DataFrame) -> DataFrame:
    """Compute the five KPIs. Means and the enrichment rate are weighted by daily row count."""
    has_null_key = key_text("title") == NULL_TEXT
    unique_movies = F.count_if(~has_null_key) + F.least(
        F.count_if(has_null_key), F.lit(1)
    )
    enrichment_pct = percent(
        F.sum(F.col("is_enriched") * F.col("records")), F.sum("records")
    )
    return movies.agg(
        total("revenue").alias("total_revenue"),
        unique_movies.alias("unique_movies"),
        weighted_mean("avg_theaters", "theater_records").alias("avg_theaters"),
        weighted_mean("imdb_rating", "records").alias("avg_rating"),
        F.coalesce(enrichment_pct, F.lit(0.0)).alias("enrichment_pct"),
    )


def kpi_texts(kpis: DataFrame) -> DataFrame:
    """Add a formatted display column for each KPI."""
    return kpis.withColumns(
        {
            "total_revenue_text": format_millions("total_revenue", decimals=1),
            "unique_movies_text": format_with_commas("unique_movies"),
            "avg_theaters_text": format_with_commas("avg_theaters"),
            "avg_rating_text": format_with_commas("avg_rating", decimals=1),
            "enrichment_text": format_with_commas("enrichment_pct", suffix="%"),
        }
    )


def enrichment_coverage(movies: DataFrame) -> DataFrame:
    """Return the count and share of daily rows with and without metadata."""
    record_counts = movies.groupBy("is_enriched").agg(F.sum("records").alias("records"))
    return record_counts.select(
        "is_enriched",
        F.when(F.col("is_enriched") == 1, "Enriched")
        .otherwise("Not Enriched")
        .alias("label"),
        "records",
        percent("records", F.sum("records").over(Window.partitionBy())).alias(
            "share_pct"
        ),
    )


def top_movies_by_revenue(movies: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` movies by revenue, each with its earliest distributor."""
    titled_movies = movies.where(F.isnotnull("title"))
    candidates = titled_movies.select(
        "title", "revenue", "avg_theaters", "imdb_rating", "distributor"
    )
    return top_k(candidates, k, F.desc("revenue"), "title")


def best_rated(movies: DataFrame, k: int) -> DataFrame:
    """Rank enriched movies by rating, nulls last, and return the top ``k``."""
    return top_k(movies.where("is_enriched = 1"), k, F.desc("imdb_rating"), "title")


def top_movies_by_rating(movies: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` enriched movies by rating. ``year`` is the year of first revenue."""
    return best_rated(movies, k).select(
        "rank",
        "title",
        "imdb_rating",
        "revenue",
        "genre",
        F.year("first_date").alias("year"),
    )


def revenue_vs_rating(movies: DataFrame) -> DataFrame:
    """Return a scatter plot point for every movie that has both a rating and a theater count."""
    return movies.select("title", "revenue", "imdb_rating", "avg_theaters").dropna()


def with_texts(movies: DataFrame) -> DataFrame:
    """Add formatted display columns for ``revenue`` and, if present, ``avg_theaters``."""
    display_columns = {"revenue_text": format_millions("revenue")}
    if "avg_theaters" in movies.columns:
        display_columns["theaters_text"] = format_with_commas("avg_theaters")
    return movies.withColumns(display_columns)


def format_report(movies: DataFrame) -> DataFrame:
    """Return each movie's revenue and mean theater count as numbers and as formatted strings."""
    return with_texts(
        movies.where(F.isnotnull("title")).select("title", "revenue", "avg_theaters")
    )


def talent_revenue(movies: DataFrame) -> DataFrame:
    """Count movies and sum their full revenue per director, writer and actor."""
    credited_names = F.array_except(split_list("names"), F.lit(["", UNKNOWN]))
    return (
        movies.unpivot("revenue", list(CREDIT_COLUMNS), "credit", "names")
        .select("credit", F.explode(credited_names).alias("person"), "revenue")
        .groupBy("credit", "person")
        .agg(F.count("*").alias("movies"), total("revenue").alias("revenue"))
    )
