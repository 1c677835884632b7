"""Distributor reports. The placeholder ``-`` is treated as a regular distributor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.aggregates import percent, total
from reelmart.functions.keys import key_text
from reelmart.functions.text import normalize_name
from reelmart.operators.ranking import top_k, top_k_per_group, top_k_with_share
from reelmart.session import checkpoint


def _drop_null_distributors(rows: DataFrame) -> DataFrame:
    return rows.where(F.isnotnull("distributor"))


def _count_distinct_movies() -> Column:
    return F.count_distinct(key_text("title")).alias("movies")


def _revenue_by_distributor(rows: DataFrame) -> DataFrame:
    return (
        _drop_null_distributors(rows)
        .groupBy("distributor")
        .agg(total("revenue").alias("revenue"))
    )


def top_distributors_by_revenue(rows: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` distributors by revenue."""
    return top_k(_revenue_by_distributor(rows), k, F.desc("revenue"), "distributor")


def top_distributors_by_movies(rows: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` distributors by distinct movies. A shared movie counts for each."""
    movie_counts = (
        _drop_null_distributors(rows)
        .groupBy("distributor")
        .agg(_count_distinct_movies())
    )
    return top_k(movie_counts, k, F.desc("movies"), "distributor")


def distributor_market_share(rows: DataFrame, k: int = 8) -> DataFrame:
    """Return the top ``k`` distributors by revenue, each with its share of their combined total."""
    return top_k_with_share(_revenue_by_distributor(rows), k, "revenue", "distributor")


def top_movies_per_distributor(rows: DataFrame, k: int = 10) -> DataFrame:
    """Return each distributor's top ``k`` movies by the revenue earned under that distributor."""
    totals = (
        rows.dropna(subset=["distributor", "title"])
        .groupBy("distributor", "title")
        .agg(total("revenue").alias("revenue"))
    )
    top_movies = top_k_per_group(totals, "distributor", k, F.desc("revenue"), "title")
    return top_movies.select("distributor", "rank", "title", "revenue")


def distributor_monthly_share(rows: DataFrame) -> DataFrame:
    """Compute each distributor's monthly revenue, movie count and share of the total market.

    Market totals are aggregated and joined back, since a window would put a month in one task.
    """
    monthly_totals = (
        _drop_null_distributors(rows.where(F.isnotnull("date")))
        .groupBy(
            F.year("date").alias("year"), F.month("date").alias("month"), "distributor"
        )
        .agg(total("revenue").alias("revenue"), _count_distinct_movies())
    )
    monthly_totals = checkpoint(monthly_totals)
    market_totals = monthly_totals.groupBy("year", "month").agg(
        F.sum("revenue").alias("market")
    )
    return monthly_totals.join(market_totals, ["year", "month"]).select(
        *monthly_totals.columns, percent("revenue", "market").alias("share_pct")
    )


def distributor_spellings(rows: DataFrame) -> DataFrame:
    """Find spelling variants of distributor names and map each to the most frequent spelling.

    Names are variants of each other if they differ only in ASCII case, spaces and punctuation.
    """
    spellings = checkpoint(
        _drop_null_distributors(rows)
        .groupBy("distributor")
        .agg(F.count("*").alias("records"), total("revenue").alias("revenue"))
        .withColumn("folded", normalize_name("distributor"))
    ).where("folded <> ''")
    most_frequent = F.min(F.struct(-F.col("records"), "distributor"))["distributor"]
    canonical_names = spellings.groupBy("folded").agg(
        most_frequent.alias("usual_spelling")
    )
    return (
        spellings.join(canonical_names, "folded")
        .where("distributor <> usual_spelling")
        .select("distributor", "usual_spelling", "records", "revenue")
    )
