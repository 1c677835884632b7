"""Genre reports. A movie counts in full towards each of its genres."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelmart.functions.aggregates import total, weighted_mean
from reelmart.functions.text import split_list
from reelmart.operators.ranking import top_k, top_k_with_share


def _group_by_genre(movies: DataFrame) -> GroupedData:
    return movies.withColumn("genre", F.explode(split_list("genre"))).groupBy("genre")


def top_genres_by_revenue(movies: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` genres by revenue, given the output of ``movie_totals``."""
    totals = _group_by_genre(movies).agg(total("revenue").alias("revenue"))
    return top_k(totals, k, F.desc("revenue"), "genre")


def top_genres_by_rating(movies: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` genres by mean rating, weighted by each movie's daily row count.

    Means are compared at six decimals, so floating-point summation order cannot break a tie.
    """
    avg_ratings = _group_by_genre(movies).agg(
        weighted_mean("imdb_rating", "records").alias("avg_rating")
    )
    return top_k(avg_ratings, k, F.round("avg_rating", 6).desc(), "genre")


def genre_distribution(movies: DataFrame, k: int = 8) -> DataFrame:
    """Return the top ``k`` genres by daily rows, each with its share of their combined total."""
    record_counts = _group_by_genre(movies).agg(F.sum("records").alias("records"))
    return top_k_with_share(record_counts, k, "records", "genre")


def rating_revenue_trend(movies: DataFrame) -> DataFrame:
    """Regress log revenue on rating per genre; the OLS fit is null without two distinct ratings."""
    log_revenue = F.log("revenue")
    has_variance = F.min("imdb_rating") < F.max("imdb_rating")
    return (
        movies.where(F.isnotnull("imdb_rating") & (F.col("revenue") > 0))
        .withColumn("genre", F.explode(F.array_distinct(split_list("genre"))))
        .groupBy("genre")
        .agg(
            F.count("*").alias("movies"),
            F.when(has_variance, F.regr_slope(log_revenue, "imdb_rating")).alias(
                "slope"
            ),
            F.when(has_variance, F.regr_intercept(log_revenue, "imdb_rating")).alias(
                "intercept"
            ),
        )
    )
